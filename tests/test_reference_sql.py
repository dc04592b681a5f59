"""Each query against its reference SQL, on the small tables and on the
tables with odd rows (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from martlet import jobs
from martlet.plans.sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

JOB_FOR: dict[str, str] = {}

NAMES = available()


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job = getattr(jobs, JOB_FOR.get(name, name))
    df = job(spark, folder)
    rel = duck_for(folder).sql(reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(df.collect(), rel.fetchall(), name)
