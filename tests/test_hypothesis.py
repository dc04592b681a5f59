"""Generated inputs: merges and latest-version picks against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.operators import dedupe_last_wins, upsert_dimension, upsert_fact

ROWS = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.sampled_from("abc"))),
                max_size=8)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _unique(rows):
    return list({k: (k, v) for k, v in rows}.values())


@SETTINGS
@given(target=ROWS, incoming=ROWS)
def test_upserts_match_python_and_are_idempotent(spark, target, incoming):
    target, incoming = _unique(target), _unique(incoming)
    schema = "id long, v string"
    t = spark.createDataFrame(target, schema)
    i = spark.createDataFrame(incoming, schema)
    expected = dict(target)
    expected.update(dict(incoming))
    once = upsert_dimension(t, i, "id")
    assert dict((r.id, r.v) for r in once.collect()) == expected
    twice = upsert_dimension(once, i, "id")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(expected.items())
    fact = upsert_fact(t, i, "id")
    assert sorted(tuple(r) for r in fact.collect()) == sorted(expected.items())


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(0, 9)),
                     max_size=12))
def test_latest_version_wins(spark, rows):
    # Versions of a key that tie on the ordering column carry the same value,
    # as copies of one row do.
    rows = [(k, ver, (k * 31 + ver) % 10) for k, ver, _ in rows]
    df = spark.createDataFrame(rows, "k long, ver int, v int")
    got = {r.k: (r.ver, r.v) for r in
           dedupe_last_wins(df, "k", [F.col("ver").desc()]).collect()}
    expected = {}
    for k, ver, v in rows:
        if k not in expected or ver > expected[k][0]:
            expected[k] = (ver, v)
    assert got == expected
