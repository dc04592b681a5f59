"""Model processing on key errors, and members that summaries must not lose.
The people, stores and orders come from the small tables."""

from __future__ import annotations

import pytest

from martlet.plans import cube
from martlet.plans.mart import SalesMart


@pytest.fixture(scope="module")
def mart(spark, odd_dir):
    from martlet.plans.load import MartBuild
    from martlet.sources.tables import SourceTables

    build = MartBuild(SourceTables(spark, odd_dir))
    build.write_all()
    return SalesMart.from_tables(spark, build.out_dir)


def test_processing_stops_or_reports_and_keeps_all_store_names(spark, mart, tmp_path):
    shared = [r.location_id for r in mart.locations_with_store.groupBy("location_id").count()
              .where("count > 1").collect()]
    stopped = {r.object: r.status for r in cube.process_cube(mart, str(tmp_path / "stop")).collect()}
    reported = {r.object: r for r in
                cube.process_cube(mart, str(tmp_path / "report"), on_key_error="report").collect()}
    assert reported["location"].row_count == mart.location_members.count()
    if shared:
        assert stopped["location"] == "failed" and stopped["lines"] == "skipped"
        assert reported["location"].status == "processed_with_errors"
        members = {r.member for r in spark.read.parquet(str(tmp_path / "report/key_errors"))
                   .where("object = 'location'").collect()}
        assert {str(key) for key in shared} <= members
