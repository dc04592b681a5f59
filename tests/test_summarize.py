"""The general summarize entry point agrees with the dedicated reports."""

from __future__ import annotations

import pytest

from martlet.plans import reports
from martlet.plans.mart import SalesMart


@pytest.fixture(scope="module")
def mart(spark, small_dir):
    return SalesMart.from_sources(spark, small_dir)


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_processing_works_the_order_totals_out_once(spark, small_dir, tmp_path):
    from martlet.plans import cube
    own = SalesMart.from_sources(spark, small_dir)
    want = _set(own.order_totals)
    cube.process_cube(own, str(tmp_path / "cube"), on_key_error="report")
    assert "Join" not in own.order_totals._jdf.queryExecution().executedPlan().toString()
    assert _set(own.order_totals) == want
    cells = cube.read_cells(spark, str(tmp_path / "cube"))
    keys = ["product_id", "customer_id", "employee_id", "order_date", "territory_id", "location_id"]
    assert _set(cells["distinct_customers"]) == _set(own.fact_sales.select(*keys).distinct())
    assert _set(cells["distinct_orders"]) == _set(own.fact_sales.select(*keys, "order_id").distinct())
