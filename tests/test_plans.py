"""Physical plans that large tables depend on: what is scanned, shuffled and filtered."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from martlet.plans import views
from martlet.sources.schemas import MART_SCHEMAS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fact(spark, tmp_path_factory):
    # Order 1 has two lines, order 2 has one; the values are made up for the test.
    values = {"order_date": dt.date(2011, 1, 15), "quantity": 2, "unit_price": Decimal("5")}
    rows = [{"line_id": i, "order_id": order, "territory_id": order, "customer_id": 9, "employee_id": 0,
             "location_id": 4, "product_id": 3, **values} for i, order in ((1, 1), (2, 1), (3, 2))]
    schema = MART_SCHEMAS["fact_sales"]
    path = str(tmp_path_factory.mktemp("plans") / "fact")
    spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows],
                          schema).write.parquet(path)
    return spark.read.parquet(path)


def test_order_lines_are_summed_before_their_only_shuffle(fact):
    subtotals = views.order_subtotals(fact.where("territory_id = 1"))
    plan = plan_of(subtotals)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")
    assert "EqualTo(territory_id,1)" in plan
    assert [(r.order_id, r.customer_id, r.subtotal) for r in subtotals.collect()] == [(1, 9, 20)]


def test_many_lines_share_their_charges_in_small_tasks(spark, small_dir, monkeypatch):
    from martlet.plans import charges
    from martlet.plans.mart import SalesMart
    mart = SalesMart.from_sources(spark, small_dir)
    fact, headers = mart.fact_sales, mart.dim_order_charges
    want = sorted(map(tuple, charges.allocate_order_charges(fact, headers).collect()))
    monkeypatch.setattr(charges, "LINES_A_TASK", fact.count() // 20)
    assert charges._in_small_tasks(fact).rdd.getNumPartitions() >= 20
    assert sorted(map(tuple, charges.allocate_order_charges(fact, headers).collect())) == want
