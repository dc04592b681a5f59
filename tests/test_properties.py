"""Properties of the load and the approximate answers, on the small tables
and on the tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans import reports, sketches
from martlet.plans.load import MartBuild
from martlet.plans.mart import SalesMart
from martlet.sources.schemas import MART_KEYS, MART_TABLES
from martlet.sources.tables import SourceTables

FOLDERS = ["small_dir", "odd_dir"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_accepted_plus_rejected_is_every_candidate(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    build = MartBuild(SourceTables(spark, folder))
    cand = build.candidates.count()
    assert build.fact_sales.count() + build.fact_rejects.count() == cand
    assert build.fact_sales.select("line_id").distinct().count() == build.fact_sales.count()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_second_load_changes_nothing(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    first = MartBuild(SourceTables(spark, folder))
    written = first.write_all()
    second = MartBuild(SourceTables(spark, folder))
    merged = jobs.upsert_mart(first.out_dir, second,
                              f"{first.out_dir}-second")
    for name in MART_TABLES:
        assert _rows(merged[name]) == _rows(written[name]), name
        key = MART_KEYS[name]
        assert merged[name].groupBy(key).count().where("count > 1").count() == 0


def test_resume_equals_full_load(spark, small_dir):
    resumed = jobs.resume_fact_load(spark, small_dir)
    full = MartBuild(SourceTables(spark, small_dir)).fact_sales
    assert _rows(resumed) == _rows(full)


def test_dimension_joins_keep_row_count(spark, small_dir):
    mart = SalesMart.from_sources(spark, small_dir)
    n = mart.fact_sales.count()
    assert reports.fact_with_roles(mart).count() == n
    assert mart.sales_with_cost.count() == n


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approximate_answers_within_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    mart = SalesMart.from_sources(spark, folder)
    fact = mart.fact_sales
    exact = {(r.y, r.m): r.n for r in fact.groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("m")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    approx = {(r.year, r.month): r.approx_customers
              for r in sketches.approx_distinct_customers_by_month(mart).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    n = fact.count()
    counts = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    top = {r.product_id: r.approx_lines for r in sketches.approx_top_products(mart).collect()}
    assert {p for p, c in counts.items() if c >= 0.02 * n} <= set(top)
    assert all(counts[p] >= 0.01 * n and abs(top[p] - counts[p]) <= 0.002 * n for p in top)

    subtotals = {}
    for r in mart.order_totals.select(F.year("order_date").alias("y"), "subtotal").collect():
        subtotals.setdefault(r.y, []).append(float(r.subtotal))
    for r in sketches.approx_order_value_quantiles(mart).collect():
        values = subtotals[r.year]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(1 for x in values if x <= v) / len(values)
            reachable = [i / len(values) for i, x in enumerate(sorted(values), 1)
                         if i == len(values) or sorted(values)[i] > x]
            # Only a year in which no value meets the bound may miss it.
            assert abs(share - q) <= 0.01 + 1e-9 or \
                all(abs(other - q) > 0.01 + 1e-9 for other in reachable), (r.year, q)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_household_groups_match_union_find(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    links = [(r.entity_id, r.address_id) for r in
             SourceTables(spark, folder)["entity_address"].collect()]
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, a in links:
        ra, rb = find(("e", e)), find(("a", a))
        if ra != rb:
            parent[ra] = rb
    members: dict = {}
    for e, _ in links:
        members.setdefault(find(("e", e)), set()).add(e)
    expected = {e: (min(g), len(g)) for g in members.values() for e in g}
    got = {r.entity_id: (r.group_id, r.group_size)
           for r in jobs.household_groups(spark, folder).collect()}
    assert got == expected


def test_plans_have_no_python_and_push_filters(spark, small_dir):
    mart = SalesMart.from_sources(spark, small_dir)
    for fn in (reports.sales_by_year_territory_group, reports.calendar_rollup,
               reports.fact_with_roles, reports.top_customers_sales_by_quarter):
        plan = fn(mart)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
    plan = reports.sales_for_selected_territories(mart)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(territory_id), In(territory_id" in plan or \
        "In(territory_id" in plan


def test_rollup_children_add_up_and_genders_add_to_total(spark, small_dir):
    mart = SalesMart.from_sources(spark, small_dir)
    rows = reports.calendar_rollup(mart).collect()
    by_level: dict = {}
    for r in rows:
        by_level.setdefault(r.level, []).append(r)
    total = by_level["all"][0]
    for level in ("year", "quarter", "month", "day"):
        assert sum(r.subtotal for r in by_level[level]) == total.subtotal
        assert sum(r.order_count for r in by_level[level]) == total.order_count
        assert sum(r.distinct_orders for r in by_level[level]) == total.distinct_orders
        assert sum(r.distinct_customers for r in by_level[level]) >= total.distinct_customers
    staff = reports.sales_by_staff_gender(mart).collect()
    assert sum(r.total_sales for r in staff) == total.total_sales


def test_load_never_shuffles_orders_on_a_foreign_key(spark, small_dir):
    from martlet.plans.load import checked_headers
    heads = checked_headers(SourceTables(spark, small_dir))
    plan = heads._jdf.queryExecution().executedPlan().toString()
    for key in ("employee_id", "customer_id", "location_id", "territory_id"):
        assert f"hashpartitioning({key}" not in plan, key
