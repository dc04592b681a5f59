"""A hand-computed mart: four orders whose every total is known.

Products (id, list price, cost): (1, 100, 60), (2, 10, 4) and the unsold
(3, 50, 20). Salesperson 7 is M and 8 is F. Order 101 (customer 1, staff 7,
2011-01-15, tax 16, freight 5) has lines (1, 2 x 90) and (2, 3 x 10); order
102 (customer 2, staff 8, 2011-04-02, tax 4, freight 1) has (2, 5 x 9);
order 103 (customer 1, no staff, 2012-01-10, tax 8, no freight) has
(1, 1 x 100); order 104 (customer 2, staff 7, 2012-02-01) has no lines.
The people, places and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.plans import baskets, charges, reports
from martlet.plans.load import MartBuild, reconcile_fact_load
from martlet.plans.mart import SalesMart
from martlet.sources.schemas import SOURCE_SCHEMAS
from martlet.sources.tables import SourceTables

T0 = dt.datetime(2010, 6, 1)


def _table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name, T0 if f.name == "modified_date" else None)
                  for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def mart(spark):
    d = Decimal
    t = {
        "country_region": [dict(country_code="GB", name="United Kingdom")],
        "sales_territory": [dict(territory_id=1, name="UK", country_code="GB",
                                 territory_group="Europe")],
        "state_province": [dict(state_id=1, state_code="EN", country_code="GB",
                                territory_id=1, name="England")],
        "product_subcategory": [dict(subcategory_id=5, category_id=9, category_name="Bikes",
                                     name="Road")],
        "product": [dict(product_id=1, name="P1", list_price=d("100"), standard_cost=d("60"),
                         subcategory_id=5),
                    dict(product_id=2, name="P2", list_price=d("10"), standard_cost=d("4")),
                    dict(product_id=3, name="P3", list_price=d("50"), standard_cost=d("20"),
                         subcategory_id=5)],
        "person": [dict(entity_id=7, person_type="SP", first_name="Sam", last_name="Ode",
                        gender="M"),
                   dict(entity_id=8, person_type="SP", first_name="Fay", last_name="Lin",
                        gender="F"),
                   dict(entity_id=11, person_type="IN", first_name="Ana", last_name="Oak"),
                   dict(entity_id=12, person_type="IN", first_name="Bo", last_name="Ray")],
        "address": [dict(address_id=21, line1="1 Main St", city="Leeds", state_id=1,
                         postal_code="LS1")],
        "entity_address": [dict(entity_id=11, address_id=21, address_type="Home"),
                           dict(entity_id=12, address_id=21, address_type="Home")],
        "store": [],
        "sales_customer": [dict(customer_id=1, person_id=11, territory_id=1, account_number="A1"),
                           dict(customer_id=2, person_id=12, territory_id=1, account_number="A2")],
    }
    headers = [(101, 1, 7, dt.datetime(2011, 1, 15), d("16"), d("5")),
               (102, 2, 8, dt.datetime(2011, 4, 2), d("4"), d("1")),
               (103, 1, None, dt.datetime(2012, 1, 10), d("8"), None),
               (104, 2, 7, dt.datetime(2012, 2, 1), d("3"), d("1"))]
    t["order_header"] = [dict(order_id=o, revision_number=1, order_date=when, customer_id=c,
                              sales_person_id=sp, territory_id=1, ship_to_address_id=21,
                              bill_to_address_id=21, tax_amount=tax, freight=fr)
                         for o, c, sp, when, tax, fr in headers]
    lines = [(1, 101, 1, 2, d("90")), (2, 101, 2, 3, d("10")), (3, 102, 2, 5, d("9")),
             (4, 103, 1, 1, d("100"))]
    t["order_detail"] = [dict(line_id=i, order_id=o, product_id=p, order_qty=q, unit_price=u,
                              unit_price_discount=d("0"))
                         for i, o, p, q, u in lines]
    frames = {name: _table(spark, name, rows) for name, rows in t.items()}
    build = MartBuild(SourceTables(spark, "unused", overrides=frames))
    return SalesMart.from_build(build)


def test_load_counts(mart):
    assert mart.fact_sales.count() == 4
    rejects = mart.build.fact_rejects.collect()
    assert [(r.order_id, r.reason) for r in rejects] == [(104, "no_lines")]


def test_order_measures_count_charges_once(mart):
    r = reports.order_measures(mart.order_totals, []).collect()[0]
    assert (r.subtotal, r.tax_amount, r.freight, r.total_sales) == (355, 28, 6, 389)


def test_male_female_unknown_add_up_to_total(mart):
    rows = reports.sales_by_staff_gender(mart).collect()
    assert sum(r.total_sales for r in rows) == 389


def _rows(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_running_totals_and_growth_over_month_gaps(mart):
    assert _rows(reports.year_to_date_sales(mart), "year", "month", "month_sales", "ytd_sales") == {
        (2011, 1, 231, 231), (2011, 4, 50, 281), (2012, 1, 108, 108)}
    # No month follows directly on another one with sales.
    assert _rows(reports.monthly_sales_growth(mart), "year", "month", "previous_sales", "growth") == {
        (2011, 1, None, None), (2011, 4, None, None), (2012, 1, None, None)}


def test_customers_and_staff(mart):
    assert _rows(reports.top_customers(mart), "rank", "customer_id", "total_sales") == {(1, 1, 339), (2, 2, 50)}
    assert _rows(reports.top_customers(mart, n=1), "rank", "customer_id", "total_sales") == {(1, 1, 339)}
    first, second, third = dt.date(2011, 1, 15), dt.date(2011, 4, 2), dt.date(2012, 1, 10)
    assert _rows(reports.customer_order_history(mart), "customer_id", "first_order_date",
                 "last_order_date", "order_count", "total_sales") == {
        (1, first, third, 2, 339), (2, second, second, 1, 50)}
    assert _rows(reports.employee_sales(mart), "employee_id", "order_count", "total_sales") == {
        (7, 1, 231), (8, 1, 50)}


def test_places_and_subcategories(mart):
    assert _rows(reports.sales_by_ship_to_city(mart), "city", "order_count", "total_sales") == {
        ("Leeds", 3, 389)}
    assert _rows(reports.sales_by_ship_to_country(mart), "country_code", "country_name",
                 "order_count", "total_sales") == {("GB", "United Kingdom", 3, 389)}
    assert _rows(reports.line_revenue_by_subcategory_with_unknown(mart), "subcategory_id",
                 "line_revenue", "line_count") == {(5, 280, 2), (0, 75, 2)}


def test_null_gender_stands_beside_its_total(mart):
    rows = _rows(reports.cross_totals_group_year_gender(mart).where("territory_group = 'Europe'"),
                 "year", "gender", "grouping_id", "total_sales", "order_count")
    assert {row for row in rows if row[0]} == {
        (2011, "M", 0, 231, 1), (2011, "F", 0, 50, 1), (2012, None, 0, 108, 1),
        (2011, None, 1, 281, 2), (2012, None, 1, 108, 1)}


def test_order_and_line_grains_by_month(mart):
    assert _rows(reports.order_and_line_measures_by_month(mart), "year", "month", "total_sales",
                 "order_count", "quantity", "line_count", "list_amount", "cost_amount",
                 "distinct_orders") == {
        (2011, 1, 231, 1, 5, 2, 230, 132, 1), (2011, 4, 50, 1, 5, 1, 50, 20, 1),
        (2012, 1, 108, 1, 1, 1, 100, 60, 1)}


def test_a_change_is_late_after_thirty_days_not_at_them(spark):
    headers = spark.createDataFrame([(1, dt.datetime(2011, 1, 1))], "order_id long, order_date timestamp")
    lines = spark.createDataFrame(
        [(1, 1, dt.datetime(2011, 1, 31)), (2, 1, dt.datetime(2011, 1, 2)),
         (2, 1, dt.datetime(2011, 1, 31, 0, 0, 1))],
        "line_id long, order_id long, modified_date timestamp")
    assert _rows(reports.late_line_changes(headers, lines), "line_id", "days_late", "versions") == {(2, 30, 2)}


def test_products_of_one_order(mart):
    rows = baskets.products_bought_together(mart).collect()
    assert [tuple(row) for row in rows] == [(1, 2, 1, 2, 2, 0.75)]


def test_retention_over_a_gap_of_months(mart):
    january, april = dt.date(2011, 1, 1), dt.date(2011, 4, 1)
    assert {tuple(row) for row in reports.customer_retention(mart).collect()} == {
        (january, 0, 1, 1, 1.0, 231), (january, 12, 1, 1, 1.0, 108), (april, 0, 1, 1, 1.0, 50)}


def test_shares_of_charges_add_up(mart):
    d = Decimal
    rows = charges.allocate_order_charges(mart.fact_sales, mart.dim_order_charges)
    assert _rows(rows, "line_id", "line_total", "tax_share", "freight_share", "total_sales") == {
        (1, 180, d("13.7143"), d("4.2857"), 198), (2, 30, d("2.2857"), d("0.7143"), 33), (3, 45, 4, 1, 50),
        (4, 100, 8, None, 108)}


def test_every_line_has_one_outcome(spark, mart):
    lines = mart.build.sources["order_detail"]
    # Line 1 was changed later and arrived twice then; line 9 has no order, line 8 no price.
    later = lines.where("line_id = 1").withColumn("modified_date", F.lit(dt.datetime(2012, 5, 1)).cast("timestamp_ntz"))
    lost = lines.where("line_id = 2").withColumns({"line_id": F.lit(9).cast("long"), "order_id": F.lit(999).cast("long")})
    unpriced = lines.where("line_id = 4").withColumns(
        {"line_id": F.lit(8).cast("long"), "unit_price": F.lit(None).cast("decimal(19,4)")})
    sources = mart.build.sources.with_tables(
        order_detail=lines.union(later).union(later).union(lost).union(unpriced))
    assert {tuple(row) for row in reconcile_fact_load(sources).collect()} == {
        (2011, "loaded", 3, 255), (2012, "loaded", 1, 100), (2011, "superseded", 1, 180), (2011, "repeated", 1, 180),
        (None, "no_order", 1, 30), (2012, "null_unit_price", 1, None)}
