"""Load edge cases on small invented source tables (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlet.plans.load import MartBuild
from martlet.sources.schemas import SOURCE_SCHEMAS
from martlet.sources.tables import SourceTables

T0 = dt.datetime(2010, 6, 1)


def _table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(r.get(f.name, T0 if f.name == "modified_date" else None) for f in schema.fields)
         for r in rows], schema)


@pytest.fixture(scope="module")
def build(spark):
    d = Decimal
    t = {
        "country_region": [dict(country_code="NA", name="Namibia"),
                           dict(country_code="NAN", name="Not a real row")],
        "sales_territory": [dict(territory_id=1, name="South", country_code="NA",
                                 territory_group="Africa"),
                            dict(territory_id=0, name="Reserved", country_code="NA",
                                 territory_group="Africa")],
        "state_province": [dict(state_id=1, state_code="KH", country_code="NA", territory_id=1,
                                name="Khomas  ")],
        "product_subcategory": [
            dict(subcategory_id=1, category_id=0, category_name="Reserved", name="Zero"),
            dict(subcategory_id=2, category_id=5, category_name="Old", name="A"),
            dict(subcategory_id=3, category_id=5, category_name="New", name="B")],
        "product": [dict(product_id=1, name="P", list_price=d("0"), standard_cost=d("1"))],
        "person": [dict(entity_id=7, person_type="SP", first_name="S", last_name="P", gender="f"),
                   dict(entity_id=8, person_type="EM", first_name="E", last_name="M"),
                   dict(entity_id=11, person_type="IN", first_name="A", last_name=None)],
        "address": [dict(address_id=i, line1=f"{i} Road", city="Town", state_id=1,
                         postal_code="0001", line2="Unit 1" if i == 12 else None)
                    for i in (11, 12, 21)],
        "entity_address": [dict(entity_id=11, address_id=11, address_type="Home"),
                           dict(entity_id=11, address_id=12, address_type="Shipping"),
                           dict(entity_id=11, address_id=12, address_type="Shipping"),
                           dict(entity_id=50, address_id=21, address_type="Main Office")],
        "store": [dict(entity_id=50, name="Shop", sales_person_id=7),
                  dict(entity_id=51, name="No address", sales_person_id=7),
                  dict(entity_id=52, name="No staff", sales_person_id=None)],
        "sales_customer": [dict(customer_id=1, person_id=11, territory_id=1, account_number="A"),
                           dict(customer_id=2, person_id=None, store_id=50, territory_id=1,
                                account_number="B")],
    }
    heads = [
        dict(order_id=1, revision_number=1, order_date=dt.datetime(2012, 5, 1, 10), customer_id=1,
             sales_person_id=None, territory_id=1, ship_to_address_id=11, tax_amount=d("1"),
             freight=d("1"), modified_date=dt.datetime(2012, 5, 1)),
        dict(order_id=1, revision_number=2, order_date=dt.datetime(2012, 5, 1, 10), customer_id=1,
             sales_person_id=7, territory_id=1, ship_to_address_id=11, tax_amount=None,
             freight=d("2"), modified_date=dt.datetime(2012, 6, 1)),
        dict(order_id=2, revision_number=1, order_date=dt.datetime(2025, 1, 1), customer_id=2,
             sales_person_id=8, territory_id=1, ship_to_address_id=21, tax_amount=d("1"),
             freight=d("1")),
        dict(order_id=3, revision_number=1, order_date=dt.datetime(2013, 1, 1), customer_id=2,
             sales_person_id=8, territory_id=1, ship_to_address_id=21, tax_amount=d("1"),
             freight=d("1")),
    ]
    t["order_header"] = heads + [heads[0]]
    lines = [
        dict(line_id=10, order_id=1, product_id=1, order_qty=1, unit_price=d("5"),
             modified_date=dt.datetime(2012, 5, 1)),
        dict(line_id=10, order_id=1, product_id=1, order_qty=3, unit_price=d("5"),
             modified_date=dt.datetime(2012, 7, 1)),
        dict(line_id=11, order_id=1, product_id=9, order_qty=1, unit_price=d("5")),
        dict(line_id=12, order_id=1, product_id=1, order_qty=0, unit_price=None),
        dict(line_id=13, order_id=2, product_id=1, order_qty=1, unit_price=d("5")),
        dict(line_id=14, order_id=3, product_id=1, order_qty=-1, unit_price=d("5")),
        dict(line_id=15, order_id=99, product_id=1, order_qty=1, unit_price=d("5")),
    ]
    t["order_detail"] = [dict(unit_price_discount=d("0"), **r) for r in lines]
    frames = {name: _table(spark, name, rows) for name, rows in t.items()}
    return MartBuild(SourceTables(spark, "unused", overrides=frames))


def test_placeholders_cannot_be_replaced(build):
    cats = {r.category_id: r.category_name for r in build.table("dim_category").collect()}
    assert cats == {0: None, 5: "New"}
    countries = {r.country_code: r.country_name for r in build.table("dim_country").collect()}
    assert countries == {"NA": "Namibia", "NAN": None}
    terr = [tuple(r) for r in build.table("dim_territory").collect()]
    assert sorted(terr, key=lambda r: r[0]) == [(0, None, None, "NAN"), (1, "South", "Africa", "NA")]


def test_customers_stores_and_employees(build):
    cust = {r.customer_id: (r.first_name, r.last_name, r.location_id)
            for r in build.table("dim_customer").collect()}
    assert cust == {1: ("A", None, 12), 2: (None, None, 0)}
    stores = {r.store_id: (r.location_id, r.employee_id)
              for r in build.table("dim_store").collect()}
    assert stores == {0: (0, 0), 50: (21, 7)}
    assert sorted(r.store_id for r in build.store_rejects.collect()) == [51, 52]
    emp = {r.employee_id: r.gender for r in build.table("dim_employee").collect()}
    assert emp == {0: None, 7: "f"}
    loc = {r.location_id: r.address for r in build.table("dim_location").collect()}
    assert loc[11] == "11 Road " and loc[12] == "12 Road Unit 1" and loc[0] is None


def test_fact_and_rejects(build):
    fact = {r.line_id: (r.quantity, r.employee_id) for r in build.fact_sales.collect()}
    assert fact == {10: (3, 7)}
    rejects = {(r.order_id, r.line_id): r.reason for r in build.fact_rejects.collect()}
    assert rejects[(1, 11)] == "unknown_product"
    assert rejects[(1, 12)] == "null_unit_price"
    assert rejects[(2, 13)] == "date_out_of_calendar"
    assert rejects[(3, 14)] == "unknown_employee"
    assert all(k[0] != 99 for k in rejects)
    charges = {r.order_id: (r.tax_amount, r.freight)
               for r in build.table("dim_order_charges").collect()}
    assert charges[1] == (None, Decimal("2.0000"))
    assert set(charges) == {1, 2, 3}
