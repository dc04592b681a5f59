"""Sales as they stood earlier, on one order whose revisions are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlet.plans.history import orders_as_of, sales_restatements
from martlet.sources.schemas import SOURCE_SCHEMAS
from martlet.sources.tables import SourceTables


def day(month, date=10):
    return dt.datetime(2020, month, date)


@pytest.fixture(scope="module")
def revised(spark, small_dir):
    """Order 1 of January: revised in March (tax 5 instead of 1) and, late, in its first revision
    in April. Its line of 2 x 10 becomes 3 x 10 in February, and loses its price in May."""
    src = SourceTables(spark, small_dir)
    known = dict(customer_id=src["sales_customer"].first().customer_id, territory_id=src["sales_territory"].first().territory_id,
                 ship_to_address_id=src["address"].first().address_id)
    heads = [dict(known, order_id=1, revision_number=revision, order_date=day(1), tax_amount=Decimal(tax), modified_date=when)
             for revision, tax, when in ((1, 1, day(1)), (2, 5, day(3)), (1, 9, day(4)))]
    product = src["product"].first().product_id
    lines = [dict(line_id=7, order_id=1, product_id=product, order_qty=quantity, unit_price=price, modified_date=when)
             for quantity, price, when in ((2, Decimal(10), day(1)), (3, Decimal(10), day(2, 5)), (3, None, day(5)))]

    def table(name, rows):
        fields = SOURCE_SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(row.get(field) for field in fields) for row in rows], SOURCE_SCHEMAS[name])

    return src.with_tables(order_header=table("order_header", heads), order_detail=table("order_detail", lines + lines[:1]))


@pytest.mark.parametrize("when, expected", [
    (dt.date(2020, 1, 9), []), (dt.date(2020, 1, 10), [(20, 1)]), (dt.date(2020, 2, 5), [(30, 1)]),
    (dt.date(2020, 3, 9), [(30, 1)]), (dt.date(2020, 4, 30), [(30, 5)]), (dt.date(2020, 5, 31), [])])
def test_an_order_around_its_revisions(revised, when, expected):
    assert [(row.subtotal, row.tax_amount) for row in orders_as_of(revised, when).collect()] == expected


def test_restatements_follow_the_revisions(revised):
    rows = sales_restatements(revised).orderBy("as_of_month").collect()
    assert [(row.order_year, row.as_of_month.month, row.order_count, row.total_sales, row.restated) for row in rows] == [
        (2020, 1, 1, 21, None), (2020, 2, 1, 31, 10), (2020, 3, 1, 35, 4), (2020, 4, 1, 35, 0)]
