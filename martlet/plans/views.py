"""Derived views over the mart: line amounts, order subtotals and totals,
lines with product cost, and locations with their store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import line_amount, money_sum

ORDER_KEYS = ["order_id", "customer_id", "employee_id", "order_date", "territory_id",
              "location_id"]


def order_line_totals(fact: DataFrame) -> DataFrame:
    """Amount of each line, quantity times unit price. The lines are unique by
    key, so grouping by the key (as a SQL view would) is a plain projection."""
    return fact.select("line_id", "order_id",
                       line_amount("quantity", "unit_price").alias("line_total"))


def order_subtotals(fact: DataFrame) -> DataFrame:
    """Sum of line amounts per order with the order's header keys.

    Tasks sum their own lines before the only shuffle, on the order id, and
    the result stays partitioned by it for the join to the charges. Header
    keys are equal within an order, so any aggregate of them will do. Filter
    ``fact`` by them, not the result, to let the filter reach the scan.
    """
    return (fact.groupBy("order_id")
                .agg(*[F.max(key).alias(key) for key in ORDER_KEYS[1:]],
                     money_sum(line_amount("quantity", "unit_price")).alias("subtotal")))


def order_totals(fact: DataFrame, charges: DataFrame) -> DataFrame:
    """Order-level view: subtotal plus the order's tax and freight.

    Charges are joined after the lines are summed, so tax and freight count
    once per order. Orders without loaded lines are absent.
    """
    return order_subtotals(fact).join(
        charges.select("order_id", "tax_amount", "freight"), "order_id", "left"
    ).select(*ORDER_KEYS, "subtotal", "tax_amount", "freight")


def sales_with_cost(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Lines with the product's current list price and cost, and each times
    quantity. The product table has a fixed size and is broadcast by the
    planner's size check."""
    prices = product.select("product_id", "list_price", "standard_cost")
    return fact.join(prices, "product_id", "left").select(
        *fact.columns, "list_price", "standard_cost",
        line_amount("quantity", "list_price").alias("list_amount"),
        line_amount("quantity", "standard_cost").alias("cost_amount"))


def locations_with_store(location: DataFrame, store: DataFrame) -> DataFrame:
    """Each location with the name of every store at it (null when none).
    A location shared by two stores gives two rows."""
    stores = store.select("location_id", "store_name")
    return location.join(stores, "location_id", "left").select(
        "location_id", "address", "city", "postal_code", "state_id", "store_name")
