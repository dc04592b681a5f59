"""Sales as they stood earlier, from every version of the orders and their lines.

A version of an order header or line counts from the month it was modified in
until a version that replaces it arrives. With these intervals each order is
followed through time in one pass, instead of loading the mart anew for every
month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import line_amount, money_sum
from martlet.plans.load import MartBuild, checked_headers, known_products, reject_reason
from martlet.plans.mart import SalesMart
from martlet.sources.schemas import MONEY, MONEY_SUM
from martlet.sources.tables import SourceTables, stage


def orders_as_of(src: SourceTables, day: dt.date) -> DataFrame:
    """The order totals as a load at the end of ``day`` would have given them.

    Only headers and lines modified by then take part, also in the choice of
    the latest version. The other tables keep no history and are read whole.
    """
    known = F.col("modified_date") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    earlier = src.with_tables(**{name: src[name].where(known) for name in ("order_header", "order_detail")})
    return SalesMart.from_build(MartBuild(earlier)).order_totals


def modified_month() -> Column:
    """First day of the month a source row was modified in."""
    return F.trunc(F.col("modified_date").cast("date"), "month")


def monthly_versions(rows: DataFrame, key: str, best_first: list[Column]) -> DataFrame:
    """``rows`` that were the current version of their key at the end of some month.

    ``best_first`` ranks the versions of a key. Each is current from the month
    ``since`` until before the month ``until``, in which a better one had
    arrived; the last has no ``until``. Versions replaced within their own month
    and copies are left out.
    """
    better = Window.partitionBy(key).orderBy(*best_first).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("since", modified_month())
            .withColumn("until", F.min("since").over(better))
            .where("until is null or since < until"))


def sales_restatements(src: SourceTables) -> DataFrame:
    """Orders and total sales of each order year as they stood at the end of every month.

    Header and line versions meet where their intervals overlap. Each meeting
    adds the line's amount in its first month and takes it back after its last.
    Within an order these changes tell when it has lines at all, and so when it
    counts with its tax and freight. The changes are then summed by year and
    month; what is left to add up over time has one row for each of these.
    """
    headers = monthly_versions(src["order_header"], "order_id",
                               [F.col("revision_number").desc(), F.col("modified_date").desc()])
    headers = checked_headers(src, headers, ["since", "until", "tax_amount", "freight"])
    lines = (monthly_versions(src["order_detail"], "line_id", [F.col("modified_date").desc()])
             .select("line_id", "order_id", "product_id", "unit_price", F.col("order_qty").alias("quantity"),
                     F.col("since").alias("_since"), F.col("until").alias("_until"))
             .join(known_products(src), "product_id", "left"))
    # Greatest and least pass over nulls, so an open end stays open only if both are.
    held = (headers.join(lines, "order_id").where(reject_reason().isNull())
            .select("order_id", F.col("since").alias("version"), F.year("order_date").alias("order_year"),
                    "tax_amount", "freight", line_amount("quantity", "unit_price").alias("amount"),
                    F.greatest("since", "_since").alias("first"), F.least("until", "_until").alias("end"))
            .where("end is null or first < end"))
    change = F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("lines"), F.col("amount").alias("subtotal")),
        F.struct(F.col("end").alias("month"), F.lit(-1).alias("lines"),
                 (-F.col("amount")).cast(MONEY).alias("subtotal"))))
    version = ["order_id", "version", "order_year"]
    steps = (held.select(*version, "tax_amount", "freight", change.alias("change"))
             .where("change.month is not null")
             .groupBy(*version, F.col("change.month").alias("month"))
             .agg(F.sum("change.lines").alias("lines"), money_sum("change.subtotal").alias("subtotal"),
                  F.max("tax_amount").alias("tax_amount"), F.max("freight").alias("freight")))
    so_far = Window.partitionBy(*version).orderBy("month")
    present = (F.sum("lines").over(so_far) > 0).cast("int")
    steps = steps.withColumn("present", present)
    turns = F.col("present") - F.lag("present", 1, 0).over(so_far)
    zero = F.lit(0).cast(MONEY_SUM)
    charges = F.coalesce("tax_amount", zero) + F.coalesce("freight", zero)
    changes = stage(steps.withColumn("turns", turns).groupBy("order_year", "month")
                    .agg(F.sum("turns").alias("orders"),
                         money_sum(F.col("subtotal") + F.when(F.col("turns") > 0, charges)
                                   .when(F.col("turns") < 0, -charges).otherwise(zero)).alias("sales")),
                    "sales-changes")

    months = (src["order_header"].select(modified_month().alias("month"))
              .union(src["order_detail"].select(modified_month())).distinct())
    # A few hundred months and years.
    grid = (changes.select("order_year").distinct().join(F.broadcast(months), how="cross")
            .join(changes, ["order_year", "month"], "left"))
    year = Window.partitionBy("order_year").orderBy("month")
    count = F.sum(F.coalesce("orders", F.lit(0))).over(year)
    stood = (grid.withColumn("order_count", count)
             .withColumn("total_sales", F.when(count > 0, F.sum(F.coalesce("sales", zero)).over(year))))
    return (stood.withColumn("restated", (F.col("total_sales") - F.lag("total_sales").over(year)).cast(MONEY_SUM))
            .where("order_count > 0")
            .select("order_year", F.col("month").alias("as_of_month"), "order_count",
                    F.col("total_sales").cast(MONEY_SUM).alias("total_sales"), "restated"))
