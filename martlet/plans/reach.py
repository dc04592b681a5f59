"""How many different customers and orders the product categories reach.

Distinct counts of months or categories do not add up, as one customer buys in
several. The summary written here keeps them mergeable: customers and orders are
numbered from 0 up, and each month and category holds a bit for every number.
Combining months or categories means combining the bits, which are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.numbering import number_keys
from martlet.plans.mart import SalesMart
from martlet.sources.tables import stage, write_table

REACH_MONTHS = (1, 3, 12)


def write_reach_summary(mart: SalesMart, target: str) -> None:
    """Writes ``customers`` and ``orders`` under ``target``: a bitmap for each month, category and part.

    A part holds 32,768 numbers. An order belongs to one month, so orders are
    numbered anew each month and stand close together there.
    """
    categories = (mart.dim_product.join(mart.dim_subcategory, "subcategory_id", "left")
                  .select("product_id", "category_id"))
    bought = (mart.fact_sales.join(categories, "product_id", "left")
              .select(F.trunc("order_date", "month").alias("month"), "category_id", "customer_id", "order_id")
              .distinct())
    bought = stage(bought, "category-orders")
    for name, key, within in (("customers", "customer_id", []), ("orders", "order_id", ["month"])):
        numbered = (bought.select("month", "category_id", key).distinct()
                    .join(number_keys(bought, key, within), [*within, key]))
        write_table(numbered.groupBy("month", "category_id", F.bitmap_bucket_number("number").alias("part"))
                    .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")), f"{target}/{name}")


def _levels(summary: DataFrame) -> DataFrame:
    """The summary with a second level that combines all categories."""
    whole = summary.groupBy("month", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
    return (summary.withColumn("level", F.lit("category"))
            .unionByName(whole.withColumns({"level": F.lit("all"), "category_id": F.lit(None).cast("long")})))


def _filled(rows: DataFrame, months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with an empty row for each month that one of the ``keys`` lacks, and ``at``, the month's number."""
    grid = rows.select(*keys).distinct().join(F.broadcast(months), how="cross").alias("grid")
    same = F.col("grid.month") == F.col("held.month")
    for key in keys:
        same &= F.col(f"grid.{key}").eqNullSafe(F.col(f"held.{key}"))
    others = [f"held.{name}" for name in rows.columns if name not in (*keys, "month")]
    return (grid.join(rows.alias("held"), same, "left").select("grid.*", *others)
            .withColumn("at", F.year("month") * 12 + F.month("month")))


def rolling_category_reach(spark: SparkSession, target: str, spans: Sequence[int] = REACH_MONTHS) -> DataFrame:
    """Distinct customers and orders of each category, and of all, over the last ``spans`` months.

    Answered from the summary under ``target`` alone. Each month with sales has a
    row for every category sold within the longest span.
    """
    customers, orders = (_levels(spark.read.parquet(f"{target}/{name}")) for name in ("customers", "orders"))
    months = spark.read.parquet(f"{target}/orders").select("month").distinct()
    keys = ["level", "category_id"]

    def recent(span: int, *within: str):
        return Window.partitionBy(*keys, *within).orderBy("at").rangeBetween(1 - span, 0)

    # Customers return, so their bits are combined over the months of a span.
    held = _filled(customers, months, [*keys, "part"])
    people = (held.select("month", *keys, *[F.bitmap_count(F.bitmap_or_agg("bits").over(recent(span, "part")))
                                            .alias(f"customers_{span}m") for span in spans])
              .groupBy("month", *keys)
              .agg(*[F.sum(f"customers_{span}m").alias(f"customers_{span}m") for span in spans]))
    # An order has one date, so its months do add up.
    counts = orders.groupBy("month", *keys).agg(F.sum(F.bitmap_count("bits")).alias("orders"))
    placed = (_filled(counts, months, keys)
              .select("month", *keys, *[F.coalesce(F.sum("orders").over(recent(span)), F.lit(0)).alias(f"orders_{span}m")
                                        for span in spans]))
    same = ((F.col("p.month") == F.col("o.month")) & (F.col("p.level") == F.col("o.level"))
            & F.col("p.category_id").eqNullSafe(F.col("o.category_id")))
    return (people.alias("p").join(placed.alias("o"), same)
            .where(F.col(f"orders_{max(spans)}m") > 0)
            .select("p.month", "p.level", "p.category_id", *[f"customers_{span}m" for span in spans],
                    *[f"orders_{span}m" for span in spans]))
