"""Market baskets: which products are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.plans.mart import SalesMart
from martlet.sources.tables import stage


def products_bought_together(mart: SalesMart) -> DataFrame:
    """How many orders hold each pair of products, and how far that exceeds chance.

    An order's products are gathered first, each once; they are no more than the
    catalogue has. Pairs then arise row by row and are counted before they are
    shuffled, so what moves is at most one row for each pair and task. A lift
    above 1 tells that the two are bought together more often than two products
    chosen independently.
    """
    baskets = stage(mart.fact_sales.groupBy("order_id").agg(F.collect_set("product_id").alias("products")), "baskets")
    first = baskets.select("products", F.explode("products").alias("product_a"))
    pairs = (first.select("product_a", F.explode(F.filter("products", lambda other: other > F.col("product_a")))
                          .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    single = first.groupBy("product_a").agg(F.count(F.lit(1)).alias("orders_a"))
    orders = baskets.count()
    return (pairs.join(single, "product_a")
            .join(single.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
