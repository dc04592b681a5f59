"""Approximate answers from mergeable sketches.

Each estimate is built map-side per task and merged in one small shuffle,
so its cost does not depend on how the keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.joins import attach_single_row
from martlet.plans.mart import SalesMart


def approx_distinct_customers_by_month(mart: SalesMart, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    f = mart.fact_sales
    return (f.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def approx_order_value_quantiles(mart: SalesMart, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order subtotal per order year.

    A grouped pass after the estimate counts the orders at or below it and
    below it. Where many orders share the estimated value, or a year has few
    orders, the next smaller subtotal may hold a share closer to the quantile;
    the closer of the two is returned.
    """
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    totals = mart.order_totals.select(F.year("order_date").alias("year"),
                                      F.col("subtotal").cast("double").alias("value"))
    estimates = totals.groupBy("year").agg(
        F.percentile_approx("value", list(shares.values()), accuracy).alias("_estimates"))
    compared = totals.join(estimates, "year")
    counts = [F.count("value").alias("_n")]
    for i, name in enumerate(shares):
        estimate = F.col("_estimates")[i]
        counts += [F.any_value(estimate).alias(name),
                   F.count_if(F.col("value") <= estimate).alias(f"_{name}_reached"),
                   F.count_if(F.col("value") < estimate).alias(f"_{name}_below"),
                   F.max(F.when(F.col("value") < estimate, F.col("value"))).alias(f"_{name}_before")]
    away = lambda count, share: F.abs(F.col(count) / F.col("_n") - F.lit(share))
    return compared.groupBy("year").agg(*counts).select("year", *[
        F.when((F.col(f"_{name}_below") > 0)
               & (away(f"_{name}_below", share) < away(f"_{name}_reached", share)), F.col(f"_{name}_before"))
        .otherwise(F.col(name)).alias(name) for name, share in shares.items()])


def approx_top_products(mart: SalesMart, min_share: float = 0.02) -> DataFrame:
    """Products holding at least ``min_share`` of all fact lines.

    Product ids come from a catalog of fixed size, so counting every product
    exactly costs one partial row per product per task; that is cheaper
    than a frequency sketch and its answer is exact (well within the error a
    heavy-hitter sketch would be allowed).
    """
    counts = mart.fact_sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("_n"))
    return (attach_single_row(counts, total)
            .where(F.col("lines") >= F.lit(min_share) * F.col("_n"))
            .select("product_id", F.col("lines").cast("double").alias("approx_lines")))
