"""Sharing order-level charges among order lines without losing a fraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import line_amount, total_sales
from martlet.sources.schemas import MONEY

# A task sorts its lines several times, so it gets about this many at most.
LINES_A_TASK = 250_000
# Money is counted in ten-thousandths, its smallest unit.
UNITS = 10_000


def _units(amount: Column, digits: int) -> Column:
    return (amount * UNITS).cast(f"decimal({digits},0)")


def _in_small_tasks(lines: DataFrame) -> DataFrame:
    """Deals many lines out by order in numbered parts, which Spark does not merge into large ones."""
    spark = lines.sparkSession
    tasks = lines.count() // LINES_A_TASK + 1
    if tasks <= spark.sparkContext.defaultParallelism:
        return lines
    return lines.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "order_id")


def allocate_order_charges(fact: DataFrame, charges: DataFrame) -> DataFrame:
    """Each line with its part of the order's tax and freight, in proportion to its amount.

    Shares are whole numbers of ten-thousandths, rounded down. What is left over
    goes, one unit each, to the lines that lost most by rounding, then to lower
    line ids, so an order's shares add up to its charge. Lines without a positive
    amount get nothing, unless no line has one; then all weigh the same. All steps
    share one shuffle on the order id.
    """
    order = Window.partitionBy("order_id")
    amount = F.col("line_total")
    lines = fact.select("line_id", "order_id", "product_id", line_amount("quantity", "unit_price").alias("line_total"))
    lines = (_in_small_tasks(lines)
             .join(charges.select("order_id", "tax_amount", "freight"), "order_id", "left")
             .withColumn("weight", F.when(amount > 0, _units(amount, 19)).otherwise(F.lit(0).cast("decimal(19,0)")))
             .withColumn("weights", F.sum("weight").over(order)))
    lines = (lines.withColumn("weight", F.when(F.col("weights") > 0, F.col("weight")).otherwise(F.lit(1)))
             .withColumn("weights", F.sum("weight").over(order)))
    for charge, share in (("tax_amount", "tax_share"), ("freight", "freight_share")):
        lines = (lines.withColumn("exact", _units(F.col(charge), 18) * F.col("weight").cast("decimal(19,0)"))
                 .withColumn("lost", F.pmod("exact", "weights"))
                 .withColumn("whole", F.expr("(exact - lost) div weights")))
        left = _units(F.col(charge), 18) - F.sum("whole").over(order)
        lines = lines.withColumn("left", left).withColumn(
            "place", F.row_number().over(order.orderBy(F.desc("lost"), "line_id")))
        extra = F.when(F.col("place") <= F.col("left"), 1).otherwise(0)
        lines = lines.withColumn(share, ((F.col("whole") + extra).cast("decimal(19,0)") / UNITS).cast(MONEY))
    return lines.select("line_id", "order_id", "product_id", "line_total", "tax_share", "freight_share",
                        total_sales("line_total", "tax_share", "freight_share").alias("total_sales"))
