"""Monthly sales forecast per selling territory.

Each territory's monthly total sales are fitted with a least-squares linear
trend plus an additive month-of-year effect. The fit needs only a handful of
sums per territory, computed by grouped aggregation, so the work is spread
over tasks and nothing but the final table is produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import order_measure_aggs, total_sales
from martlet.operators.joins import attach_single_row
from martlet.plans.mart import SalesMart


def monthly_sales_by_territory(mart: SalesMart) -> DataFrame:
    """(territory_id, m, sales): m is the month index (year * 12 + month - 1).

    Months without orders between a territory's first order month and the
    last order month overall are filled with 0, so gaps count as no sales.
    """
    ot = mart.order_totals.withColumn(
        "m", F.year("order_date") * 12 + F.month("order_date") - 1)
    monthly = (ot.groupBy("territory_id", "m").agg(*order_measure_aggs())
               .select("territory_id", "m", total_sales().cast("double").alias("sales")))
    last = monthly.agg(F.max("m").alias("last_m"))
    spans = attach_single_row(monthly.groupBy("territory_id").agg(F.min("m").alias("first_m")),
                              last)
    spine = spans.select("territory_id",
                         F.explode(F.sequence("first_m", "last_m")).alias("m"))
    return (spine.join(monthly, ["territory_id", "m"], "left")
            .select("territory_id", "m", F.coalesce("sales", F.lit(0.0)).alias("sales")))


def monthly_sales_forecast(mart: SalesMart, horizon: int = 6) -> DataFrame:
    """Forecast of total sales per selling territory for the ``horizon``
    months after the last order month: linear trend plus month-of-year effect."""
    series = monthly_sales_by_territory(mart)
    fit = series.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("m").alias("st"), F.sum("sales").alias("sy"),
        F.sum(F.col("m") * F.col("m")).alias("stt"), F.sum(F.col("m") * F.col("sales")).alias("sty"),
        F.max("m").alias("last_m"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    season = (series.join(fit.select("territory_id", "slope", "intercept"), "territory_id")
              .withColumn("moy", F.col("m") % 12)
              .groupBy("territory_id", "moy")
              .agg(F.avg(F.col("sales") - F.col("intercept") - F.col("slope") * F.col("m"))
                   .alias("season")))
    overall_last = fit.agg(F.max("last_m").alias("end_m"))
    future = attach_single_row(fit, overall_last).select(
        "territory_id", "slope", "intercept", "n",
        F.explode(F.sequence(F.col("end_m") + 1, F.col("end_m") + horizon)).alias("m"))
    out = (future.withColumn("moy", F.col("m") % 12)
           .join(season, ["territory_id", "moy"], "left")
           .withColumn("forecast_sales",
                       F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("m")
                                  + F.coalesce("season", F.lit(0.0)))))
    names = mart.dim_territory.select("territory_id", "territory_name")
    return out.join(names, "territory_id", "left").select(
        "territory_id", "territory_name",
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "forecast_sales", F.col("slope").alias("trend_per_month"),
        F.col("n").cast("bigint").alias("months_fitted"))
