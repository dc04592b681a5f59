"""The generated daily calendar (date dimension)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import dates as D
from martlet.sources.schemas import CALENDAR_START, CALENDAR_YEARS, MART_SCHEMAS
from martlet.sources.tables import conform_schema


def date_spine(spark: SparkSession, start: str = CALENDAR_START,
               years: int = CALENDAR_YEARS) -> DataFrame:
    """One row per day from ``start`` up to ``start`` + ``years`` - 1 day.

    Generated with ``spark.range`` so the days are spread over tasks instead
    of being built in one row and exploded.
    """
    first = dt.date.fromisoformat(start)
    end = first.replace(year=first.year + years)
    n_days = (end - first).days
    return spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )


def build_calendar(spark: SparkSession, start: str = CALENDAR_START,
                   years: int = CALENDAR_YEARS) -> DataFrame:
    """The calendar's 14 columns, one row per day, sorted by date.

    Quarter start and end are the earliest and latest day present in each
    year and quarter (a window over at most 92 rows per group).
    """
    d = F.col("date")
    days = date_spine(spark, start, years).select(
        d,
        F.dayofmonth(d).alias("day"),
        D.day_suffix(F.dayofmonth(d)).alias("day_suffix"),
        D.day_name(d).alias("day_name"),
        D.day_of_week(d).alias("day_of_week"),
        D.plain_week(d).alias("week"),
        D.iso_week(d).alias("iso_week"),
        D.month_name(d).alias("month_name"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        D.iso_date_text(d).alias("date_text"),
    )
    w = Window.partitionBy("year", "quarter")
    days = days.withColumns({"quarter_start": F.min(d).over(w), "quarter_end": F.max(d).over(w)})
    return conform_schema(days, MART_SCHEMAS["dim_date"]).orderBy("date")
