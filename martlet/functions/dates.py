"""Calendar column functions, all built-in Spark expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_suffix(day: Column | str) -> Column:
    """English ordinal suffix of a day of month: 1st, 2nd, 3rd, 4th, 11th, 22nd."""
    d = _c(day)
    return (
        F.when(d.between(10, 19), F.lit("th"))
        .when(d % 10 == 1, F.lit("st"))
        .when(d % 10 == 2, F.lit("nd"))
        .when(d % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def day_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. ``Saturday``."""
    return F.date_format(_c(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_c(d), "MMMM")


def day_of_week(d: Column | str) -> Column:
    """Weekday number with Sunday = 1 and Saturday = 7."""
    return F.dayofweek(_c(d))


def plain_week(d: Column | str) -> Column:
    """Week of year whose week 1 holds 1 January and whose weeks start on Sunday."""
    d = _c(d)
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_c(d))


def iso_date_text(d: Column | str) -> Column:
    """The date as ten characters, ``yyyy-MM-dd``."""
    return F.date_format(_c(d), "yyyy-MM-dd")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def year_end(d: Column | str) -> Column:
    return F.make_date(F.year(_c(d)), F.lit(12), F.lit(31))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return _c(year) * 12 + _c(month) - 1
