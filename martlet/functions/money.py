"""Exact money arithmetic and the measure formulas built on it.

Money stays ``decimal(19,4)`` per value; products are cast back to that type
before summing, so sums do not widen to the 38-digit cap, and sums are
reported as ``decimal(38,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.sources.schemas import MONEY, MONEY_SUM


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times a price, exact to four decimal places."""
    return (_c(quantity).cast("decimal(10,0)") * _c(price)).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, as ``decimal(38,4)``; null when all are null."""
    return F.sum(_c(col)).cast(MONEY_SUM)


def add_empty_as_zero(*terms: Column | str) -> Column:
    """Adds terms, treating a null term as 0; null only when every term is null."""
    cols = [_c(t) for t in terms]
    total = F.coalesce(cols[0], F.lit(0).cast(MONEY_SUM))
    for c in cols[1:]:
        total = total + F.coalesce(c, F.lit(0).cast(MONEY_SUM))
    any_present = F.coalesce(*cols).isNotNull()
    return F.when(any_present, total.cast(MONEY_SUM))


def subtract_empty_as_zero(a: Column | str, b: Column | str) -> Column:
    """``a - b`` with an empty operand counted as 0; null only when both are empty."""
    a, b = _c(a), _c(b)
    zero = F.lit(0).cast(MONEY_SUM)
    return F.when(a.isNotNull() | b.isNotNull(),
                  (F.coalesce(a, zero) - F.coalesce(b, zero)).cast(MONEY_SUM))


def order_measure_aggs(prefix: str = "") -> list[Column]:
    """Additive order-grain aggregates over rows of the order totals view.

    Yields ``subtotal``, ``tax_amount``, ``freight`` (null when all inputs are
    null) and ``order_count``. They may be summed again from finer groups.
    """
    return [
        money_sum(f"{prefix}subtotal").alias("subtotal"),
        money_sum(f"{prefix}tax_amount").alias("tax_amount"),
        money_sum(f"{prefix}freight").alias("freight"),
        F.count(F.lit(1)).alias("order_count"),
    ]


def reaggregate_order_measures() -> list[Column]:
    """Re-aggregates partial results of :func:`order_measure_aggs`."""
    return [
        money_sum("subtotal").alias("subtotal"),
        money_sum("tax_amount").alias("tax_amount"),
        money_sum("freight").alias("freight"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    ]


def total_sales(subtotal: Column | str = "subtotal", tax: Column | str = "tax_amount",
                freight: Column | str = "freight") -> Column:
    """Headline measure: subtotal plus tax plus freight, an empty part counting as 0."""
    return add_empty_as_zero(subtotal, tax, freight)
