"""Text column functions: member labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def member_label(first: Column | str, last: Column | str, key: Column | str) -> Column:
    """``First Last - id`` exactly as stored; null when either name is null.

    ``concat`` (not ``concat_ws``) is used on purpose: it yields null when any
    part is null instead of skipping that part.
    """
    return F.concat(_c(first), F.lit(" "), _c(last), F.lit(" - "), _c(key).cast("string"))


def join_address_lines(line1: Column | str, line2: Column | str) -> Column:
    """``line1 line2``; a missing second line leaves the separating space."""
    return F.concat(_c(line1), F.lit(" "), F.coalesce(_c(line2), F.lit("")))


def amount_text(amount: Column | str, decimals: int = 2) -> Column:
    """Display text: rounded half away from zero, with thousands separators.

    ``round`` on a decimal rounds half up (away from zero); the rounded value
    then has exactly ``decimals`` places, so ``format_number`` only inserts
    separators and never rounds again.
    """
    rounded = F.round(_c(amount), decimals)
    return F.format_number(rounded, decimals)


def currency_text(amount: Column | str, symbol: str = "$", decimals: int = 2) -> Column:
    """Currency display text such as ``$1,234.50`` or ``-$1,234.50``; an
    amount that rounds to zero shows no sign."""
    rounded = F.round(_c(amount), decimals)
    body = amount_text(F.abs(rounded), decimals)
    return F.when(rounded < 0, F.concat(F.lit("-" + symbol), body)).otherwise(
        F.concat(F.lit(symbol), body)
    )
