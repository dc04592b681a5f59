"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, format(v.quantize(Decimal("0.0001")), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (3, round(v, 6))
    if isinstance(v, int):
        return (2, format(Decimal(v).quantize(Decimal("0.0001")), "f"))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
