"""Numbering of sparse keys, for models and bitmaps that need small numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def number_keys(keys: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """The distinct values of ``key`` with a ``number`` from 0 up, anew for each value of ``within``.

    The keys are dealt into 1024 parts by their hash and counted in each, so no
    task sees them all. The numbers of the parts interleave; a few stay unused
    at the upper end. Equal keys always get equal numbers. A null key gets none.
    """
    part = F.pmod(F.xxhash64(key), F.lit(PARTS))
    place = F.row_number().over(Window.partitionBy(*within, part).orderBy(key)) - 1
    return (keys.select(*within, key).where(F.col(key).isNotNull()).distinct()
            .withColumn("number", place.cast("long") * PARTS + part))
