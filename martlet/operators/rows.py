"""Row-level operators: latest-version de-duplication, placeholder members,
null handling and helper-column removal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def dedupe_last_wins(df: DataFrame, key: str | Sequence[str],
                     order_by: Sequence[Column | str],
                     tie_break: Sequence[str] = ()) -> DataFrame:
    """Keeps one row per key: the first under ``order_by`` (give descending
    columns for "latest wins").

    One shuffle on the key; each key's versions are ranked within its task,
    so the work stays spread however the rows arrived. Only the key, the
    ordering columns and the columns used downstream travel through the
    shuffle. Rows that tie on ``order_by`` are expected to be copies; pass
    ``tie_break`` columns when they may differ and the pick must not depend
    on arrival order.
    """
    keys = _as_list(key)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order_cols,
                                          *[F.col(c).asc_nulls_last() for c in tie_break])
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def add_default_members(df: DataFrame, row: Mapping[str, object]) -> DataFrame:
    """Appends one placeholder row; columns not given are null."""
    spark = df.sparkSession
    cols = [F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    placeholder = spark.range(1).select(*cols)
    return df.unionByName(placeholder)


def without_reserved_keys(df: DataFrame, key: str, reserved: object) -> DataFrame:
    """Drops source rows whose key is the placeholder's reserved value, so a
    real row can never replace the placeholder."""
    return df.where(~F.col(key).eqNullSafe(F.lit(reserved)))


def default_null_keys(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Sets null foreign keys to their placeholder member, per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turns floating-point NaN into null. Text such as the code 'NAN' is untouched."""
    fixes = {f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    return df.withColumns(fixes) if fixes else df


def drop_helper_columns(df: DataFrame, marker: str = "index") -> DataFrame:
    """Leaves out helper columns whose name contains ``marker``."""
    return df.drop(*[c for c in df.columns if marker in c])
