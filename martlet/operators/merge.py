"""Set-based merges: upserts, insert-only merges and name lookups.

Parquet tables cannot be updated in place, so each merge returns the merged
table as a DataFrame; the caller writes it to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.joins import MAX_BROADCAST_ROWS, is_small


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert_dimension(target: DataFrame, incoming: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Update-else-insert: a key in ``incoming`` overwrites every column it
    supplies, nulls included; other rows and columns of ``target`` are kept,
    and nothing is deleted.

    One full outer join on the key; a per-column ``when`` (not ``coalesce``)
    lets an incoming null overwrite a stored value.
    """
    keys = _keys(key)
    supplied = [c for c in incoming.columns if c not in keys]
    inc = incoming.select(*keys, *[F.col(c).alias(f"_in_{c}") for c in supplied],
                          F.lit(True).alias("_in_matched"))
    merged = target.join(inc, keys, "full_outer")
    matched = F.col("_in_matched").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in supplied:
            out.append(F.when(matched, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def upsert_fact(target: DataFrame, incoming: DataFrame, key: str | Sequence[str], *,
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Replaces every target row whose key arrives in ``incoming`` and adds
    new keys; an empty ``incoming`` leaves the target unchanged.

    Matching runs on the key over the whole target, so a row whose
    partition column (say, its year) changed still replaces its old version.
    The target is filtered without being shuffled if the incoming keys, or
    else the keys of the target that do not arrive, are few enough to be
    broadcast (``max_rows``); only keys are shuffled to find the latter.
    """
    keys = _keys(key)
    incoming_keys = incoming.select(*keys)
    if is_small(incoming_keys, max_rows):
        kept = target.join(F.broadcast(incoming_keys), keys, "left_anti")
    else:
        others = target.select(*keys).join(incoming_keys, keys, "left_anti").checkpoint(eager=True)
        if is_small(others, max_rows):
            # Null keys never arrive, so here they must find themselves.
            same = reduce(and_, [target[k].eqNullSafe(F.col(f"_kept_{k}")) for k in keys])
            kept = target.join(F.broadcast(others.toDF(*[f"_kept_{k}" for k in keys])), same, "left_semi")
        else:
            kept = target.join(incoming_keys, keys, "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def insert_missing_members(target: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Insert-only merge: adds one bare row per distinct value of ``column``
    in ``values`` that the target lacks; existing rows are never changed."""
    missing = (values.select(column).where(F.col(column).isNotNull()).distinct()
               .join(target.select(column), column, "left_anti"))
    return target.unionByName(missing, allowMissingColumns=True)


def lookup_key_by_name(df: DataFrame, name: str, key: str, out: str = "resolved_id") -> DataFrame:
    """Adds the lowest ``key`` among rows with exactly the same ``name``.

    Matching is byte-exact (no trimming or case folding). A window keeps it to
    one shuffle on the name instead of an aggregate and a join back.
    """
    w = Window.partitionBy(name)
    return df.withColumn(out, F.min(key).over(w))
