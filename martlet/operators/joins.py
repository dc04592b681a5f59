"""Join helpers that keep large tables from being shuffled without need.

* :func:`broadcast_if_small` broadcasts a side only after checking its row
  count; beyond the limit the planner chooses (sort-merge join, with adaptive
  skew splitting).
* :func:`flag_missing_keys` validates a foreign key of a large table by
  semi-join reduction: it finds the few distinct keys that have no parent
  and broadcasts only those, so the large table is never shuffled on the
  key. That matters for a key such as the placeholder employee 0, which can
  hold most rows and would land in one task of a shuffle join.
* :func:`left_join_skipping_nulls` keeps null keys out of a shuffle, where
  they would all hash to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is broadcast. Key sets of this size take a few tens
# of megabytes per executor.
MAX_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads one row more at most."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. Give it a staged or
    checkpointed DataFrame, or a cheap plan, as the count runs the plan once.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def flag_missing_keys(df: DataFrame, key: str, parent: DataFrame, flag: str, *,
                      parent_key: str | None = None,
                      max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Adds boolean ``flag``: true where ``key`` is not null and has no parent.

    Only distinct keys are shuffled (after a map-side distinct), the orphan
    keys are checkpointed to the shared folder, and the flag is attached by
    a broadcast join when they are few, so ``df`` itself is not shuffled.
    """
    parent_key = parent_key or key
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    missing = keys.join(parents, key, "left_anti").withColumn(flag, F.lit(True))
    missing = missing.checkpoint(eager=True)
    side = broadcast_if_small(missing, max_rows)
    return (df.join(side, key, "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def flag_missing_keys_many(df: DataFrame,
                           checks: Sequence[tuple[str, DataFrame, str, str | None]],
                           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """:func:`flag_missing_keys` for several keys at once.

    ``checks`` holds (key, parent, flag, parent_key) tuples. The orphan sets
    are independent jobs, so they are computed concurrently; the flags are
    then attached by broadcast joins in one pass over ``df``.
    """
    def orphans(check):
        key, parent, flag, parent_key = check
        keys = df.select(key).where(F.col(key).isNotNull()).distinct()
        parents = (parent.select(F.col(parent_key or key).alias(key))
                   .where(F.col(key).isNotNull()))
        missing = keys.join(parents, key, "left_anti").withColumn(flag, F.lit(True))
        missing = missing.checkpoint(eager=True)
        return key, flag, broadcast_if_small(missing, max_rows)

    with ThreadPoolExecutor(max_workers=max(1, len(checks))) as pool:
        sides = list(pool.map(orphans, checks))
    for key, flag, side in sides:
        df = (df.join(side, key, "left")
                .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
    return df


def left_join_skipping_nulls(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` in which rows with a null key bypass the join.

    Null keys never match, but in a shuffle join they would all go to one
    task; here they are unioned back with null columns instead.
    """
    matched = df.where(F.col(key).isNotNull()).join(other, key, "left")
    unmatched = df.where(F.col(key).isNull())
    return matched.unionByName(unmatched, allowMissingColumns=True)


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Appends the columns of ``one_row`` — a global aggregate, which has
    exactly one row — to every row of ``df``.

    The single row is broadcast, so ``df`` is neither shuffled nor multiplied.
    """
    return df.join(F.broadcast(one_row), how="cross")
