"""Rendering logged conversations as chat text, each conversation once.

Chat services often log a conversation anew after every turn, so a log holds
many snapshots of one conversation, each the beginning of a longer one. Every
turn gets a hash of all turns up to it. A conversation whose last hash is also
that of an earlier turn elsewhere is such a snapshot and is left out; of equal
conversations the one with the smallest id stays.

Turns are ordered by number, then role and text; null numbers come first.
Repeated rows count once, null roles and texts are empty, rows without a
conversation id form one conversation, and further columns are ignored. One
conversation is one row of the result, so its turns meet in one task; a
snapshot or a first turn that many conversations share does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.tables import stage


def _render(turn: Column) -> Column:
    # "<|" marks roles; within a text it is written apart so no text can forge a turn.
    clean = lambda part: F.replace(part, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), clean(turn["role"]), F.lit("|>\n"), clean(turn["text"]), F.lit("\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: conv_id and their ordered ``turns``."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    hashes = F.aggregate(
        "turns", F.array(F.lit("")),
        lambda before, t: F.concat(before, F.array(F.sha2(F.concat_ws(
            "\x1f", F.element_at(before, -1), F.sha2(t["role"], 256), F.sha2(t["text"], 256)), 256))))
    # Written once, as three steps read it.
    logged = stage(gathered.withColumn("hashes", F.slice(hashes, 2, F.size("turns"))), "conversations")

    ends = logged.groupBy(F.element_at("hashes", -1).alias("hash")).agg(
        F.min("conv_id").alias("conv_id"))
    beginnings = (logged.where(F.size("hashes") > 1)
                  .select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("hash"))
                  .distinct())
    kept = ends.join(beginnings, "hash", "left_anti").select(F.col("conv_id").alias("_kept"))
    return (logged.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")), "left_semi")
            .select("conv_id", "turns"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Collapses snapshots and renders the rest: conv_id, n_turns, text."""
    return maximal_conversations(turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", _render), "").alias("text"))
