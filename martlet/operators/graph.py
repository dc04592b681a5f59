"""Connected components of link tables, as iterated DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.tables import workspace


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Components of an undirected graph: (node, component), its smallest node.

    Only nodes with a link to another node are returned. Two steps alternate:
    first every node hands its larger neighbours to the smallest node it
    knows, then its smaller ones. Each pass shortens long chains by a large
    factor, so the number of passes grows with the logarithm of the longest
    chain. Steps are grouped minima and joins on a node; no neighbour list is
    ever collected. Passes are checkpointed to the shared folder.
    """
    workspace(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
             .where(F.col("node") != F.col("other")).distinct().checkpoint(eager=True))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("_least"))
        larger = (both.join(smallest, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("_least", "node").alias("other")).distinct())
        smallest = larger.groupBy("node").agg(F.min("other").alias("_least"))
        edges = (larger.join(smallest, "node").where(F.col("other") != F.col("_least"))
                 .select(F.col("other").alias("node"), F.col("_least").alias("other"))
                 .unionByName(smallest.withColumnRenamed("_least", "other"))
                 .distinct().checkpoint(eager=True))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % 1_000_003),
                          F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "component").unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state


def linked_groups(links: DataFrame, node: str, via: str) -> DataFrame:
    """Groups ``node`` values that are connected through shared ``via`` values.

    Returns (node, group_id, group_size): group_id is the smallest node of its
    group, group_size the number of distinct nodes in it. Nodes of one ``via``
    value are linked to its smallest node, never to each other.
    """
    pairs = links.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct()
    hubs = pairs.groupBy(via).agg(F.min(node).alias("_hub"))
    components = connected_components(pairs.join(hubs, via), node, "_hub")
    grouped = (pairs.select(node).distinct()
               .join(components.withColumnRenamed("node", node), node, "left")
               .select(node, F.coalesce("component", node).alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select(node, "group_id", "group_size")
