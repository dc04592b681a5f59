"""Exact search for the largest inner products with a cover tree.

Queries and data stand in one tree: a node has a centre, the radius that
covers its vectors, and children with smaller radii around centres of their
own. The search walks pairs of nodes, one for queries and one for data. The
centres and radii bound every inner product between the two; a pair is
skipped when that bound is below the worst k-th score of the node's queries.
Only pairs of leaves compute products.

Data and queries are dealt into blocks of bounded size, and each pair of
blocks is one tree. Every query starts with its k-th score against a bounded
sample of the data, so trees prune from their first pair on.

Vectors that are null or hold null or non-finite components take no part, nor
do those of another length than most; of rows with one id one counts. Scores
must fit 63 bits.
Rows with a query's own id are not its candidates. Equal scores go to the
smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.blocks import by_group
from martlet.llm.vectors import best_of, matrix, usable_vectors
from martlet.sources.tables import stage

DATA_BLOCK = 8192
QUERY_BLOCK = 2048
LEAF = 256
SAMPLE = 2048
# Whole numbers up to this size are exact as doubles.
_EXACT = float(1 << 53)


class Node:
    """Vectors of a tree within ``radius`` of ``centre``."""

    __slots__ = ("centre", "radius", "length", "queries", "data", "children")

    def __init__(self, vectors: np.ndarray, members: np.ndarray, centre: int, is_query: np.ndarray):
        self.centre = vectors[centre]
        away = np.linalg.norm(vectors[members] - self.centre, axis=1)
        self.radius = float(away.max())
        self.length = float(np.linalg.norm(self.centre))
        self.queries, self.data = members[is_query[members]], members[~is_query[members]]
        self.children: list[Node] = []
        if len(members) <= LEAF or self.radius == 0:
            return
        # The node's own centre covers first; each next centre is the farthest vector left over.
        cover, groups = 0.6 * self.radius, []
        nearest, owner = away.copy(), np.zeros(len(members), int)
        centres = [centre]
        while nearest.max() > cover and len(centres) < 16:
            far = int(nearest.argmax())
            distance = np.linalg.norm(vectors[members] - vectors[members[far]], axis=1)
            closer = distance < nearest
            nearest[closer], owner[closer] = distance[closer], len(centres)
            centres.append(int(members[far]))
        for i, point in enumerate(centres):
            groups.append((members[owner == i], point))
        if max(len(group) for group, _ in groups) < len(members):
            self.children = [Node(vectors, group, point, is_query) for group, point in groups if len(group)]


def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact up to 63 bits."""
    if np.abs(queries).max() * np.abs(data).max() * data.shape[1] < _EXACT:
        return (queries @ data.T).astype(np.int64)
    return queries.astype(np.int64) @ data.astype(np.int64).T


def search_block(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray,
                 data_ids: np.ndarray, data: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of each query's best ``k`` in ``data`` that reach its floor.

    Vectors hold whole numbers; ``data_ids`` ascend.
    """
    vectors = np.concatenate([data, queries])
    is_query = np.arange(len(vectors)) >= len(data)
    offset = len(data)
    # Scores found so far and where in the data they are, -1 for none; the last column is the worst.
    best = np.full((len(queries), k), np.iinfo(np.int64).min + 1)
    place = np.full((len(queries), k), -1)
    worst = floors.astype(float)
    root = Node(vectors, np.arange(len(vectors)), 0, is_query)

    def bound(a: Node, b: Node) -> float:
        # A little above the bound, for rounding.
        limit = float(a.centre @ b.centre) + a.radius * (b.length + b.radius) + b.radius * a.length
        return limit + 1 + 1e-12 * (a.length + a.radius) * (b.length + b.radius)

    pairs = [(root, root)]
    while pairs:
        a, b = pairs.pop()
        if not len(a.queries) or not len(b.data):
            continue
        mine = a.queries - offset
        if bound(a, b) < worst[mine].min():
            continue
        if a.children or b.children:
            split = [(x, y) for x in a.children or [a] for y in b.children or [b]]
            pairs += sorted(split, key=lambda pair: bound(*pair))
            continue
        scores = products(queries[mine], data[b.data])
        other = query_ids[mine][:, None] != data_ids[b.data]
        better = np.flatnonzero((other & ((scores >= best[mine][:, -1:]) | (place[mine][:, -1:] < 0))).any(axis=1))
        mine = mine[better]
        scores = np.concatenate([best[mine], np.where(other, scores, np.iinfo(np.int64).min + 1)[better]], axis=1)
        places = np.concatenate([place[mine], np.where(other, b.data, -1)[better]], axis=1)
        # Rows of a query's own id rank with those not found, after all others.
        first = np.lexsort((places, -scores, places < 0))[:, :k]
        best[mine] = np.take_along_axis(scores, first, axis=1)
        place[mine] = np.take_along_axis(places, first, axis=1)
        full = place[mine, -1] >= 0
        worst[mine[full]] = np.maximum(worst[mine[full]], best[mine[full], -1])
    for i, (scores, places) in enumerate(zip(best, place)):
        found = places >= 0
        yield int(query_ids[i]), data_ids[places[found]], scores[found]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Components are turned into floor(scale * x) first, so scores are whole
    numbers and exact. ``is_query`` selects queries by ``vec_id``. Returns
    query_id, rank, vec_id and score.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = stage(usable_vectors(vectors, id_column, vector_column)
                 .select("vec_id", whole.alias("vector"), is_query.alias("is_query")), "vectors")
    counts = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    data_blocks = max(1, -(-counts[0] // DATA_BLOCK))
    query_blocks = max(1, -(-counts[1] // QUERY_BLOCK))

    # At most SAMPLE rows.
    sample = (rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector")
              .dropDuplicates(["vec_id"]).toArrow())
    sample_ids = sample["vec_id"].to_numpy()
    sample_vectors = matrix(sample["vector"]) if len(sample) else np.zeros((0, 0))

    @F.pandas_udf("double")
    def floor_of(ids, own):
        scores = np.stack(own.to_numpy()) @ sample_vectors.T
        scores[ids.to_numpy()[:, None] == sample_ids] = -np.inf
        if scores.shape[1] < k:
            return pd.Series(np.full(len(ids), -np.inf))
        return pd.Series(np.partition(scores, -k, axis=1)[:, -k])

    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    data = rows.select("vec_id", "vector", F.lit(None).cast("double").alias("floor"),
                       own(data_blocks).alias("data_block"), blocks(query_blocks).alias("query_block"))
    queries = (rows.where("is_query").withColumn("floor", floor_of("vec_id", "vector"))
               .select("vec_id", "vector", "floor", blocks(data_blocks).alias("data_block"),
                       own(query_blocks).alias("query_block")))

    def work(_: tuple, table: pa.Table) -> Iterator[dict]:
        ids, vectors = table["vec_id"].to_numpy(), matrix(table["vector"])
        floors = table["floor"].to_numpy()
        asks = ~np.isnan(floors)
        held = np.flatnonzero(~asks)
        held = held[np.argsort(ids[held], kind="stable")]
        if not asks.any() or not len(held):
            return
        for query, found, scores in search_block(ids[asks], vectors[asks], floors[asks],
                                                 ids[held], vectors[held], k):
            yield {"query_id": np.full(len(found), query), "vec_id": found, "score": scores}

    found = by_group(data.unionByName(queries), ["data_block", "query_block"], work,
                     "query_id long, vec_id long, score long")
    return best_of(found, k)
