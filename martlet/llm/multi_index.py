"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half gets the nearest of a few
centroids; the pair of centroids is the vector's cell. A query walks the
cells by the summed distance of its halves to both centroids, nearest first,
until they hold a set share of all vectors, and ranks everything in them by
the exact inner product.

Centroids are fitted to a bounded sample; every vector is indexed. Cells and
the queries that visit them are dealt into blocks, so a cell that holds a
third of all vectors spreads over many tasks.

Vectors that are null, zero or hold null or non-finite components take no
part. Rows with a query's own id are not its candidates. Equal scores go to
the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.blocks import by_group
from martlet.llm.vectors import best_of, matrix, usable_vectors
from martlet.sources.tables import stage

CENTROIDS = 8
SAMPLE = 10_000
# Share of all vectors that a query compares itself with. Vectors without
# clusters need this much to find nine of ten true neighbours.
VISITED = 0.7
BLOCK = 4096


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """k-means centroids, begun at vectors far from one another."""
    centroids = vectors[:1]
    nearest = ((vectors - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < count and nearest.max() > 0:
        centroids = np.vstack([centroids, vectors[nearest.argmax()]])
        nearest = np.minimum(nearest, ((vectors - centroids[-1]) ** 2).sum(axis=1))
    for _ in range(rounds):
        owner = distances(vectors, centroids).argmin(axis=1)
        centroids = np.stack([vectors[owner == i].mean(axis=0) if (owner == i).any() else centroid
                              for i, centroid in enumerate(centroids)])
    return centroids


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, but for each vector's own length."""
    return (centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by the sum of both halves' distances, until they hold ``wanted`` vectors."""
    a, b = np.argsort(first), np.argsort(second)
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    cells, held = [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def approximate_top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                      vector_column: str = "embedding", visited: float = VISITED) -> DataFrame:
    """About the ``k`` largest inner products for every query row.

    ``is_query`` selects queries by ``vec_id``. Returns query_id, rank, vec_id
    and score.
    """
    usable = (usable_vectors(vectors, id_column, vector_column)
              .where(F.exists("vector", lambda x: x != 0))
              .withColumn("is_query", is_query))
    # At most SAMPLE rows.
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    points = matrix(sample["vector"]) if len(sample) else np.zeros((1, 2))
    half = points.shape[1] // 2
    left, right = fit_centroids(points[:, :half], CENTROIDS), fit_centroids(points[:, half:], CENTROIDS)

    @F.pandas_udf("int")
    def cell_of(vector):
        own = np.stack(vector.to_numpy())
        return pd.Series(distances(own[:, :half], left).argmin(axis=1) * len(right)
                         + distances(own[:, half:], right).argmin(axis=1))

    index = stage(usable.withColumn("cell", cell_of("vector")), "index")
    # One row per pair of centroids.
    sizes = np.zeros(len(left) * len(right), np.int64)
    for row in index.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    wanted = max(k + 1, int(np.ceil(visited * sizes.sum())))

    @F.pandas_udf("array<int>")
    def cells_of(vector):
        own = np.stack(vector.to_numpy())
        return pd.Series([nearest_cells(a, b, sizes, wanted) for a, b in
                          zip(distances(own[:, :half], left), distances(own[:, half:], right))])

    visits = (index.where("is_query").select("vec_id", "vector", F.explode(cells_of("vector")).alias("cell")))
    total = index.where("is_query").count()
    query_blocks = max(1, -(-total // BLOCK))
    data_blocks = F.element_at(F.lit([max(1, -(-int(size) // BLOCK)) for size in sizes]), F.col("cell") + 1)
    spread = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    data = index.select("vec_id", "vector", "cell", F.lit(False).alias("asks"),
                        own(data_blocks).alias("data_block"), spread(F.lit(query_blocks)).alias("query_block"))
    asked = visits.select("vec_id", "vector", "cell", F.lit(True).alias("asks"),
                          spread(data_blocks).alias("data_block"), own(F.lit(query_blocks)).alias("query_block"))

    def work(_: tuple, table: pa.Table) -> Iterator[dict]:
        ids, own = table["vec_id"].to_numpy(), matrix(table["vector"])
        asks = table["asks"].to_numpy()
        held_ids, held = ids[~asks], own[~asks]
        if not asks.any() or not len(held):
            return
        for query, vector in zip(ids[asks], own[asks]):
            # Row by row, so equal vectors get equal scores.
            scores = np.einsum("ij,j->i", held, vector)
            others = np.flatnonzero(held_ids != query)
            if len(others) > k:
                least = np.partition(scores[others], -k)[-k]
                others = others[scores[others] >= least]
            others = others[np.lexsort((held_ids[others], -scores[others]))][:k]
            yield {"query_id": np.full(len(others), query), "vec_id": held_ids[others],
                   "score": scores[others]}

    found = by_group(data.unionByName(asked), ["cell", "data_block", "query_block"], work,
                     "query_id long, vec_id long, score double")
    return best_of(found, k)
