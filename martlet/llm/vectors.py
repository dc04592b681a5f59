"""Shared steps of the vector searches: usable vectors, groups of pairs, final ranks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and vector (doubles) of the rows whose vectors can be compared.

    Leaves out vectors that are null or empty, hold null or non-finite components,
    or have another length than most. Of rows with one id the smallest vector stays.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    whole = (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                            F.col(vector_column).cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)))
    # One row for each length: the most frequent one, then the longest.
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (whole.where(F.size("vector") == (usual["size"] if usual else 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """Ranks each query's finds by score, then smaller vec_id, and keeps the first ``k``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
