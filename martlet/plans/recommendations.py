"""Recommending products to customers from what all customers bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.numbering import number_keys
from martlet.plans.mart import SalesMart
from martlet.sources.tables import stage

# Products whose factors are sent to the tasks at once, about 100 MB at rank 24.
PRODUCT_BLOCK = 1_000_000
# Scores that a task holds at once.
SCORES = 8_000_000


def recommend(bought: DataFrame, count: int = 10, rank: int = 8, penalty: float = 1.0, trust: float = 1.0,
              rounds: int = 10, seed: int = 7, block: int = PRODUCT_BLOCK) -> DataFrame:
    """The ``count`` products that each customer most likely buys next, without those already bought.

    ``bought`` holds ``customer_id``, ``product_id`` and how many ``times`` it was
    bought, one row for each pair. Customers and products get ``rank`` factors
    each, fitted by alternating least squares; ``trust`` is the weight of each
    purchase against the absence of one, ``penalty`` keeps the factors small.
    Customers are then scored where they are, against one block of products
    after the other. A customer who has bought nearly everything gets fewer
    products. Equal scores are ordered by product id.
    """
    customers = stage(number_keys(bought, "customer_id").withColumnRenamed("number", "customer"), "customer-numbers")
    products = stage(number_keys(bought, "product_id").withColumnRenamed("number", "product"), "product-numbers")
    pairs = stage(bought.join(customers, "customer_id").join(products, "product_id")
                  .select(F.col("customer").cast("int"), F.col("product").cast("int"), "customer_id", "product_id",
                          F.col("times").cast("float")), "purchases")
    if pairs.isEmpty():
        return _ranked(pairs.select("customer_id", "product_id", F.col("times").cast("double").alias("score")), count)
    model = ALS(rank=rank, regParam=penalty, alpha=trust, maxIter=rounds, seed=seed, implicitPrefs=True,
                userCol="customer", itemCol="product", ratingCol="times", checkpointInterval=5).fit(pairs)
    owned = pairs.groupBy("customer").agg(F.first("customer_id").alias("customer_id"),
                                          F.collect_list("product_id").alias("owned"))
    asking = stage(owned.join(model.userFactors.withColumnRenamed("id", "customer"), "customer")
                   .select("customer_id", "owned", "features"), "customer-factors")
    offers = stage(products.join(model.itemFactors.withColumnRenamed("id", "product"), "product")
                   .withColumn("block", F.floor(F.col("product") / block)), "product-factors")
    found = None
    for number in range(int(offers.agg(F.max("block")).first()[0]) + 1):
        part = offers.where(F.col("block") == number).select("product_id", "features").toArrow()
        best = asking.mapInArrow(_scorer(part, count), "customer_id long, product_id long, score double")
        found = best if found is None else found.unionByName(best)
    return _ranked(found, count)


def _scorer(products: pa.Table, count: int):
    """Scores customers against some products and keeps the best ``count`` of each."""
    order = np.argsort(products["product_id"].to_numpy())
    ids = products["product_id"].to_numpy()[order]
    factors = np.array(products["features"].to_pylist(), np.float64).reshape(len(ids), -1)[order]
    step = max(1, SCORES // max(1, len(ids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                scores = np.array(rows.column("features").to_pylist(), np.float64) @ factors.T
                for own, line in zip(rows.column("owned"), scores):
                    held = own.values.to_numpy(zero_copy_only=False)
                    at = np.minimum(np.searchsorted(ids, held), len(ids) - 1)
                    line[at[ids[at] == held]] = -np.inf
                # Those equal to the last score stay, and the ranking decides among them.
                last = np.partition(scores, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
                row, at = np.nonzero((scores >= last[:, None]) & np.isfinite(scores))
                yield pa.record_batch([rows.column("customer_id").take(pa.array(row)), pa.array(ids[at]),
                                       pa.array(scores[row, at])], names=["customer_id", "product_id", "score"])

    return run


def _ranked(found: DataFrame, count: int) -> DataFrame:
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("customer_id", "rank", "product_id", "score"))


def product_recommendations(mart: SalesMart) -> DataFrame:
    """Ten products for each buying customer that the customer has not bought yet, best first."""
    return recommend(mart.fact_sales.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times")))
