"""A document corpus made ready for training: filtered, deduplicated, packed.

Each stage reads what the stage before it wrote. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import line_dedup, near_duplicates, packing, toxicity
from martlet.llm.queries import tokenizer_file
from martlet.sources.tables import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a model fitted to the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(spark, model)(docs["text"]) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated lines out of the texts; every document stays."""
    return line_dedup.dedupe_lines(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest id.

    Rows are numbered first, as ids may repeat or be missing. Of rows with one
    id the content decides, and of equal rows any stays.
    """
    rows = stage(docs.withColumn("_content", F.xxhash64(*docs.columns))
                 .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicate_groups(rows, id_column="_row").select(
        F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_content", "_row")
    kept = (rows.select("_row", "doc_id", "_content").join(groups, "_row")
            .groupBy("component_id").agg(F.min(order)["_row"].alias("_row")))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
