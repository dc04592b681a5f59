"""The operators applied to the tables of a source folder.

Every function takes a Spark session and the folder and returns a DataFrame
over its whole tables. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import chat, exact_search, language_model, line_dedup, multi_index, near_duplicates
from martlet.llm import notices, packing, passages, subwords, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(column: str, folds: int) -> Column:
    """A fixed fold of an id, from 0, by the checksum of its digits."""
    return F.crc32(F.col(column).cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model fitted to four of five labelled ones."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(id_fold("doc_id", 5) != 0)
    model = toxicity.train_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once, snapshots of longer ones left out."""
    return chat.render_conversations(_table(spark, folder, "conversations"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest whole-number inner product for every 50th vector."""
    return exact_search.exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document, misspelt ones included."""
    return notices.notice_report(notices.find_notices(_table(spark, folder, "documents")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without repeated and nearly repeated lines."""
    documents = _table(spark, folder, "documents")
    return line_dedup.dedupe_lines(documents.select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document piece in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learnt from six of seven."""
    scores = language_model.score_texts(_table(spark, folder, "documents"), id_fold("doc_id", 7) != 2)
    return scores.select("doc_id", (id_fold("doc_id", 7) == 2).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors of every 20th vector."""
    return multi_index.approximate_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return subwords.decode_texts(
        subwords.encode_texts(_table(spark, folder, "documents"), model), model)


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages of 200 bytes that repeat anywhere."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    return passages.remove_repeated_passages(documents).select(
        "doc_id", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
