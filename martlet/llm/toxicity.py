"""Toxicity scores from subword embeddings.

A text is the average of the embeddings of its words' character n-grams,
put through a linear softmax; embeddings and softmax are trained together. A
misspelt or inflected word shares most n-grams with the forms seen in
training, so it scores close to them.

Training reads at most ``max_examples`` labelled texts, chosen by a hash of
their ids, within one Spark task. Scoring covers every whole text.

A text without words scores the share of toxic examples; so does every text
when there are no examples of both labels. Null texts count as empty, repeated
rows score alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUBWORD_BUCKETS = 1 << 17
EMBEDDING_SIZE = 8
EPOCHS = 4
# Subwords without any pull that join every average, so that a few odd words in
# a short text decide nothing, and a factor that lets rare subwords count soon.
PADDING = 400
SHARPNESS = 300
MAX_EXAMPLES = 10_000
# Words whose score a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000

_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    """The distinct words of a text, so that a word said often counts once."""
    return list(dict.fromkeys(_WORD.findall(text.lower())))


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams of 3 and 4, with word borders."""
    marked = f"<{word}>"
    grams = [marked] + [marked[i:i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(gram.encode("utf-8", "replace")) % SUBWORD_BUCKETS for gram in grams]


@dataclass
class ToxicityModel:
    """``weights``: per subword bucket, its pull towards toxic; ``bias``: that of no words."""

    weights: np.ndarray
    bias: float

    def score(self, pull: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(pull + self.bias, -50, 50))))


def fit(texts: list[str], labels: list[int], seed: int = 0) -> ToxicityModel:
    """Trains embeddings and softmax by stochastic gradient steps of adaptive size."""
    toxic = sum(labels)
    if not 0 < toxic < len(labels):
        return ToxicityModel(np.zeros(SUBWORD_BUCKETS, np.float32), 40.0 if toxic else -40.0)
    known: dict[str, np.ndarray] = {}
    bags = []
    for text in texts:
        words = words_of(text)
        for word in words:
            if word not in known:
                known[word] = np.array(subwords(word), np.int32)
        ids = np.concatenate([known[word] for word in words]) if words else np.zeros(0, np.int32)
        unique, counts = np.unique(ids, return_counts=True)
        # All texts are held at once, so their bags are kept small.
        bags.append((unique, counts.astype(np.uint16 if len(ids) < 1 << 16 else np.int32), len(ids)))
    del known

    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (SUBWORD_BUCKETS, EMBEDDING_SIZE)).astype(np.float32)
    softmax = random.normal(0, 0.1, (EMBEDDING_SIZE, 2)).astype(np.float32)
    bias = np.log(np.array([len(labels) - toxic, toxic]) / len(labels))
    seen = np.full(SUBWORD_BUCKETS, 1e-8, np.float32)
    seen_softmax = np.full_like(softmax, 1e-8)
    for _ in range(EPOCHS):
        for i in random.permutation(len(bags)):
            ids, counts, size = bags[i]
            if not size:
                continue
            shares = (counts * (SHARPNESS / (size + PADDING))).astype(np.float32)
            mean = shares @ embeddings[ids]
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = (softmax @ error).astype(np.float32)
            step = np.outer(mean, error).astype(np.float32)
            seen_softmax += step * step
            softmax -= 0.1 * step / np.sqrt(seen_softmax)
            seen[ids] += shares * shares * float(back @ back)
            embeddings[ids] -= np.outer(0.1 * shares / np.sqrt(seen[ids]), back)
    return ToxicityModel(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                   id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> ToxicityModel:
    """Fits a model to labelled documents; rows without a label or id are passed over."""
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
              .where(F.col("_id").isNotNull() & F.col("_label").isin(0, 1))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_examples))
    # At most max_examples rows, so every executor can hold them.
    examples = (documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
                .join(F.broadcast(chosen), "_id").select("_id", "_text", "_label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((row["_id"], row["_text"] or "", row["_label"])
                       for batch in batches for row in batch.to_pylist()))
        model = fit([text for _, text, _ in rows], [label for _, _, label in rows])
        yield pa.record_batch({"weights": pa.array([model.weights.astype("<f4").tobytes()], pa.binary()),
                               "bias": pa.array([model.bias])})

    # All tasks read the documents; only the examples move to the one that fits.
    row = examples.repartition(1).mapInArrow(run, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(row["weights"], "<f4"), row["bias"]) if row else fit([], [])


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """The score, from 0 to 1, of a text column; a text is toxic from 0.5."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        pulls, sizes = np.zeros(REMEMBERED_WORDS), np.zeros(REMEMBERED_WORDS)
        weights = shared.value.weights

        def learn(words: list[str]) -> None:
            for word in words:
                if word not in known:
                    ids = subwords(word)
                    known[word] = len(known)
                    pulls[known[word]], sizes[known[word]] = weights[ids].sum(), len(ids)

        def pull(text: str | None) -> float:
            nonlocal pulls, sizes
            words = words_of(text or "")
            if not words:
                return 0.0
            try:
                at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            except KeyError:
                if len(known) + len(words) > len(pulls):
                    known.clear()
                    size = max(len(words), REMEMBERED_WORDS)
                    pulls, sizes = np.zeros(size), np.zeros(size)
                learn(words)
                at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            return float(pulls[at].sum() * SHARPNESS / (sizes[at].sum() + PADDING))

        for batch in texts:
            yield pd.Series([shared.value.score(pull(text)) for text in batch], dtype=float)

    return lambda text: score(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """doc_id, score and predicted, which is 1 from a score of 0.5."""
    score = toxicity_score(documents.sparkSession, model)
    return (documents.select(F.col(id_column).alias("doc_id"), score(F.col(text_column)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
