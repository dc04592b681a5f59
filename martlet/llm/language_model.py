"""Scoring texts with a word bigram model by deleted interpolation.

The probability of a word after another mixes three estimates: the share of
the pair among all pairs with that first word, the word's share of all words,
and an equal share for every known word. How much each counts depends on how
often the first word was seen: first words fall into buckets by frequency,
and expectation-maximisation finds each bucket's weights on counts held out
from the training texts. The final model counts all training texts.

Counting and look-up share one exchange. Texts are dealt into chunks; a chunk
sends each distinct word and pair once, as a hash with its own counts, to the
bucket of that hash, which adds the counts of all chunks and answers every
chunk with the totals. Neither counts nor texts pass through the driver, which
only sees sums by frequency bucket.

Words are runs without ASCII white space, A-Z lower-cased; each text ends with
an end mark, which also stands before its first word. Null texts are empty.
Rows that repeat are counted and scored as often as they occur, rows without
an id are scored but not trained on, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.blocks import arrow_schema, by_group, deal, pack, unpack
from martlet.llm.words import mix, text_slices, word_hashes
from martlet.sources.tables import stage

CHUNK_BYTES = 16_000_000
BUCKET_BYTES = 40_000_000
FREQUENCY_BUCKETS = 24
ROUNDS = 30
# One in this many training texts is held out while weights are learned.
HELD_OUT = 8
# Estimates are summed up on a grid this fine (per power of two) for learning.
GRID = 8

END = np.array([0x656E64], np.uint64)
_FIRST = np.uint64(0xC2B2AE3D27D4EB4F)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, an end mark after each, and the bounds of the texts."""
    parts, lengths = [], []
    for _, offsets, data in text_slices(texts):
        words, bounds = word_hashes(offsets, data)
        parts.append(np.insert(words, bounds[1:], END[0]))
        lengths.append(np.diff(bounds) + 1)
    lengths = np.concatenate([np.zeros(1, np.int64), *lengths])
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum(lengths)


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; an end mark stands before the first."""
    before = np.concatenate([END, tokens[:-1]]) if len(tokens) else tokens
    return mix(before * _FIRST + tokens)


def frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for unseen first words, then one bucket per power of two."""
    return np.minimum(np.ceil(np.log2(counts + 1.0)), FREQUENCY_BUCKETS - 1).astype(int)


def estimates(pair: np.ndarray, word: np.ndarray, first: np.ndarray, total: int, known: int) -> np.ndarray:
    """The three estimates for every token, as columns; unknown words share one place."""
    return np.stack([pair / np.maximum(first, 1), word / max(total, 1),
                     np.full(len(word), 1 / (known + 1))], axis=1)


def learn_weights(groups: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights per frequency bucket by expectation-maximisation on held-out counts."""
    weights = np.tile([0.3, 0.6, 0.1], (FREQUENCY_BUCKETS, 1))
    for _ in range(ROUNDS):
        parts = weights[groups] * values
        parts *= (counts / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(groups, part, FREQUENCY_BUCKETS) for part in parts.T], axis=1)
        # A little of every estimate stays, so no text becomes impossible.
        sums = sums + 0.01
        # An unseen first word says nothing about pairs.
        sums[0, 0] = 0
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(documents: DataFrame, trains: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Learns from the rows where ``trains`` (over doc_id) holds and scores all.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (the log10 probability under add-one word frequencies) and
    score (under the interpolated model).
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.coalesce(text_column, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    chunks = int(size // CHUNK_BYTES) + 1
    buckets = int(size * 8 // BUCKET_BYTES) + 1
    # The role of a text: 0 only scored, 1 trains, 2 trains but is held out first.
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    role = F.when(F.coalesce(trains, F.lit(False)), F.when(held, 2).otherwise(1)).otherwise(0)
    placed = texts.withColumn("role", role.cast("int"))

    # Held-out texts have chunks of their own, so learning reads no others.
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int") * 2 + (F.col("role") == 2).cast("int")
    placed = placed.withColumn("chunk", chunk)

    def ask(key: tuple, table: pa.Table) -> Iterator[dict]:
        tokens, bounds = tokens_of(table["text"].combine_chunks())
        roles = np.repeat(table["role"].to_numpy(), np.diff(bounds))
        for kind, hashes in ((0, tokens), (1, pairs_of(tokens))):
            values, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place[roles > 0], minlength=len(values)).astype(np.int32)
            for bucket, at in deal((values % np.uint64(buckets)).astype(np.int64), buckets):
                yield {"bucket": [bucket], "kind": [kind], "chunk": [key[0]],
                       # Ascending values, so their differences take less room.
                       "counts": [pack(step=np.diff(values[at] // np.uint64(buckets), prepend=np.uint64(0)),
                                       count=counts[at])]}

    def answer(_: tuple, table: pa.Table) -> Iterator[dict]:
        sent = [unpack(value) for value in table["counts"].to_pylist()]
        values = np.concatenate([np.cumsum(part["step"].to_numpy()) for part in sent])
        counts = np.concatenate([part["count"].to_numpy() for part in sent])
        distinct, place = np.unique(values, return_inverse=True)
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)
        chunk = table["chunk"].to_numpy()
        odd = np.repeat(chunk % 2 == 1, [len(part) for part in sent])
        kept = total - np.bincount(place[odd], counts[odd], len(distinct)).astype(np.int64)
        ends = np.cumsum([len(part) for part in sent])
        word = table["kind"][0].as_py() == 0
        for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
            first = i == 0 and word
            yield {"chunk": [chunk[i]], "bucket": [table["bucket"][0].as_py()], "kind": [0 if word else 1],
                   "tokens": [total.sum() if first else 0], "known": [(total > 0).sum() if first else 0],
                   "kept_tokens": [kept.sum() if first else 0], "kept_known": [(kept > 0).sum() if first else 0],
                   "totals": [pack(total=total[place[a:b]],
                                   **({"kept": kept[place[a:b]]} if chunk[i] % 2 else {}))]}

    asked = by_group(placed, ["chunk"], ask, "bucket int, kind int, chunk int, counts binary", 2 * chunks)
    answers = stage(by_group(asked, ["bucket", "kind"], answer,
                             "chunk int, bucket int, kind int, tokens long, known long, kept_tokens long, "
                             "kept_known long, totals binary"), "ngram-counts")
    sums = answers.agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in
                         ("tokens", "known", "kept_tokens", "kept_known")]).first()
    train_tokens, known, kept_tokens, kept_known = map(int, sums)

    def counted(table: pa.Table, column: str) -> tuple[np.ndarray, ...]:
        """Of every token in a chunk: counts of its pair, itself and the word before; and the texts' bounds."""
        is_text = table["text"].is_valid().to_numpy()
        tokens, bounds = tokens_of(table["text"].filter(pa.array(is_text)).combine_chunks())
        found = []
        answers = table.filter(pa.array(~is_text)).select(["kind", "bucket", "totals"]).to_pylist()
        for kind, hashes in ((0, tokens), (1, pairs_of(tokens))):
            values, place = np.unique(hashes, return_inverse=True)
            totals = np.zeros(len(values), np.int64)
            sent = {row["bucket"]: row["totals"] for row in answers if row["kind"] == kind}
            for bucket, at in deal((values % np.uint64(buckets)).astype(np.int64), buckets):
                totals[at] = unpack(sent[bucket])[column].to_numpy()
            found.append(totals[place])
            if kind == 0:
                end = totals[np.searchsorted(values, END[0])] if len(values) else 0
        word, pair = found
        return pair, word, np.concatenate([[end], word[:-1]]), bounds

    together = placed.select("chunk", "doc_id", "text", *[F.lit(None).cast(kind).alias(name) for name, kind in
                                                         (("bucket", "int"), ("kind", "int"), ("totals", "binary"))])
    together = together.unionByName(answers.select(
        "chunk", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
        "bucket", "kind", "totals"))

    def held_out(_: tuple, table: pa.Table) -> Iterator[dict]:
        pair, word, first, _ = counted(table, "kept")
        level = lambda part, whole: np.where(part > 0, np.round(GRID * np.log2(
            np.maximum(part, 1) / np.maximum(whole, 1))), 1).astype(np.int64)
        keys = np.stack([frequency_bucket(first), level(pair, first), level(word, kept_tokens)], axis=1)
        keys, counts = np.unique(keys, axis=0, return_counts=True)
        yield dict(zip(("frequency", "pair", "word", "count"), (*keys.T, counts)))

    # At most one row per frequency bucket and pair of grid levels.
    rows = (by_group(together.where(F.col("chunk") % 2 == 1), ["chunk"], held_out,
                     "frequency long, pair long, word long, count long", 2 * chunks)
            .groupBy("frequency", "pair", "word").agg(F.sum("count").alias("count")).toArrow())
    level = lambda name: np.where(rows[name].to_numpy() > 0, 0, 2.0 ** (rows[name].to_numpy() / GRID))
    weights = learn_weights(rows["frequency"].to_numpy(), np.stack(
        [level("pair"), level("word"), np.full(len(rows), 1 / (kept_known + 1))], axis=1), rows["count"].to_numpy())

    def score(_: tuple, table: pa.Table) -> Iterator[dict]:
        pair, word, first, bounds = counted(table, "total")
        if len(bounds) < 2:
            return
        values = estimates(pair, word, first, train_tokens, known)
        model = np.log10((weights[frequency_bucket(first)] * values).sum(axis=1))
        base = np.log10((word + 1) / (train_tokens + known + 1))
        total = lambda each: np.add.reduceat(each, bounds[:-1])
        ids = table["doc_id"].filter(table["text"].is_valid())
        yield {"doc_id": ids.combine_chunks(), "n_tokens": np.diff(bounds),
               "n_known": total((word > 0).astype(np.int64)), "base_score": total(base), "score": total(model)}

    return by_group(together, ["chunk"], score, "doc_id long, n_tokens long, n_known long, base_score double, "
                    "score double", 2 * chunks).select(
        "doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
