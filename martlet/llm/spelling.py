"""Grouping spelling variants: rare words beside a frequent word one letter away.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. For every word, all deletions and replacements of a letter are
generated as hashes and probed against Bloom filters of the vocabulary, one
filter for each word length. Only the few that pass are written out as words
and shuffled to a join with the vocabulary, which removes the false ones. An
insertion is the other word's deletion, and of two words that differ by a
replacement only the one with the smaller letter generates it, so each pair is
found once.

The filters are broadcast and take at most 64 MB however large the vocabulary
is; beyond some 30 million words more false candidates reach the join, and the
result stays the same. Null words are passed over, repeated rows count as
often as they occur, and an empty table gives an empty result. Lengths count
code points, and words are ordered by code points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bloom import BloomFilter
from martlet.llm.words import mix
from martlet.sources.tables import stage

LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times more often than a word its form must occur.
DOMINANCE = 5
LETTERS = "A-Za-zÀ-ÿ"
# Longer words share a filter.
LONGEST_SHARD = 255
# Places of words whose replacements are generated at a time.
PLACES = 1 << 14

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def document_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and word for every run of letters, A-Z in lower case."""
    capitals = "".join(map(chr, range(65, 91)))
    words = F.regexp_extract_all(F.translate(text_column, capitals, capitals.lower()), F.lit(f"([{LETTERS}]+)"))
    return documents.select(F.col(id_column).alias("doc_id"), F.explode(words).alias("word"))


class WordHashes:
    """Hashes of a batch of words and of all words one letter away from them."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(self.lengths)
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.codes)) - (ends - self.lengths)[self.owner]
        powers = np.full(int(self.lengths.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers)[self.place]
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.values(self.codes) * self.powers, out=sums[1:])
        self._before = sums[:-1] - sums[(ends - self.lengths)[self.owner]]
        self._after = sums[ends[self.owner]] - sums[1:]
        self.hashes = sums[ends] - sums[ends - self.lengths]

    @staticmethod
    def values(codes: np.ndarray) -> np.ndarray:
        return mix(codes.astype(np.uint64) + np.uint64(1))

    def deletions(self) -> np.ndarray:
        """For every place, the hash of its word without the letter there."""
        return self._before + self._after * np.uint64(_INVERSE)

    def replacements(self, places: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """For every place and letter, the hash of the word with that letter there."""
        change = self.values(letters)[None, :] - self.values(self.codes[places])[:, None]
        return self.hashes[self.owner[places]][:, None] + change * self.powers[places][:, None]


def near_candidates(words: list[str], filters: BloomFilter, letters: np.ndarray) -> Iterator[tuple[int, str]]:
    """(position of a word, word that may be near it and in the vocabulary)."""
    batch = WordHashes(words)
    shards = np.minimum(batch.lengths, LONGEST_SHARD)[batch.owner]
    shorter = np.minimum(batch.lengths - 1, LONGEST_SHARD)[batch.owner]
    # Deleting any letter of a run of equal ones gives the same word.
    first = (batch.place == 0) | (batch.codes != np.roll(batch.codes, 1))
    deleted = batch.deletions()
    for shard in np.unique(shards).tolist():
        for near in np.unique(shorter[shards == shard]).tolist():
            places = np.flatnonzero((shards == shard) & (shorter == near) & first)
            if near in filters:
                for at in places[filters.may_hold(near, deleted[places])].tolist():
                    word, place = words[batch.owner[at]], batch.place[at]
                    yield int(batch.owner[at]), word[:place] + word[place + 1:]
        own = np.flatnonzero(shards == shard)
        for start in range(0, len(own), PLACES):
            places = own[start:start + PLACES]
            hashes = batch.replacements(places, letters)
            rows, columns = np.nonzero(letters[None, :] > batch.codes[places][:, None])
            found = filters.may_hold(shard, hashes[rows, columns])
            for at, letter in zip(places[rows[found]].tolist(), letters[columns[found]].tolist()):
                word, place = words[batch.owner[at]], batch.place[at]
                yield int(batch.owner[at]), word[:place] + chr(letter) + word[place + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n, near and near_n for all near words of a vocabulary (word, n), in both directions."""
    length = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    sizes = {row[0]: row[1] for row in vocabulary.groupBy(length).count().collect()}
    found = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    letters = np.array(sorted(ord(row[0]) for row in found if row[0]), np.uint32)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordHashes(batch.column(0).to_pylist())
            yield pa.record_batch({"shard": pa.array(np.minimum(words.lengths, LONGEST_SHARD), pa.int32()),
                                   "hash": pa.array(words.hashes.view(np.int64))})

    filters = vocabulary.sparkSession.sparkContext.broadcast(
        BloomFilter(vocabulary.select("word").mapInArrow(hashed, "shard int, hash long"), sizes))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(near_candidates(batch.column(0).to_pylist(), filters.value, letters))
            at = pa.array([position for position, _ in pairs], pa.int64())
            yield pa.record_batch({"word": batch.column(0).take(at), "n": batch.column(1).take(at),
                                   "near": pa.array([near for _, near in pairs], pa.string())})

    # Words are few bytes but much work, so they are spread anew.
    candidates = vocabulary.select("word", "n").repartition("word").mapInArrow(probe, "word string, n long, near string")
    pairs = candidates.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
        F.col("n").alias("near_n")))))


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Every word of the column ``word`` that is long and frequent enough, with its usual form.

    ``form`` is the near word that occurs most often (then the first in order),
    if it occurs at least ``dominance`` times as often; ``root`` is the end of
    the chain of forms, the word itself if it has none. ``n``, ``n_near`` and
    ``form_n`` count occurrences, near words and occurrences of the form.
    """
    vocabulary = stage(words.where(F.length("word") >= least_length).groupBy("word")
                       .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = (near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    dominant = -F.col("best.minus_n") >= dominance * F.col("n")
    found = stage(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("best.near")).alias("form"),
        F.when(dominant, -F.col("best.minus_n")).alias("form_n")), "word-forms")

    # A form occurs so much more often than its word that chains are short; each pass doubles what it follows.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(most / least_count, 1), dominance)
    links = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1)) if steps >= 1 else 0):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stage(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(links, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
