"""Blocked Bloom filters for hashes that tasks hold as numpy arrays.

All bits of a key lie in one 64-bit word, so a probe reads one place in
memory. Keys may be dealt into shards with words of their own, in proportion
to their number. The filter is built by tasks, a segment each, and has a
bounded size: with more keys than fit well it lets more others through, but
it never misses a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.blocks import by_group
from martlet.llm.words import mix

# Keys of one word: about 16 bits each.
KEYS_PER_WORD = 4
# 64 MB.
MOST_WORDS = 1 << 23
LEAST_WORDS = 64
SEGMENT_WORDS = 1 << 13


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The word that holds only the four bits of each hash."""
    spread, one = mix(hashes.view(np.uint64)), np.uint64(1)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= one << ((spread >> np.uint64(shift)) & np.uint64(63))
    return bits


class BloomFilter:
    """Tells which 64-bit hashes may belong to a shard's keys."""

    def __init__(self, keys: DataFrame, sizes: dict[int, int], most_words: int = MOST_WORDS):
        """``keys`` has a shard (int) and a hash (long); ``sizes`` counts the keys of every shard."""
        share = min(1 / KEYS_PER_WORD, most_words / max(1, sum(sizes.values())))
        self._words = {shard: max(LEAST_WORDS, int(size * share)) for shard, size in sorted(sizes.items())}
        ends = np.cumsum([0, *self._words.values()])
        self._start = dict(zip(self._words, ends.tolist()))
        self._held = np.zeros(int(ends[-1]), np.uint64)
        if not sizes:
            return
        place = F.create_map(*[F.lit(value) for shard in self._words for value in (
            shard, f"{self._start[shard]} {self._words[shard]}")])[F.col("shard")]
        start, words = (F.split(place, " ")[i].cast("long") for i in (0, 1))
        at = start + F.pmod(F.col("hash"), words)
        rows = keys.select(at.alias("at"), "hash", F.floor(at / SEGMENT_WORDS).cast("int").alias("segment"))

        def fill(key: tuple, table: pa.Table) -> Iterator[dict]:
            words = np.zeros(SEGMENT_WORDS, np.uint64)
            np.bitwise_or.at(words, table["at"].to_numpy() - key[0] * SEGMENT_WORDS, _bits(table["hash"].to_numpy()))
            yield {"segment": [key[0]], "words": [words.tobytes()]}

        # As many bytes as the filter has.
        for row in by_group(rows, ["segment"], fill, "segment int, words binary").collect():
            first = row["segment"] * SEGMENT_WORDS
            words = np.frombuffer(row["words"], np.uint64)
            self._held[first:first + SEGMENT_WORDS] = words[:len(self._held) - first]

    def __contains__(self, shard: int) -> bool:
        return shard in self._words

    def may_hold(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash (unsigned) may be a key of the shard."""
        at = self._start[shard] + hashes.view(np.int64) % self._words[shard]
        bits = _bits(hashes)
        return self._held[at] & bits == bits
