"""Removing passages that repeat anywhere in a corpus, with suffix arrays.

A byte is repeated if a string of ``length`` bytes that covers it also starts at
another place, in the same document or in any other. Documents are judged as
they come, so every copy of a passage goes.

Each string of that length has an anchor: of the 64-byte strings inside it, the
one with the smallest hash. Equal strings have equal anchors, so all strings are
dealt out by their anchor, neighbours with one anchor together as one segment.
Segments whose anchor occurs only once in the corpus can hold nothing repeated
and stay behind. The others form shards. In each shard a suffix array puts equal
strings side by side, and the common prefixes of neighbours tell which are
repeated. Equal segments enter a shard once, with their number. An anchor with
very many different segments is dealt over several shards, whose strings are then
also compared with each other by 128-bit digests.

Lengths and places count UTF-8 bytes. Null texts are empty and nothing of a text
shorter than ``length`` is removed. Rows are told apart even if they are equal or
share an id, so repeated rows lose all of their text from that length on. An empty
table gives an empty result, and all other columns are returned as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.blocks import by_group
from martlet.llm.bloom import BloomFilter
from martlet.llm.suffix_arrays import common_prefixes, suffix_array
from martlet.llm.words import SLICE_BYTES, SpanHasher, text_slices
from martlet.sources.tables import stage

LENGTH = 200
ANCHOR = 64
# Text of one suffix array.
SHARD_BYTES = 2_000_000
# Stands between segments; no UTF-8 text holds it.
STOP = 255


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def text_parts(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place of its first byte, offsets, bytes), long texts in parts.

    Every string of ``length`` bytes of a text lies in just one part.
    """
    for first, offsets, data in text_slices(column):
        if len(offsets) > 2:
            yield first, 0, offsets, data
            continue
        for begin in range(0, max(1, len(data) - length + 1), SLICE_BYTES):
            part = data[begin:begin + SLICE_BYTES + length - 1]
            yield first, begin, np.array([0, len(part)]), part


def segments(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, begin, end, anchor's hash) of all runs of strings with one anchor."""
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64))
    size = min(ANCHOR, length)
    hashes = SpanHasher(data).of_size(size)
    # Of equal hashes the first one counts.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, inside = 1, length - size + 1
    while width < inside:
        step = min(width, inside - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    # Strings of a row start up to ``length`` bytes before its end.
    last = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    change[offsets[offsets < len(change)]] = change[last[last < len(change)]] = True
    edges = np.flatnonzero(change)
    begin, end = edges[:-1], edges[1:] - 1 + length
    row = np.searchsorted(offsets, begin, "right") - 1
    whole = end <= offsets[row + 1]
    return row[whole], begin[whole], end[whole], hashes[anchor[begin[whole]]]


def repeated_strings(contents: list[bytes], copies: np.ndarray, length: int) -> np.ndarray:
    """Marks the starts of repeated strings in different segments, laid end to end with a stop after each."""
    text = np.frombuffer(b"\xff".join([*contents, b""]), np.uint8)
    order = suffix_array(text, 256)
    before, common = common_prefixes(text, order, STOP)
    repeated = common >= length
    repeated[before[repeated]] = True
    sizes = np.fromiter(map(len, contents), np.int64, len(contents)) + 1
    several = np.repeat(copies > 1, sizes)
    left = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(text))
    return (repeated | several) & (left >= length)


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _repeated_ranges(contents: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """digest, first and last: the starts of repeated strings in each distinct segment."""
    sizes = contents.groupBy("anchor").agg(F.sum(F.length("content") + 1).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.where(F.col("size") > shard_bytes).select(
        "anchor", F.ceil(F.col("size") / shard_bytes).cast("int").alias("blocks"))
    shards = max(1, -(-2 * total // shard_bytes))
    dealt = (contents.join(large, "anchor", "left")
             .withColumn("block", F.when(F.col("blocks").isNotNull(), F.pmod(F.xxhash64("digest"), "blocks"))
                         .otherwise(-1).cast("int"))
             .withColumn("shard", F.when(F.col("block") < 0, F.pmod("anchor", F.lit(shards))).otherwise(F.col("anchor")))
             .select("shard", "block", "digest", "copies", "content"))

    def work(key: tuple, table: pa.Table) -> Iterator[dict]:
        # A shard may turn out larger than planned only by its last anchors.
        digests, contents = table["digest"].to_pylist(), table["content"].to_pylist()
        marked = repeated_strings(contents, table["copies"].to_numpy(), length)
        begins = np.cumsum([0, *(len(content) + 1 for content in contents)])
        first, end = _runs(marked)
        owner = np.searchsorted(begins, first, "right") - 1
        yield {"digest": [digests[i] for i in owner], "first": first - begins[owner],
               "last": end - 1 - begins[owner], "string": [None] * len(first)}
        if key[1] >= 0:
            for digest, content in zip(digests, contents):
                places = np.arange(len(content) - length + 1)
                yield {"digest": [digest] * len(places), "first": places, "last": places,
                       "string": [_digest(content[i:i + length]) for i in places.tolist()]}

    found = stage(by_group(dealt, ["shard", "block"], work, "digest binary, first int, last int, string binary"),
                  "repeated-ranges")
    # Strings of anchors in several shards: repeated if two segments hold them.
    apart = found.where(F.col("string").isNotNull())
    often = apart.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("string")
    return (found.where(F.col("string").isNull()).drop("string")
            .unionByName(apart.join(often, "string", "left_semi").drop("string")))


def repeated_passages(rows: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """row and spans, (begin, end) of all repeated strings, for a table of row (long) and text that stays the same."""
    spark = rows.sparkSession

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, offsets, data in text_parts(batch.column(0), length):
                found, times = np.unique(segments(offsets, data, length)[3], return_counts=True)
                yield pa.record_batch({"hash": pa.array(found.view(np.int64)), "times": pa.array(times)})

    several = stage(rows.select("text").mapInArrow(anchors, "hash long, times long").groupBy("hash")
                    .agg(F.sum("times").alias("times")).where("times > 1")
                    .select(F.lit(0).alias("shard"), "hash"), "repeated-anchors")
    count = several.count()
    filters = spark.sparkContext.broadcast(BloomFilter(several, {0: count} if count else {}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for first, place, offsets, data in text_parts(batch.column(1), length):
                row, begin, end, anchor = segments(offsets, data, length)
                if 0 not in filters.value:
                    continue
                kept = np.flatnonzero(filters.value.may_hold(0, anchor))
                whole, sent, digests, contents = data.tobytes(), set(), [], []
                for a, b in zip(begin[kept].tolist(), end[kept].tolist()):
                    digest = _digest(whole[a:b])
                    digests.append(digest)
                    contents.append(None if digest in sent else whole[a:b])
                    sent.add(digest)
                yield pa.record_batch({
                    "row": pa.array(numbers[first + row[kept]]),
                    "begin": pa.array(place + begin[kept] - offsets[row[kept]]),
                    "anchor": pa.array(anchor[kept].view(np.int64)),
                    "digest": pa.array(digests, pa.binary()), "content": pa.array(contents, pa.binary())})

    found = stage(rows.select("row", "text").mapInArrow(
        cut, "row long, begin long, anchor long, digest binary, content binary"), "segments")
    copies = found.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    texts = found.where(F.col("content").isNotNull()).select("digest", "anchor", "content").dropDuplicates(["digest"])
    ranges = _repeated_ranges(stage(texts.join(copies, "digest"), "distinct-segments"), length, shard_bytes)
    span = F.struct((F.col("begin") + F.col("first")).alias("begin"),
                    (F.col("begin") + F.col("last") + length).alias("end"))
    return (found.select("row", "begin", "digest").join(ranges, "digest")
            .groupBy("row").agg(F.collect_list(span).alias("spans")))


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES,
                             text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` with kept, n_removed and n_spans in place of the text.

    ``kept`` holds the bytes that are left, which may end within a character;
    ``n_spans`` counts the runs of removed bytes. Columns that have these names
    already are replaced.
    """
    results = T.StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    others = [column for column in documents.columns if column not in (text_column, *results.names)]
    rows = stage(documents.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.struct(*others).alias("others") if others else F.lit(None).cast("string").alias("others")), "numbered-texts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
                text, left, at, count = text.as_py(), [], 0, 0
                for begin, end in sorted(tuple(span.values()) for span in spans.as_py() or ()):
                    if begin > at or not count:
                        left.append(text[at:begin])
                        count += 1
                    at = max(at, end)
                left.append(text[at:])
                kept.append(b"".join(left))
                removed.append(len(text) - len(kept[-1]))
                runs.append(count)
            yield pa.record_batch({"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()),
                                   "n_spans": pa.array(runs, pa.int64()), "others": batch.column(2)})

    cleaned = rows.join(repeated_passages(rows, length, shard_bytes), "row", "left").select("text", "spans", "others")
    found = cleaned.mapInArrow(remove, T.StructType([*results, rows.schema["others"]]))
    return found.select(*[F.col("others").getField(column).alias(column) for column in others],
                        *results.names)
