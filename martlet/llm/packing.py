"""Packing tokenised documents into sequences of a fixed length.

A document's ids end with a separator. Only documents longer than a sequence
are cut, into full pieces and a last shorter one. Piece lengths are then
combined so that sequences fill up exactly wherever possible:

1. the pieces are counted by length, a table no longer than a sequence;
2. for each length, largest first, single lengths, pairs and triples that sum
   to exactly the gap it leaves are consumed as long as all parts are left;
3. lengths that found no complement go, largest first, into the open
   sequence with the smallest gap that takes them.

The plan names how many sequences follow each pattern of lengths. Pieces of
one length are numbered in parallel and look up their place in it, so neither
pieces nor documents pass through the driver.

Null texts are empty documents: a lone separator. Repeated rows are packed as
often as they occur, null ids are kept, an empty table gives an empty result,
and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.blocks import arrow_schema
from martlet.llm.tokens import WordTokens
from martlet.sources.tables import stage

# Pieces that one task numbers at most, within one length.
PIECES_PER_TASK = 1_000_000


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = 2048,
                 separator: int = 0, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokenises whole texts and cuts those longer than ``length``.

    Returns per piece: doc_id, piece (from 0), start (ids before it) and its
    ids as unsigned little-endian 32-bit integers.
    """
    schema = "doc_id long, piece int, start long, ids binary"
    end = np.uint32(separator).tobytes()
    width = 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_file)
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [])
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(),
                                    batch.column(1).cast(pa.binary()).to_pylist()):
                ids = tokens.encode(text or b"") + end
                for piece, start in enumerate(range(0, len(ids), width)):
                    for values, value in zip(rows, (doc_id, piece, start // 4,
                                                    ids[start:start + width])):
                        values.append(value)
                size += len(ids)
                if size >= 1 << 24:
                    yield pa.record_batch(list(rows), schema=arrow_schema(schema))
                    rows, size = ([], [], [], []), 0
            if rows[0]:
                yield pa.record_batch(list(rows), schema=arrow_schema(schema))

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, schema)


def combine_lengths(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences follow each.

    Every pattern sums to at most ``length`` and every piece is used once.
    """
    left = np.zeros(length + 1, np.int64)
    for size, count in counts.items():
        left[size] = count
    patterns: list[tuple[tuple[int, ...], int]] = []

    def use(*parts: int) -> bool:
        need = {part: parts.count(part) for part in parts}
        times = min(int(left[part]) // n for part, n in need.items())
        if times:
            for part, n in need.items():
                left[part] -= n * times
            patterns.append((parts, times))
        return times > 0

    def pairs(total: int) -> np.ndarray:
        """Larger parts of the pairs at hand that sum to ``total``, largest first."""
        if total < 2:
            return np.zeros(0, np.int64)
        large = np.arange((total + 1) // 2, total)
        return large[(left[large] > 0) & (left[total - large] > 0)][::-1]

    if left[length]:
        use(length)
    for size in range(length - 1, 0, -1):
        gap = length - size
        if left[size]:
            use(size, gap)
        if left[size]:
            for part in pairs(gap).tolist():
                use(size, part, gap - part)
                if not left[size]:
                    break
        for first in np.flatnonzero(left[:gap])[::-1].tolist() if left[size] else []:
            for part in pairs(gap - first).tolist():
                use(size, first, part, gap - first - part)
                if not left[size] or not left[first]:
                    break
            if not left[size]:
                break

    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in range(length - 1, 0, -1):
        while left[size]:
            gap = min((g for g in gaps if g >= size), default=None)
            if gap is None:
                each = min(length // size, int(left[size]))
                parts, times = (size,) * each, int(left[size]) // each
                left[size] -= each * times
                gaps.setdefault(length - each * size, []).append((parts, times))
                continue
            parts, times = gaps[gap].pop()
            taken = min(times, int(left[size]))
            left[size] -= taken
            if times > taken:
                gaps[gap].append((parts, times - taken))
            if not gaps[gap]:
                del gaps[gap]
            gaps.setdefault(gap - size, []).append(((*parts, size), taken))
    return patterns + [entry for entries in gaps.values() for entry in entries]


def place_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to rows that have doc_id, piece and length.

    ``pieces`` is read more than once and should be a written table.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots, first = [], 0
    used: dict[int, int] = {}
    for parts, times in combine_lengths(counts, length):
        offset = 0
        for part in parts:
            start = used.get(part, 0)
            slots.append((part, start, first, offset))
            used[part] = start + times
            offset += part
        first += times
    slots.sort()
    size, start, sequence, offset = np.array(slots or [(0, 0, 0, 0)], np.int64).T
    # One sorted key for (length, number within the length).
    keys = size * (1 << 48) + start

    blocks = max(1, -(-max(counts.values(), default=0) // PIECES_PER_TASK))
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = (dealt.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_count"))
              .withColumn("_before", F.sum("_count").over(
                  Window.partitionBy("length").orderBy("_block")) - F.col("_count"))
              .drop("_count"))
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    numbered = (dealt.withColumn("_row", F.row_number().over(within) - 1)
                .join(before, ["length", "_block"])
                .withColumn("_key", F.col("length") * F.lit(1 << 48) + F.col("_before") + F.col("_row")))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(key):
        value = key.to_numpy()
        at = np.searchsorted(keys, value, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + value - keys[at], "offset": offset[at]})

    return (numbered.withColumn("_place", place("_key"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 2048,
                   separator: int = 0) -> DataFrame:
    """Places every piece of every document in a sequence.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit integers), sequence_id and offset. Join it to
    :func:`token_pieces` for :func:`packed_sequences`.
    """
    pieces = token_pieces(documents, tokenizer_file, length, separator).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"))
    return place_pieces(stage(pieces, "pieces"), length)


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The token ids of every sequence: sequence_id and ids, pieces in order.

    ``doc_id`` must be unique, as it links pieces to places.
    """
    parts = pieces.join(places.select("doc_id", "piece", "sequence_id", "offset"),
                        ["doc_id", "piece"])
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
