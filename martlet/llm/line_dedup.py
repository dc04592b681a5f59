"""Removing repeated and nearly repeated lines from documents.

A line repeats another if at most ``edits`` characters are inserted, deleted
or replaced between them. Cut into ``edits + 1`` segments, one of two such
lines has a segment that the other holds unchanged, shifted by no more than
the edits. Each distinct line therefore files its segments in an index by line
length, position and content, and probes the index with the substrings that
could match there. Lines that meet there form a family, in which each line
looks for an earlier one by a banded, bit-parallel edit distance. Lengths and
positions count characters, as edits do, however many bytes they take.

Of lines that are equal, the document with the smallest id keeps its first
one. Of lines that nearly agree, the one that occurs in the smallest id goes
first (then the one with the smaller hash), and a line that nearly agrees with
an earlier one that stays is removed wherever it stands. So every line removed has
a line like it among those that stay. Lines of fewer than ``shortest``
bytes go only if they are equal, as two edits may make another word of them.
Empty lines, which set paragraphs apart, stay. So does every document, even if
all its lines go.

Null texts stay null. Rows that repeat an id count as one document and lose
the same lines; rows without an id lose none. An empty table gives an empty
result, and all other columns are returned as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.blocks import by_group, deal, flag_keys, hash_filter, pack, unpack
from martlet.llm.words import SpanHasher, mix, text_slices
from martlet.sources.tables import stage

EDITS = 2
SHORTEST = 20
# Index entries of one task; entries are about 24 bytes.
BUCKET_ENTRIES = 1_500_000
# Index entries that a task holds before it sends them on.
SENT_ENTRIES = 500_000
# Lines under one index key beyond which they are not compared by letter counts first.
CROWD = 64
# Lines of one family that are compared in one task.
FAMILY_BLOCK = 2000
# Characters of a family that are laid out as a table, to compare many lines at once.
SIDE_BY_SIDE = 8_000_000


def line_spans(offsets: np.ndarray, data: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of all lines of at least ``shortest`` bytes in a slice of texts.

    Empty lines are left out, those that end in a carriage return included.
    """
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    start = start[data[start] != 10]
    stops = np.union1d(breaks, offsets[1:])
    end = stops[np.searchsorted(stops, start, "right")] if len(start) else start
    long = (end - start >= shortest) & ((end - start > 1) | (data[start] != 13))
    start, end = start[long], end[long]
    return start, end, np.searchsorted(offsets, start, "right") - 1


def character_bounds(data: np.ndarray) -> np.ndarray:
    """Where each character of UTF-8 bytes starts, and the end of the last."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def probe_plan(edits: int) -> list[tuple[int, int, int]]:
    """(segment, how much shorter the indexed line is, shift of the substring).

    A shift of 0 for a line of equal length is the index entry itself.
    """
    plan = []
    for shorter in range(edits + 1):
        for segment in range(edits + 1):
            rest = edits - segment
            for shift in range(max(-segment, shorter - rest), min(segment, shorter + rest) + 1):
                plan.append((segment, shorter, shift))
    return plan


def segment_entries(lengths: np.ndarray, edits: int) -> Iterator[tuple[bool, bool, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per probe: whether it files, whether it probes, and for each line the
    substring's start and end, the indexed line's length, and validity."""
    count = edits + 1
    for segment, shorter, shift in probe_plan(edits):
        length = lengths - shorter
        first = length * segment // count
        last = length * (segment + 1) // count
        start, end = first + shift, last + shift
        yield (segment, not shorter and not shift, start, end, length,
               (start >= 0) & (end <= lengths) & (first < last))


def edit_distance(a: str, b: str, limit: int) -> int:
    """Edits between two texts, or ``limit + 1`` if there are more.

    Bits of one number hold a diagonal band of the comparison, so a step takes
    the same time however long the texts are.
    """
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    # reach[e]: bit d is set if a[:i] becomes b[:i + d - limit] with e edits.
    band = (1 << (2 * limit + 1)) - 1
    places: dict[str, int] = {}
    for j, char in enumerate(b):
        places[char] = places.get(char, 0) | 1 << (j + limit)
    reach = [0] * (limit + 1)
    state = 1 << limit
    for e in range(limit + 1):
        reach[e] = state & band
        state |= state << 1
    for i, char in enumerate(a):
        same = places.get(char, 0) >> i
        new = []
        for e in range(limit + 1):
            bits = reach[e] & same
            if e:
                # replace, delete from a, insert from b
                bits |= reach[e - 1] | (reach[e - 1] >> 1) | (new[e - 1] << 1)
            new.append(bits & band)
        reach = new
        if not reach[limit]:
            return limit + 1
    target = 1 << (len(b) - len(a) + limit)
    return next((e for e in range(limit + 1) if reach[e] & target), limit + 1)


def padded(texts: list[str], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of texts as rows, with room for ``limit`` more on both sides, and the texts' lengths."""
    lengths = np.array([len(text) for text in texts])
    codes = np.zeros((len(texts), int(lengths.max(initial=0)) + 2 * limit + 1), np.uint32)
    for row, text in zip(codes, texts):
        row[limit:limit + len(text)] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + 1
    return codes, lengths


def any_within(one: int, others: np.ndarray, codes: np.ndarray, lengths: np.ndarray, limit: int) -> bool:
    """Whether a text is within ``limit`` edits of any of the others, all compared at once.

    ``codes`` and ``lengths`` come from :func:`padded`; the others may differ
    in length by no more than ``limit``.
    """
    others = others[np.abs(lengths[others] - lengths[one]) <= limit]
    size, ends, held = int(lengths[one]), lengths[others], codes[others]
    own, width = codes[one], 2 * limit + 1
    differs = held != own
    if (differs.sum(axis=1) <= limit)[ends == size].any():
        return True
    # A common beginning needs no edits, so each comparison starts after it.
    at = np.minimum(np.where(differs.any(axis=1), differs.argmax(axis=1) - limit, size), np.minimum(ends, size))
    # Edits between the first i characters of one and the first i + d - limit of another, in column d.
    edits = np.tile(np.abs(np.arange(width) - limit), (len(others), 1))
    edits[:, :limit] = limit + 1
    while len(at):
        done = at == size
        if (edits[done, ends[done] - size + limit] <= limit).any():
            return True
        on = ~done & (edits.min(axis=1) <= limit)
        at, ends, held, edits = at[on], ends[on], held[on], edits[on]
        new = edits + (np.take_along_axis(held, at[:, None] + np.arange(width), axis=1) != own[at + limit][:, None])
        np.minimum(new[:, :-1], edits[:, 1:] + 1, out=new[:, :-1])
        for d in range(1, width):
            np.minimum(new[:, d], new[:, d - 1] + 1, out=new[:, d])
        at, edits = at + 1, new
    return False


def profiles(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Eight letter counts of each line, a byte each; an edit changes two by at most one."""
    kinds = (data.astype(np.uint32) * 2654435761 >> 13) & 7
    # A character of several bytes counts once, by its last byte.
    kinds[:-1][(data[1:] & 0xC0) == 0x80] = 8
    counts = np.empty((len(start), 8), np.uint8)
    for kind in range(8):
        sums = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        counts[:, kind] = (sums[end] - sums[start]) & 255
    return counts.view(np.uint64).ravel()


def _meetings(table: pa.Table, edits: int) -> Iterator[dict]:
    """Lines that meet another with nearly equal letter counts in the index of one bucket.

    Returns them by the index key they meet under. Under a key with many lines
    all of them are returned, so the work grows with their number only.
    """
    sent = [unpack(value) for value in table["entries"].to_pylist()]
    key, line, profile, files = (np.concatenate([part[name].to_numpy(zero_copy_only=False) for part in sent])
                                 for name in ("key", "line", "profile", "files"))
    order = np.lexsort((~files, line, key))
    key, line, profile, files = key[order], line[order], profile[order], files[order]
    again = np.zeros(len(key), bool)
    again[1:] = (key[1:] == key[:-1]) & (line[1:] == line[:-1])
    key, line, profile, files = key[~again], line[~again], profile[~again], files[~again]
    group = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]])) - 1 if len(key) else np.zeros(0, int)
    size, filed = np.bincount(group), np.bincount(group, files)
    meets = (size[group] > CROWD) & (filed[group] > 0)
    counts = profile.view(np.uint8).reshape(-1, 8).astype(np.int16)
    # Each entry meets those after it with the same key, one distance at a time.
    step, alive = 1, np.flatnonzero((size[group] <= CROWD) & (filed[group] > 0))
    while len(alive):
        alive = alive[alive + step < len(key)]
        alive = alive[key[alive] == key[alive + step]]
        useful = alive[files[alive] | files[alive + step]]
        away = np.abs(counts[useful] - counts[useful + step])
        near = useful[np.minimum(away, 256 - away).sum(axis=1) <= 2 * edits]
        meets[near] = meets[near + step] = True
        step += 1
    if meets.any():
        yield {"key": key[meets].view(np.int64), "line": line[meets].view(np.int64)}


def _varied(table: pa.Table, edits: int) -> Iterator[dict]:
    """Lines of one group that ask for an earlier standing line within ``edits`` edits and have one."""
    if len(table) < 2:
        return
    line, first = table["line"].to_numpy(), table["first"].to_numpy()
    order = np.lexsort((line, first))
    asks, stands, names = (table[name].to_numpy()[order] for name in ("asks", "stands", "line"))
    texts = table["content"].take(pa.array(order)).to_pylist()
    raw = [np.frombuffer(text.encode("utf-8", "replace"), np.uint8) for text in texts]
    ends = np.cumsum([len(data) for data in raw])
    letters = profiles(np.concatenate(raw), np.concatenate([[0], ends[:-1]]), ends)
    counts = letters.view(np.uint8).reshape(-1, 8).astype(np.int16)
    found = []
    # Many lines are compared at once if they are short enough to lie side by side.
    longest = max(map(len, texts))
    codes, lengths = padded(texts, edits) if longest * len(texts) <= SIDE_BY_SIDE else (None, None)
    for at in np.flatnonzero(asks):
        away = np.abs(counts[:at] - counts[at])
        near = np.flatnonzero((np.minimum(away, 256 - away).sum(axis=1) <= 2 * edits)
                              & stands[:at] & (names[:at] != names[at]))
        if codes is not None and len(near) > 16:
            like = any_within(at, near, codes, lengths, edits)
        else:
            like = any(edit_distance(texts[other], texts[at], edits) <= edits for other in near)
        if like:
            found.append(line[order[at]])
    if found:
        yield {"line": found}


def varied_lines(documents: DataFrame, firsts: DataFrame, edits: int = EDITS, shortest: int = SHORTEST,
                 text_column: str = "text", block: int = FAMILY_BLOCK) -> DataFrame:
    """Hashes of the lines within ``edits`` edits of an earlier one that is not among them.

    ``firsts`` holds each ``line`` and the smallest document id it occurs in,
    ``first``; lines are in the order of both.
    """
    texts = documents.select(F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 1
    buckets = int(size * len(probe_plan(edits)) // BUCKET_ENTRIES) + 1

    def packed(parts: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
        whole = {name: np.concatenate(values) for name, values in parts.items()}
        rows = [(bucket, pack(**{name: values[at] for name, values in whole.items()}))
                for bucket, at in deal((whole["key"] % np.uint64(buckets)).astype(np.int64), buckets)]
        return pa.record_batch([pa.array([bucket for bucket, _ in rows], pa.int32()),
                                pa.array([data for _, data in rows], pa.binary())], names=["bucket", "entries"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list[np.ndarray]] = defaultdict(list)
            held, seen = 0, np.zeros(0, np.uint64)
            for _, offsets, data in text_slices(batch.column(0)):
                start, end, _ = line_spans(offsets, data, shortest)
                if not len(start):
                    continue
                span = SpanHasher(data)
                lines, first = np.unique(span(start, end), return_index=True)
                new = ~np.isin(lines, seen)
                seen = np.union1d(seen, lines)
                lines, start, end = lines[new], start[first[new]], end[first[new]]
                letters = profiles(data, start, end)
                bounds = character_bounds(data)
                start, end = np.searchsorted(bounds, start), np.searchsorted(bounds, end)
                for segment, files, a, b, length, valid in segment_entries(end - start, edits):
                    content = span(bounds[start[valid] + a[valid]], bounds[start[valid] + b[valid]])
                    parts["key"].append(mix(content + mix((length[valid] * (edits + 1) + segment).astype(np.uint64))))
                    parts["line"].append(lines[valid])
                    parts["profile"].append(letters[valid])
                    parts["files"].append(np.full(valid.sum(), files))
                    held += len(content)
                if held > SENT_ENTRIES:
                    yield packed(parts)
                    parts.clear()
                    held = 0
            if held:
                yield packed(parts)

    entries = texts.mapInArrow(index, "bucket int, entries binary")
    met = stage(by_group(entries, ["bucket"], lambda _, table: _meetings(table, edits),
                         "key long, line long"), "line-meetings")

    ends = met.select("line").distinct()
    wanted = hash_filter(ends, "line")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                start, end, _ = line_spans(offsets, data, shortest)
                hashes, first = np.unique(SpanHasher(data)(start, end), return_index=True)
                held = wanted(hashes)
                hashes, first = hashes[held], first[held]
                raw = data.tobytes()
                yield pa.record_batch([
                    pa.array(hashes.view(np.int64)),
                    pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(start[first], end[first])],
                             pa.string())], names=["line", "content"])

    contents = (texts.mapInArrow(lines, "line long, content string")
                .join(ends, "line", "left_semi").groupBy("line").agg(F.min("content").alias("content")))

    # Lines that meet under one key form a family. It is dealt into blocks, and
    # most of its lines find an earlier one in their own.
    families = met.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = stage(met.join(families, "key").join(contents, "line").join(firsts.select("line", "first"), "line")
                    .withColumn("block", F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int")), "families")
    fields = ["key", "block", "line", "first", "content"]

    def search(rows: DataFrame) -> DataFrame:
        return by_group(rows, ["key", "block"], lambda _, table: _varied(table, edits), "line long").distinct()

    stands = F.lit(True).alias("stands")
    within = stage(search(members.select(*fields, F.lit(True).alias("asks"), stands)), "varied-lines")
    # The few that found none ask the other blocks of their family.
    large = members.where("blocks > 1")
    asking = (large.join(within, "line", "left_anti").withColumnRenamed("block", "own")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("block != own"))
    across = search(large.select(*fields, F.lit(False).alias("asks"), stands)
                    .unionByName(asking.select(*fields, F.lit(True).alias("asks"), stands)))

    def resembling(asks: DataFrame, stands: DataFrame) -> DataFrame:
        """Lines of ``asks`` near an earlier one of ``stands``; in a large family the fewer visit all blocks."""
        sides = [members.join(lines, "line", "left_semi").withColumns({"asks": F.lit(asking), "stands": F.lit(not asking)})
                 for lines, asking in ((asks, True), (stands, False))]
        rows = sides[0].unionByName(sides[1]).drop("block", "blocks")
        sizes = (rows.groupBy("key").agg(F.count_if("asks").alias("asked"), F.count_if("stands").alias("standing"))
                 .where("asked > 0 and standing > 0"))
        count = F.ceil((F.col("asked") + F.col("standing")) / block).cast("int")
        own = F.array(F.pmod(F.xxhash64("line"), count).cast("int"))
        visits = F.col("asks") == (F.col("asked") < F.col("standing"))
        return search(rows.join(sizes, "key").withColumn(
            "block", F.explode(F.when(visits, F.sequence(F.lit(0), count - 1)).otherwise(own)))
            .select(*fields, "asks", "stands"))

    # Lines without an earlier one like them stay, and those like a line that stays go. What is left is like
    # removed lines only and is decided among itself, in the same way.
    open_ = stage(within.union(across).distinct(), "open-lines")
    stay = members.select("line").distinct().join(open_, "line", "left_anti")
    gone = open_.limit(0)
    while not open_.isEmpty():
        found = stage(resembling(open_, stay), "removed-lines")
        gone = gone.union(found)
        left = stage(open_.join(found, "line", "left_anti"), "open-lines")
        open_ = stage(resembling(left, left), "open-lines")
        stay = left.join(open_, "line", "left_anti")
    return gone


def line_occurrences(documents: DataFrame, shortest: int, id_column: str, text_column: str) -> DataFrame:
    """doc_id, line (a hash) and whether it ``repeats`` within the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, offsets, data in text_slices(batch.column(1)):
                start, end, row = line_spans(offsets, data, shortest)
                lines = SpanHasher(data)(start, end)
                order = np.lexsort((lines, row))
                lines, row = lines[order], row[order]
                again = np.zeros(len(lines) + 1, bool)
                again[1:-1] = (lines[1:] == lines[:-1]) & (row[1:] == row[:-1])
                new = ~again[:-1]
                yield pa.record_batch([pa.array(ids[first + row[new]].astype(np.int64)),
                                       pa.array(lines[new].view(np.int64)), pa.array(again[1:][new])],
                                      names=["doc_id", "line", "repeats"])

    return (documents.select(F.col(id_column).cast("long").alias("doc_id"), text_column)
            .where("doc_id is not null").mapInArrow(run, "doc_id long, line long, repeats boolean"))


def dedupe_lines(documents: DataFrame, edits: int = EDITS, shortest: int = SHORTEST,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated and nearly repeated lines taken out of their texts."""
    found = stage(line_occurrences(documents, 1, id_column, text_column), "lines")
    firsts = found.groupBy("line").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("documents"))
    gone = (varied_lines(documents, firsts, edits, shortest, text_column)
            .withColumn("gone", F.lit(True)))
    decided = (firsts.join(gone, "line", "left")
               .where((F.col("documents") > 1) | F.col("gone")))
    drop = F.coalesce("gone", F.lit(False)) | (F.col("first") != F.col("doc_id"))
    # A document's drops; one that only repeats a line itself has an empty list.
    drops = stage(found.join(decided, "line", "left")
                  .withColumn("drop", F.coalesce(drop, F.lit(False))).where("drop or repeats")
                  .groupBy("doc_id").agg(F.collect_set(F.when(F.col("drop"), F.col("line"))).alias("_drop"))
                  .withColumnRenamed("doc_id", "_id"), "line-drops")

    @F.pandas_udf("string")
    def rewrite(texts, dropped):
        return pd.Series([text if gone is None or text is None else _without(text, gone)
                          for text, gone in zip(texts, dropped)], dtype=object)

    # Whole rows travel as one column, so no name of theirs can clash.
    rows = flag_keys(documents.select(F.struct("*").alias("_row"), F.col(id_column).cast("long").alias("_id")),
                     "_id", drops, "_id", "_touched")
    changed = (rows.where("_touched").join(drops, "_id", "left")
               .select(F.col("_row").withField(
                   text_column, rewrite(F.col("_row")[text_column], F.col("_drop"))).alias("_row")))
    return rows.where("not _touched").select("_row.*").unionByName(changed.select("_row.*"))


def _without(text: str, gone: np.ndarray) -> str:
    """The text without the lines in ``gone`` and without its own repetitions."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    start, end, _ = line_spans(np.array([0, len(data)]), data, 1)
    lines = SpanHasher(data)(start, end)
    keep = np.zeros(len(lines), bool)
    keep[np.unique(lines, return_index=True)[1]] = True
    keep &= ~np.isin(lines, np.asarray(gone, np.int64).view(np.uint64))
    drop = set(start[~keep].tolist())
    at, kept = 0, []
    for line in data.tobytes().split(b"\n"):
        if at not in drop:
            kept.append(line)
        at += len(line) + 1
    return b"\n".join(kept).decode("utf-8", "replace")
