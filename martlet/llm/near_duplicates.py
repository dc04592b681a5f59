"""Groups of near-duplicate documents by word shingles, confirmed exactly.

1. Every document becomes its set of hashed shingles. One hash function
   serves all: the smallest hashes of a set are its sketch. Documents with
   equal sets are one class from here on.
2. Each retained hash has an inverted list of the classes that hold it. Two
   classes meet in the list of the smallest hash they share. Their two
   sketches together estimate the similarity of the sets; pairs clearly
   below the threshold go no further.
3. Classes of the remaining pairs bring their full sets to their lists, where
   exact similarities decide the links. A list reports as many links as
   connect its classes, not every pair.
4. Linked classes form components, named after their smallest document id.
   Links join classes, not ids, so different texts under one id stay apart.

Two sets at the threshold share none of their ``SKETCH`` smallest hashes with
a probability of (1 - threshold) ** SKETCH, one in 16 million for 0.75; the
estimate overlooks fewer than one in 10,000 such pairs, and rarely any that
are more alike. Long lists are cut into blocks whose pairs are compared in
separate tasks.

Documents without words link with nothing. Rows without an id are returned
with a null component, as kept. Rows that repeat an id share its component if
their texts are equal or linked. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.blocks import arrow_schema, by_group, flag_keys, pair_blocks
from martlet.llm.words import shingles, text_slices, word_hashes
from martlet.operators.graph import connected_components
from martlet.sources.tables import stage

SKETCH = 12
# Classes, and shingles of their full sets, in one block of a list.
LIST_BLOCK = 1000
SET_BLOCK = 1_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The set of hashed shingles of every text, ascending."""
    for _, offsets, data in text_slices(column):
        words, bounds = word_hashes(offsets, data)
        # Runs of words of all texts at once; those that reach into the next text are left out.
        runs = shingles(words, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            values = np.sort(runs[a:b - size + 1] if b - a >= size else shingles(words[a:b], size))
            new = np.ones(len(values), bool)
            new[1:] = values[1:] != values[:-1]
            yield values[new]


def _key(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def sketch_documents(documents: DataFrame, shingle_words: int, id_column: str,
                     text_column: str) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets only) and sketch."""
    schema = "doc_id long, n_shingles long, set_key binary, sketch array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for values in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(values))
                keys.append(_key(values))
                sketches.append(values[:SKETCH].view(np.int64))
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                                  schema=arrow_schema(schema))

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, schema)


def shared_counts(owners: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """How many values each two of ``count`` sets share; set ``owners[i]`` holds ``values[i]``."""
    order = np.argsort(values, kind="stable")
    owners, values = owners[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1
    shared = np.zeros((count, count), np.float32)
    if not several.any():
        return shared
    owners, column = owners[several], column[several]
    # Values in slices, as a table of all sets by all values may not fit.
    starts = np.searchsorted(column, np.arange(0, column[-1] + 1, 4096))
    for a, b in zip(starts, [*starts[1:], len(column)]):
        if a < b:
            present, place = np.unique(column[a:b], return_inverse=True)
            holds = np.zeros((count, len(present)), np.float32)
            holds[owners[a:b], place] = 1
            shared += holds @ holds.T
    return shared


def _may_match(table: pa.Table, value: int, share: float) -> np.ndarray:
    """Which classes of a list have a partner there that may reach the threshold."""
    sizes, count = table["n_shingles"].to_numpy(), len(table)
    fits = np.minimum.outer(sizes, sizes) >= share * np.maximum.outer(sizes, sizes) - 1e-6
    np.fill_diagonal(fits, False)
    block, low, high = (table[name].to_numpy() for name in ("block", "low", "high"))
    if low[0] != high[0]:
        fits &= block[:, None] != block
    if not fits.any():
        return fits.any(axis=1)
    sketches = table["sketch"].combine_chunks()
    owners = np.repeat(np.arange(count), np.diff(sketches.offsets.to_numpy()))
    values = np.asarray(sketches.flatten()).view(np.uint64)
    # Most pairs share a smaller hash too, and are left to its list before anything is estimated.
    smaller = values < np.array(value).astype(np.int64).view(np.uint64)
    if smaller.any():
        fits &= shared_counts(owners[smaller], values[smaller], count) == 0
        if not fits.any():
            return fits.any(axis=1)
    shared = shared_counts(owners, values, count)
    # Up to the smaller of both sketches' ends, all hashes of both sets are known.
    ends = np.zeros(count, np.uint64)
    np.maximum.at(ends, owners, values)
    ends[sizes <= SKETCH] = np.iinfo(np.uint64).max
    known = np.empty((count, count), np.float32)
    bounds = np.searchsorted(owners, np.arange(count + 1))
    for i in range(count):
        known[i] = np.searchsorted(values[bounds[i]:bounds[i + 1]], ends, "right")
    union = known + known.T - shared
    fits &= shared >= union * share - 4 * np.sqrt(union * share * (1 - share))
    return fits.any(axis=1)


def _links(ids: np.ndarray, sizes: np.ndarray, shared: np.ndarray, apart: np.ndarray | None,
           percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all classes whose similarity reaches ``percent``."""
    linked = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes - shared.astype(np.int64))
    if apart is not None:
        linked &= apart
    left, right = [], []
    waiting = linked.any(axis=1)
    while waiting.any():
        start = int(np.flatnonzero(waiting)[0])
        reached, edge = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        reached[start] = edge[start] = True
        while edge.any():
            edge = linked[edge].any(axis=0) & ~reached
            reached |= edge
        waiting &= ~reached
        members = ids[reached]
        left.append(members[members != members.min()])
        right.append(np.full(len(left[-1]), members.min()))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_duplicate_groups(documents: DataFrame, percent: int = 75, shingle_words: int = 5,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Links documents whose shingle sets are at least ``percent`` alike (Jaccard).

    Returns per row doc_id, n_shingles, component_id and kept, which is true
    for the smallest id of a component.
    """
    share = percent / 100
    sketches = stage(sketch_documents(documents, shingle_words, id_column, text_column), "sketches")
    usable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stage(usable.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")

    entries = classes.select("id", "set_key", F.explode("sketch").alias("value"))
    lists = entries.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where(F.col("length") > 1)
    members = (entries.join(lists, "value")
               .join(classes.select("set_key", "n_shingles", "sketch"), "set_key"))

    def candidates(key: tuple, table: pa.Table) -> Iterator[dict]:
        found = table.filter(pa.array(_may_match(table, key[0], share)))
        if len(found):
            yield {name: found[name].to_pylist() for name in ("value", "id", "set_key", "n_shingles")}

    matched = stage(by_group(pair_blocks(members, "length", LIST_BLOCK), ["value", "low", "high"], candidates,
                             "value long, id long, set_key binary, n_shingles long").distinct(), "candidates")

    weights = matched.groupBy("value").agg(
        F.sum(F.greatest("n_shingles", F.lit(SET_BLOCK // LIST_BLOCK))).alias("weight"))
    wanted = (pair_blocks(matched.join(weights, "value").select("value", "id", "set_key", "weight"),
                          "weight", SET_BLOCK)
              .groupBy("id", "set_key", F.xxhash64("set_key").alias("class"))
              .agg(F.collect_list(F.struct("value", "low", "high", "block")).alias("lists")))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = flag_keys(texts, "id", matched, "id", "matched").where("matched").drop("matched").join(wanted, "id")
    schema = "value long, low int, high int, block int, class long, shingles binary"

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            columns = zip(batch.column("class").to_pylist(), batch.column("set_key").to_pylist(),
                          batch.column("lists").to_pylist(), shingle_sets(batch.column("text"), shingle_words))
            for name, key, places, values in columns:
                if _key(values) != key:
                    continue  # another text under the same id
                # Six bytes tell the shingles of a few thousand texts apart.
                short = values.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                rows += [{**place, "class": name, "shingles": short} for place in places]
                size += len(short) * len(places)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema(schema))
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema(schema))

    def confirm(_: tuple, table: pa.Table) -> Iterator[dict]:
        if len(table) < 2:
            return
        short = [np.frombuffer(value, np.uint8).reshape(-1, 6) for value in table["shingles"].to_pylist()]
        sizes = np.array([len(value) for value in short])
        values = np.zeros((sizes.sum(), 8), np.uint8)
        values[:, :6] = np.concatenate(short)
        shared = shared_counts(np.repeat(np.arange(len(short)), sizes), values.view(np.uint64).ravel(),
                               len(short))
        block = table["block"].to_numpy()
        apart = block[:, None] != block if table["low"][0] != table["high"][0] else None
        left, right = _links(table["class"].to_numpy(), sizes, shared, apart, percent)
        if len(left):
            yield {"class": left, "other": right}

    links = by_group(texts.mapInArrow(full_sets, schema), ["value", "low", "high"], confirm,
                     "class long, other long")
    components = connected_components(links, "class", "other")
    linked = classes.join(components, F.xxhash64("set_key") == F.col("node")).select("set_key", "id", "component")
    smallest = linked.groupBy("component").agg(F.min("id").alias("smallest"))
    linked = linked.join(smallest, "component").select("set_key", F.col("smallest").alias("component"))

    # Classes of one document that link with nothing need no entry here.
    named = (classes.join(linked, "set_key", "left")
             .where((F.col("copies") > 1) | F.col("component").isNotNull())
             .select("set_key", F.coalesce("component", "id").alias("component")))
    return (sketches.join(named, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNull(), None)
                        .otherwise(F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
