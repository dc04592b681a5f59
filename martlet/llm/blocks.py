"""Moving many small values through Spark as few, compact rows.

Operators that exchange tens of values per word or line would spend most of
their time on single rows. They send one row per task and bucket instead,
holding its values as packed numpy arrays; Spark still partitions, shuffles
and retries the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(**arrays: np.ndarray) -> bytes:
    """Arrays of one length as compressed bytes; :func:`unpack` restores them."""
    batch = pa.record_batch({name: pa.array(values) for name, values in arrays.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


_ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
          "array<int>": pa.list_(pa.int32())}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"doc_id long, text string"``."""
    parts = [part.split() for part in schema.split(",")]
    return pa.schema([(name, _ARROW[kind]) for name, kind in parts])


def deal(buckets: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, positions of its values) for every bucket from 0 to ``count`` that has any."""
    order = np.argsort(buckets, kind="stable")
    bounds = np.searchsorted(buckets[order], np.arange(count + 1))
    for bucket in np.flatnonzero(np.diff(bounds)):
        yield int(bucket), order[bounds[bucket]:bounds[bucket + 1]]


def by_group(df: DataFrame, keys: list[str], work: Callable[[tuple, pa.Table], Iterator[dict]],
             schema: str, partitions: int | None = None) -> DataFrame:
    """Applies ``work`` to all rows of each key and returns the rows it yields.

    ``work`` gets the key values and the rows as an Arrow table and yields
    dicts of equally long columns. One Python call handles a whole sorted
    partition, so thousands of tiny groups cost little. Callers keep each
    group bounded.
    """
    spread = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    out = arrow_schema(schema)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(batch.schema.get_field_index(key)) for key in keys]
            change = np.zeros(batch.num_rows, bool)
            for column in columns:
                values = column.to_numpy(zero_copy_only=False)
                change[1:] |= values[1:] != values[:-1]
            starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
            for a, b in zip(starts[:-1], starts[1:]):
                key = tuple(column[a].as_py() for column in columns)
                if held and key != current:
                    yield current, pa.Table.from_batches(held)
                    held = []
                current = key
                held.append(batch.slice(a, b - a))
        if held:
            yield current, pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for key, table in tables(batches):
            for columns in work(key, table):
                waiting.append(pa.record_batch([pa.array(columns[field.name], field.type)
                                                for field in out], schema=out))
                size += waiting[-1].nbytes
            if len(waiting) >= 2000 or size >= 1 << 24:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, size = [], 0
        yield from pa.Table.from_batches(waiting, out).combine_chunks().to_batches()

    return spread.sortWithinPartitions(*keys).mapInArrow(run, schema)


def pair_blocks(df: DataFrame, size: str, limit: int) -> DataFrame:
    """Splits large groups so that every pair of their rows still meets once.

    ``size`` names a column with the weight of a row's group, ``limit`` the
    weight that one task takes. A group within it stays whole, as block pair
    (0, 0). A larger one is dealt into blocks by the hash of the row, and a
    row goes to every pair of blocks (``low``, ``high``) that holds its own,
    ``block``.
    """
    count = F.ceil(F.col(size) / F.lit(limit)).cast("int")
    dealt = df.withColumn("_blocks", F.greatest(count, F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(*df.columns), F.col("_blocks")).cast("int"))
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other"))
            .withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


# Bits of a key filter: one megabyte, however many keys it holds.
FILTER_BITS = 1 << 23
# Bits of one row of it, as Spark's bitmap functions lay them out.
PART_BITS = 1 << 15


def _bitmap(keys: DataFrame, slot: Column) -> DataFrame:
    return (keys.select(F.pmod(slot, F.lit(FILTER_BITS)).alias("_slot"))
            .groupBy(F.expr(f"_slot div {PART_BITS}").alias("_part"))
            .agg(F.bitmap_construct_agg(F.col("_slot") % PART_BITS).alias("_bits")))


def flag_keys(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds ``flag``, which tells whether an id may be among ``keys``, for skipping rows before a join.

    It never misses a key, and is false for null. The filter has a fixed size,
    so with very many keys it lets more other rows through, which the join
    then removes. Both columns are long integers.
    """
    byte = F.conv(F.hex(F.expr(f"substring(_bits, int(_slot % {PART_BITS} div 8) + 1, 1)")), 16, 10)
    return (df.withColumn("_slot", F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))
            .withColumn("_part", F.expr(f"_slot div {PART_BITS}"))
            .join(F.broadcast(_bitmap(keys.where(F.col(key).isNotNull()), F.xxhash64(key))), "_part", "left")
            .withColumn(flag, F.col(column).isNotNull()
                        & F.coalesce(F.getbit(byte.cast("long"), (F.col("_slot") % 8).cast("int")) == 1, F.lit(False)))
            .drop("_slot", "_part", "_bits"))


def hash_filter(hashes: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """Like :func:`flag_keys`, for 64-bit hashes that a task holds as a numpy array."""
    held = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in _bitmap(hashes, F.col(column)).collect():
        bits = np.frombuffer(row["_bits"], np.uint8)
        start = row["_part"] * PART_BITS // 8
        held[start:start + len(bits)] = bits

    def may_hold(values: np.ndarray) -> np.ndarray:
        at = values.view(np.uint64) % np.uint64(FILTER_BITS)
        return (held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return may_hold
