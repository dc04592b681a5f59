"""Reading source tables and writing mart tables.

Sources are read lazily, whole, with a declared schema; nothing is collected
to the driver. Written tables go to Parquet under a folder the caller names,
or under the session's shared checkpoint folder (``spark.checkpoint.dir``)
when the caller names none, so every executor of a cluster can read them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sources.schemas import SOURCE_SCHEMAS


def read_source(
    spark: SparkSession,
    location: str,
    table: str,
    *,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
    optional: Iterable[str] = (),
) -> DataFrame:
    """Reads one whole source table.

    ``fmt="parquet"`` reads ``<location>/<table>.parquet`` with the declared
    schema of that table. ``fmt="jdbc"`` reads ``table`` (a table name or a
    parenthesised query) from the database at JDBC URL ``location``; pass
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    in ``options`` so the read is split over executors. Columns of the schema
    that the database lacks raise, but for those named in ``optional``.
    """
    schema = schema if schema is not None else SOURCE_SCHEMAS.get(table)
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", location).option("dbtable", table)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load()
        return conform_schema(df, schema, optional=optional) if schema is not None else df
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    path = f"{location.rstrip('/')}/{table}.{fmt}" if fmt == "parquet" else f"{location.rstrip('/')}/{table}"
    return reader.load(path)


# Tables that grow with the business; a database must hand them out in parts.
GROWING_TABLES = frozenset({"person", "address", "entity_address", "sales_customer",
                            "order_header", "order_detail"})


class SourceTables:
    """The order-entry tables of one source location, read lazily on first use.

    ``options`` hold for every table, ``table_options`` for the table they are
    named for. Over JDBC the growing tables need ``partitionColumn`` and its
    bounds there, since no single column splits them all.
    """

    def __init__(self, spark: SparkSession, location: str, *, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None,
                 table_options: Mapping[str, Mapping[str, str]] | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.options = dict(options or {})
        self.table_options = dict(table_options or {})
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def options_for(self, table: str) -> dict[str, str]:
        """Reader options of one table: the common ones, then its own."""
        options = {**self.options, **self.table_options.get(table, {})}
        if self.fmt == "jdbc" and table in GROWING_TABLES and "partitionColumn" not in options:
            raise ValueError(f"table_options[{table!r}] must name a partitionColumn and its bounds")
        return options

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_source(
                self.spark, self.location, table, fmt=self.fmt, options=self.options_for(table)
            )
        return self._frames[table]

    def with_tables(self, **frames: DataFrame) -> "SourceTables":
        """A copy in which some tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return SourceTables(self.spark, self.location, fmt=self.fmt, options=self.options,
                            table_options=self.table_options, overrides=merged)


def conform_schema(df: DataFrame, schema: T.StructType, *, optional: Iterable[str] = ()) -> DataFrame:
    """Gives ``df`` exactly the columns of ``schema``, matched by name, in order.

    A missing column raises, unless it is named in ``optional``; then it
    becomes a typed null. A value that cannot be cast raises, as ANSI casts do.
    """
    present = set(df.columns)
    missing = set(schema.fieldNames()) - present - set(optional)
    if missing:
        raise ValueError(f"missing columns: {', '.join(sorted(missing))}")
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def workspace(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder, since such a folder would not
    be visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running mart jobs"
        )
    folder = tempfile.mkdtemp(prefix="martlet-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the workspace for one run's output."""
    return f"{workspace(spark)}/martlet/{label}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    *,
    sort_by: Iterable[str] | None = None,
    partition_by: Iterable[str] | None = None,
    cluster_by: Iterable[str] | None = None,
    mode: str = "errorifexists",
) -> str:
    """Writes ``df`` as Parquet, each file sorted by ``sort_by``.

    With ``cluster_by`` the rows are first hash-distributed on the partition
    and cluster columns together, so rows sharing a cluster key (say, the
    lines of one order) land in one file while every partition value (say,
    one order year) is still written by many tasks, never by a single one.
    Sorting happens within tasks, so it costs no extra shuffle and gives
    tight min/max statistics for pruning reads by those columns.
    """
    partition_by = list(partition_by or [])
    cluster_by = list(cluster_by or [])
    if cluster_by:
        df = df.repartition(*partition_by, *cluster_by)
    if sort_by or partition_by:
        df = df.sortWithinPartitions(*(partition_by + list(sort_by or [])))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a table written by :func:`write_table`, keeping only declared columns."""
    df = spark.read.parquet(path)
    return conform_schema(df, schema) if schema is not None else df


def stage(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a fresh shared folder and returns it read back.

    This cuts the lineage: later jobs scan the written columns instead of
    re-running the plan, and a lost executor costs only a re-read.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
