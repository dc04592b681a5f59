"""Loading the sales mart from the order-entry source tables.

Each dimension is one lazy plan: extract, cleanse, add its placeholder
member and conform to the declared schema. The fact is built from the
latest version of every order header and line; candidates that cannot load
go to a rejects table with the first reason that applies.

Scale notes. Headers and lines are each shuffled once on their own key to
pick the latest version, and lines once more on the order id to meet their
header. Foreign keys are validated by semi-join reduction
(:func:`martlet.operators.flag_missing_keys`), so the order table is never
shuffled on a foreign key: the placeholder employee 0 holds most online
orders and would otherwise land in a single task. Header-level checks run
per order, not per line.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import line_amount, money_sum
from martlet.functions.text import join_address_lines
from martlet.operators import (
    add_default_members,
    broadcast_if_small,
    dedupe_last_wins,
    flag_missing_keys_many,
    left_join_skipping_nulls,
    without_reserved_keys,
)
from martlet.plans.calendar import build_calendar
from martlet.sources.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    DEFAULT_MEMBERS,
    MART_SCHEMAS,
    MART_TABLES,
)
from martlet.sources.tables import SourceTables, conform_schema, fresh_dir, stage, write_table

# Reasons a fact candidate is rejected, in the order they are tested.
REJECT_REASONS = (
    "no_lines",
    "null_unit_price",
    "unknown_product",
    "date_out_of_calendar",
    "unknown_employee",
    "unknown_customer",
    "unknown_location",
    "unknown_territory",
)

CHARGES = ("tax_amount", "freight")
FACT_COLUMNS = [f.name for f in MART_SCHEMAS["fact_sales"].fields]


def _with_default(df: DataFrame, table: str) -> DataFrame:
    """Conforms ``df`` to the mart table and appends its placeholder member.

    Source rows that use the placeholder's key are dropped first, so the
    placeholder can never be replaced by a real row.
    """
    df = conform_schema(df, MART_SCHEMAS[table])
    row = DEFAULT_MEMBERS.get(table)
    if row is None:
        return df
    key = MART_SCHEMAS[table].fields[0].name
    return add_default_members(without_reserved_keys(df, key, row[key]), row)


def _max_address_per_entity(src: SourceTables) -> DataFrame:
    """Highest address id of each entity; repeated rows count once."""
    return (src["entity_address"].groupBy("entity_id")
            .agg(F.max("address_id").alias("location_id")))


# ---------------------------------------------------------------- dimensions

def load_dim_category(src: SourceTables) -> DataFrame:
    """Categories exist only through subcategories: one row per category id,
    named by its row with the highest subcategory id."""
    cats = (src["product_subcategory"].groupBy("category_id")
            .agg(F.max_by("category_name", "subcategory_id").alias("category_name")))
    return _with_default(cats, "dim_category")


def load_dim_subcategory(src: SourceTables) -> DataFrame:
    sub = src["product_subcategory"].select(
        "subcategory_id", F.col("name").alias("subcategory_name"), "category_id")
    return _with_default(sub, "dim_subcategory")


def load_dim_product(src: SourceTables) -> DataFrame:
    """Products; a missing subcategory points to placeholder subcategory 0."""
    prod = src["product"].select(
        "product_id", F.col("name").alias("product_name"), "list_price", "standard_cost",
        F.coalesce("subcategory_id", F.lit(0).cast("bigint")).alias("subcategory_id"))
    return conform_schema(prod, MART_SCHEMAS["dim_product"])


def load_dim_country(src: SourceTables) -> DataFrame:
    return _with_default(
        src["country_region"].select("country_code", F.col("name").alias("country_name")),
        "dim_country")


def load_dim_territory(src: SourceTables) -> DataFrame:
    return _with_default(
        src["sales_territory"].select("territory_id", F.col("name").alias("territory_name"),
                                      "territory_group", "country_code"),
        "dim_territory")


def load_dim_state(src: SourceTables) -> DataFrame:
    return _with_default(
        src["state_province"].select("state_id", F.col("name").alias("state_name"),
                                     "country_code", "territory_id"),
        "dim_state")


def load_dim_location(src: SourceTables) -> DataFrame:
    """Addresses; both lines joined by a space (a missing second line leaves it)."""
    loc = src["address"].select(
        F.col("address_id").alias("location_id"),
        join_address_lines("line1", "line2").alias("address"),
        "city", "postal_code", "state_id")
    return _with_default(loc, "dim_location")


def load_dim_customer(src: SourceTables) -> DataFrame:
    """Customers with their person's names and highest address (0 when none).

    The person's names and address are joined first (both keyed by the
    person id), then customers are joined once on that key; customers
    without a person skip the shuffle.
    """
    person = src["person"].select(F.col("entity_id").alias("person_id"),
                                  "first_name", "last_name")
    addresses = _max_address_per_entity(src).withColumnRenamed("entity_id", "person_id")
    person_info = person.join(addresses, "person_id", "left")
    customers = src["sales_customer"].select("customer_id", "person_id")
    joined = left_join_skipping_nulls(customers, person_info, "person_id")
    dim = joined.select(
        "customer_id", "first_name", "last_name",
        F.coalesce("location_id", F.lit(0).cast("bigint")).alias("location_id"))
    return conform_schema(dim, MART_SCHEMAS["dim_customer"])


def load_dim_employee(src: SourceTables) -> DataFrame:
    """Salespeople: persons whose type is exactly 'SP', columns as stored."""
    emp = src["person"].where(F.col("person_type") == "SP").select(
        F.col("entity_id").alias("employee_id"), "national_id", "first_name", "last_name",
        "gender", "hire_date")
    return _with_default(emp, "dim_employee")


def store_candidates(src: SourceTables) -> DataFrame:
    """Stores with their highest address; ``accepted`` is false for a store
    without an address or a salesperson."""
    stores = src["store"].select(F.col("entity_id").alias("store_id"),
                                 F.col("name").alias("store_name"),
                                 F.col("sales_person_id").alias("employee_id"))
    addresses = _max_address_per_entity(src).withColumnRenamed("entity_id", "store_id")
    cand = stores.join(addresses, "store_id", "left")
    return cand.withColumn(
        "accepted", F.col("location_id").isNotNull() & F.col("employee_id").isNotNull())


def load_dim_store(src: SourceTables) -> DataFrame:
    accepted = store_candidates(src).where("accepted")
    return _with_default(accepted, "dim_store")


def latest_headers(src: SourceTables) -> DataFrame:
    """One header per order: highest revision, then latest modification."""
    return dedupe_last_wins(src["order_header"], "order_id",
                            [F.col("revision_number").desc(), F.col("modified_date").desc()])


def latest_lines(src: SourceTables) -> DataFrame:
    """One line per line id: the latest modification."""
    return dedupe_last_wins(src["order_detail"], "line_id", [F.col("modified_date").desc()])


def charges_by_year(headers: DataFrame) -> DataFrame:
    """Tax and freight of the latest headers, with the year of their order date."""
    return headers.select("order_id", *CHARGES, F.year("order_date").alias("order_year"))


# ---------------------------------------------------------------------- fact

def _in_calendar(d: Column) -> Column:
    return d.between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date"))


def checked_headers(src: SourceTables, headers: DataFrame | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Headers with the fact's header keys and the first header-level reject
    reason (null when the header is fine). Staged to the shared folder.

    These are the latest headers, unless ``headers`` gives others; ``keep``
    names columns of theirs to pass on."""
    return check_headers(src, stage_headers(latest_headers(src) if headers is None else headers, keep), keep)


def stage_headers(headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fact's header keys and the columns ``keep``, staged to the shared folder."""
    return stage(headers.select(
        *keep, "order_id", "customer_id",
        F.coalesce("sales_person_id", F.lit(0).cast("bigint")).alias("employee_id"),
        F.to_date("order_date").alias("order_date"),
        "territory_id",
        F.col("ship_to_address_id").alias("location_id")), "order-headers")


def check_headers(src: SourceTables, heads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged headers with the first header-level reject reason."""
    salespeople = src["person"].where(F.col("person_type") == "SP").select("entity_id")
    heads = flag_missing_keys_many(heads, [
        ("employee_id", salespeople, "_bad_employee", "entity_id"),
        ("customer_id", src["sales_customer"], "_bad_customer", None),
        ("location_id", src["address"], "_bad_location", "address_id"),
        ("territory_id", src["sales_territory"], "_bad_territory", None),
    ])
    reason = (
        F.when(~_in_calendar(F.col("order_date")), F.lit("date_out_of_calendar"))
        .when(F.col("_bad_employee") & (F.col("employee_id") != 0), F.lit("unknown_employee"))
        .when(F.col("_bad_customer"), F.lit("unknown_customer"))
        .when(F.col("_bad_location"), F.lit("unknown_location"))
        .when(F.col("_bad_territory"), F.lit("unknown_territory"))
    )
    return heads.select(*keep, "order_id", "customer_id", "employee_id", "order_date",
                        "territory_id", "location_id", reason.alias("_header_reason"))


def fact_candidates(src: SourceTables, headers: DataFrame | None = None,
                    lines: DataFrame | None = None) -> DataFrame:
    """Every latest header joined to its latest lines, with ``reason`` set
    for candidates that cannot load. Staged to the shared folder.

    ``headers`` are the latest headers, where :func:`stage_headers` has staged them,
    and ``lines`` the latest lines, where they are known; lines of other orders do no harm."""
    heads = checked_headers(src) if headers is None else check_headers(src, headers)
    lines = ((latest_lines(src) if lines is None else lines)
             .select("line_id", "order_id", "product_id",
                     F.col("order_qty").alias("quantity"), "unit_price")
             .join(known_products(src), "product_id", "left"))
    cand = heads.join(lines, "order_id", "left")
    return stage(cand.select(*FACT_COLUMNS, reject_reason().alias("reason")), "fact-candidates")


def known_products(src: SourceTables) -> DataFrame:
    """The ids of all products, with a flag for :func:`reject_reason`."""
    return broadcast_if_small(
        src["product"].select("product_id", F.lit(True).alias("_known_product")).distinct())


def reject_reason() -> Column:
    """Why a checked header and its line cannot load, null if they can."""
    return (
        F.when(F.col("line_id").isNull(), F.lit("no_lines"))
        .when(F.col("unit_price").isNull(), F.lit("null_unit_price"))
        .when(F.col("_known_product").isNull(), F.lit("unknown_product"))
        .otherwise(F.col("_header_reason"))
    )


def reconcile_fact_load(src: SourceTables) -> DataFrame:
    """Row counts and amounts of all source lines by order year and what a load makes of them.

    Every row has one outcome: ``repeated`` (a copy of another row), ``superseded``
    (a later version exists), ``no_order``, the reason it is rejected for, or
    ``loaded``. The rows are shuffled once on the line id, to rank their versions,
    and once on the order id.
    """
    versions = Window.partitionBy("line_id").orderBy(F.col("modified_date").desc())
    later = F.lag("modified_date").over(versions)
    rows = (src["order_detail"]
            .select("line_id", "order_id", "product_id", "order_qty", "unit_price", "modified_date")
            .withColumn("_age", F.when(later == F.col("modified_date"), "repeated")
                        .when(later.isNotNull(), "superseded"))
            .join(known_products(src), "product_id", "left"))
    heads = checked_headers(src).select("order_id", F.year("order_date").alias("order_year"), "_header_reason")
    outcome = (F.when(F.col("_age").isNotNull(), F.col("_age"))
               .when(F.col("order_year").isNull(), "no_order")
               .otherwise(F.coalesce(reject_reason(), F.lit("loaded"))))
    return (rows.join(heads, "order_id", "left").groupBy("order_year", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 money_sum(line_amount("order_qty", "unit_price")).alias("amount")))


class MartBuild:
    """One load of the mart from one set of source tables.

    Dimension plans are lazy; the fact candidates are computed once, on
    first use, and staged. :meth:`write_all` writes all thirteen tables,
    the fact partitioned by order year, plus the rejects. ``lines`` are the
    latest order lines, where the caller has ranked them already.
    """

    def __init__(self, sources: SourceTables, out_dir: str | None = None, lines: DataFrame | None = None):
        self.sources = sources
        self._lines = lines
        self.spark = sources.spark
        self._out_dir = out_dir

    @property
    def out_dir(self) -> str:
        if self._out_dir is None:
            self._out_dir = fresh_dir(self.spark, "mart")
        return self._out_dir

    @cached_property
    def headers(self) -> DataFrame:
        """The latest headers, ranked and staged once for the fact and the order charges."""
        return stage_headers(latest_headers(self.sources), CHARGES)

    @cached_property
    def candidates(self) -> DataFrame:
        return fact_candidates(self.sources, self.headers, self._lines)

    @property
    def fact_sales(self) -> DataFrame:
        return conform_schema(self.candidates.where(F.col("reason").isNull()),
                              MART_SCHEMAS["fact_sales"])

    @property
    def fact_rejects(self) -> DataFrame:
        return self.candidates.where(F.col("reason").isNotNull()).select(
            "order_id", "line_id", "reason")

    @property
    def store_rejects(self) -> DataFrame:
        return store_candidates(self.sources).where(~F.col("accepted")).select(
            "store_id", "store_name", "location_id", "employee_id")

    def table(self, name: str) -> DataFrame:
        """The lazy plan of one mart table."""
        src = self.sources
        builders = {
            "dim_country": load_dim_country, "dim_territory": load_dim_territory,
            "dim_state": load_dim_state, "dim_location": load_dim_location,
            "dim_customer": load_dim_customer, "dim_employee": load_dim_employee,
            "dim_store": load_dim_store, "dim_category": load_dim_category,
            "dim_subcategory": load_dim_subcategory, "dim_product": load_dim_product,
        }
        if name in builders:
            return builders[name](src)
        if name == "dim_order_charges":
            return conform_schema(self.headers.select("order_id", *CHARGES), MART_SCHEMAS[name])
        if name == "dim_date":
            return build_calendar(self.spark)
        if name == "fact_sales":
            return self.fact_sales
        if name == "fact_sales_rejects":
            return self.fact_rejects
        raise KeyError(name)

    def write(self, name: str) -> DataFrame:
        """Writes one mart table under the output folder and returns it read back."""
        path = f"{self.out_dir}/{name}"
        if name == "fact_sales":
            # The staged candidates are already hash-partitioned by order id
            # (from the header-line join), so each task writes its own files
            # per year with no further shuffle, and an order's lines share a file.
            fact = self.fact_sales.withColumn("order_year", F.year("order_date"))
            write_table(fact, path, sort_by=["order_date", "order_id"],
                        partition_by=["order_year"])
        elif name == "dim_order_charges":
            # By year as well, so that a refresh rewrites only the years it changes.
            headers = self.__dict__.get("headers", latest_headers(self.sources))
            write_table(charges_by_year(headers), path, sort_by=["order_id"], partition_by=["order_year"])
        else:
            write_table(self.table(name), path)
        return read_mart_table(self.spark, self.out_dir, name)

    def write_all(self, parallelism: int = 4) -> dict[str, DataFrame]:
        """Writes the dimensions, then the fact and its rejects.

        Dimensions depend only on source tables, so up to ``parallelism`` of
        them are written at once, as concurrent Spark jobs, while the fact
        candidates are staged beside them; the fact is written once all of
        its parents are.
        """
        dims = [name for name in MART_TABLES if name != "fact_sales"]
        _ = self.out_dir, self.headers  # made before the writers share them
        with ThreadPoolExecutor(max_workers=parallelism + 1) as pool:
            staged = pool.submit(lambda: self.candidates)
            written = dict(zip(dims, pool.map(self.write, dims)))
            staged.result()
        written["fact_sales"] = self.write("fact_sales")
        written["fact_sales_rejects"] = self.write("fact_sales_rejects")
        return written


def read_mart_table(spark, mart_dir: str, name: str) -> DataFrame:
    """Reads one written mart table with its declared columns."""
    schema = MART_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(f"{mart_dir}/{name}")
    return conform_schema(spark.read.schema(schema).parquet(f"{mart_dir}/{name}"), schema)
