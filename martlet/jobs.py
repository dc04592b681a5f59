"""Runnable jobs: each takes a Spark session and the folder holding the
source tables, and returns a DataFrame.

Load jobs write their tables under a fresh folder in the session's shared
checkpoint folder and return them read back; report jobs return lazy plans
over a mart derived from the sources.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import (
    attach_single_row,
    dedupe_last_wins,
    insert_missing_members,
    lookup_key_by_name,
    upsert_dimension,
    upsert_fact,
)
from martlet.operators.graph import linked_groups
from martlet.plans import analysis, baskets, charges, checks, cube, forecast, history, reach, recommendations, reports, segments, sketches
from martlet.plans import dimensions as dims
from martlet.plans import calendar as calendar_plan
from martlet.plans.load import MartBuild, latest_headers, read_mart_table
from martlet.plans.load import reconcile_fact_load as reconcile_lines
from martlet.plans.mart import SalesMart
from martlet.sources.schemas import MART_KEYS, MART_SCHEMAS, MART_TABLES
from martlet.streaming import orders as orders_stream
from martlet.sources.tables import SourceTables, conform_schema, fresh_dir, write_table


def _build(spark: SparkSession, source_dir: str) -> MartBuild:
    return MartBuild(SourceTables(spark, source_dir))


def _mart(spark: SparkSession, source_dir: str) -> SalesMart:
    return SalesMart.from_sources(spark, source_dir)


# ------------------------------------------------------------------- loads

def _write_one(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _build(spark, source_dir).write(name)
    job.__name__ = f"load_{name}"
    job.__doc__ = f"Builds {name} from the source tables, writes it and returns it read back."
    return job


load_dim_country = _write_one("dim_country")
load_dim_territory = _write_one("dim_territory")
load_dim_state = _write_one("dim_state")
load_dim_location = _write_one("dim_location")
load_dim_customer = _write_one("dim_customer")
load_dim_employee = _write_one("dim_employee")
load_dim_store = _write_one("dim_store")
load_dim_category = _write_one("dim_category")
load_dim_subcategory = _write_one("dim_subcategory")
load_dim_product = _write_one("dim_product")
load_dim_order_charges = _write_one("dim_order_charges")


def build_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The generated calendar (it reads no source table)."""
    return calendar_plan.build_calendar(spark)


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the dimensions, then the fact (partitioned by order year) and
    its rejects; returns the fact read back."""
    return _build(spark, source_dir).write_all()["fact_sales"]


def fact_sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact candidates that cannot load, with the first reason that applies."""
    return _build(spark, source_dir).write("fact_sales_rejects")


def audit_counts(build: MartBuild, written: dict[str, DataFrame]) -> DataFrame:
    """Rows written and rejected per mart table for one load."""
    spark = build.spark
    frames = []
    for name in MART_TABLES:
        if name == "fact_sales":
            rejected = written["fact_sales_rejects"].agg(F.count(F.lit(1)).alias("n"))
        elif name == "dim_store":
            rejected = build.store_rejects.agg(F.count(F.lit(1)).alias("n"))
        else:
            rejected = spark.range(1).select(F.lit(0).cast("bigint").alias("n"))
        counts = written[name].agg(F.count(F.lit(1)).alias("rows_written"))
        frames.append(attach_single_row(counts, rejected.withColumnRenamed("n", "rows_rejected"))
                      .select(F.lit(name).alias("table_name"),
                              F.col("rows_written").cast("bigint"),
                              F.col("rows_rejected").cast("bigint")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load: all thirteen tables with placeholder members, rejects
    quarantined, everything written; returns the audit table."""
    build = _build(spark, source_dir)
    written = build.write_all()
    audit = audit_counts(build, written)
    path = f"{build.out_dir}/load_audit"
    write_table(audit, path)
    return spark.read.parquet(path)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written and rejected per mart table for one full load."""
    return load_mart(spark, source_dir)


def upsert_mart(previous_dir: str, build: MartBuild, out_dir: str,
                parallelism: int = 4) -> dict[str, DataFrame]:
    """Upserts a fresh load into the tables of a previous one and writes the
    merged tables to ``out_dir`` (Parquet cannot be rewritten while read).
    The tables are independent, so up to ``parallelism`` merge at once."""
    spark = build.spark

    def merge(name: str) -> DataFrame:
        old = read_mart_table(spark, previous_dir, name)
        new = build.table(name)
        key = MART_KEYS[name]
        if name == "fact_sales":
            table = upsert_fact(old, new, key).withColumn("order_year", F.year("order_date"))
            write_table(table, f"{out_dir}/{name}", sort_by=["order_date", "order_id"],
                        partition_by=["order_year"])
        else:
            write_table(upsert_dimension(old, new, key), f"{out_dir}/{name}")
        return read_mart_table(spark, out_dir, name)

    # The fact merge is the longest, so it starts first; only it stages the
    # fact candidates.
    names = ["fact_sales"] + [n for n in MART_TABLES if n != "fact_sales"]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(names, pool.map(merge, names)))


def rerun_mart_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the mart, then loads it again on the same sources by upserting
    into the first run's tables; returns the fact after the second run."""
    first = _build(spark, source_dir)
    first.write_all()
    second = _build(spark, source_dir)
    merged = upsert_mart(first.out_dir, second, fresh_dir(spark, "mart-rerun"))
    return merged["fact_sales"]


def resume_fact_load(spark: SparkSession, source_dir: str,
                     stopped_before: str = "2018-01-01") -> DataFrame:
    """Restarts a fact load that stopped midway: the target holds the lines
    dated before ``stopped_before``; the load is finished by upserting the
    fact by line id, so no line is lost or doubled."""
    build = _build(spark, source_dir)
    fact = build.write("fact_sales")
    partial_dir = fresh_dir(spark, "fact-partial")
    write_table(fact.where(F.col("order_date") < F.lit(stopped_before).cast("date"))
                .withColumn("order_year", F.year("order_date")),
                partial_dir, partition_by=["order_year"])
    target = conform_schema(spark.read.parquet(partial_dir), MART_SCHEMAS["fact_sales"])
    resumed = upsert_fact(target, build.fact_sales, "line_id")
    out = fresh_dir(spark, "fact-resumed")
    write_table(resumed.withColumn("order_year", F.year("order_date")), out,
                partition_by=["order_year"])
    return conform_schema(spark.read.parquet(out), MART_SCHEMAS["fact_sales"])


def upsert_order_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upserts revision-2 headers into charges loaded from revision-1 headers:
    a key match overwrites both columns, nulls included."""
    headers = SourceTables(spark, source_dir)["order_header"]
    target = (headers.where(F.col("revision_number") == 1)
              .select("order_id", "tax_amount", "freight").dropDuplicates(["order_id"]))
    incoming = dedupe_last_wins(
        headers.where(F.col("revision_number") == 2), "order_id",
        [F.col("modified_date").desc()]).select("order_id", "tax_amount", "freight")
    return upsert_dimension(target, incoming, "order_id")


def insert_missing_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adds a bare product row for each product id sold but absent from the
    product dimension; existing rows are untouched."""
    src = SourceTables(spark, source_dir)
    target = _build(spark, source_dir).table("dim_product")
    return insert_missing_members(target, src["order_detail"], "product_id")


def reconcile_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a fact load makes of every source order line, by order year."""
    return reconcile_lines(SourceTables(spark, source_dir))


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order year's sales as they stood at the end of every month."""
    return history.sales_restatements(SourceTables(spark, source_dir))


def allocate_order_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact line with its share of the order's tax and freight."""
    mart = _mart(spark, source_dir)
    return charges.allocate_order_charges(mart.fact_sales, mart.dim_order_charges)


def lookup_product_id_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolves each product name to the lowest id carrying exactly that name."""
    product = SourceTables(spark, source_dir)["product"].select("product_id", "name")
    return lookup_key_by_name(product, "name", "product_id")


def late_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines changed more than 30 days after their order was placed."""
    src = SourceTables(spark, source_dir)
    return reports.late_line_changes(latest_headers(src), src["order_detail"])


# ------------------------------------------------------------------ checks

def _check(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_mart(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


check_primary_keys = _check(checks.check_primary_keys)
check_foreign_keys = _check(checks.check_foreign_keys)
check_required_columns = _check(checks.check_required_columns)
check_gender_values = _check(checks.check_gender_values)
check_text_widths = _check(checks.check_text_widths)
check_attribute_dependencies = _check(checks.check_attribute_dependencies)


def mart_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All integrity checks counted per check and table; writes the report."""
    report = checks.mart_integrity_report(_mart(spark, source_dir))
    path = fresh_dir(spark, "integrity-report")
    write_table(report, path)
    return spark.read.parquet(path)


# ------------------------------------------------------- views and members

def _view(attr: str, doc: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return getattr(_mart(spark, source_dir), attr)
    job.__name__ = attr
    job.__doc__ = doc
    return job


order_line_totals = _view("order_line_totals", "Amount of each fact line.")
order_subtotals = _view("order_subtotals", "Sum of line amounts per order with its keys.")
sales_with_cost = _view("sales_with_cost", "Fact lines with current list price and cost.")
locations_with_store = _view("locations_with_store", "Locations with any store's name.")
product_members = _view("product_members", "Product analysis dimension.")
subcategory_members = _view("subcategory_members", "Subcategories with their category.")
customer_members = _view("customer_members", "Customers with a display label.")
employee_members = _view("employee_members", "Salespeople with a display label.")
territory_members = _view("territory_members", "Territories with their country.")
location_members = _view("location_members", "Locations with store, state and country.")
order_members = _view("order_members", "Loaded orders with their role keys.")


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order totals view, also registered as ``order_totals`` for SQL users."""
    mart = _mart(spark, source_dir)
    mart.register_views()
    return mart.order_totals


def real_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every salesperson except placeholder 0."""
    return dims.real_employees(_mart(spark, source_dir).employee_members)


# ------------------------------------------------------------------ reports

def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_mart(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_by_year_territory_group = _report(reports.sales_by_year_territory_group)
formatted_sales_report = _report(reports.formatted_sales_report)
sales_for_selected_territories = _report(reports.sales_for_selected_territories)
calendar_rollup = _report(reports.calendar_rollup)
year_to_date_sales = _report(reports.year_to_date_sales)
monthly_sales_growth = _report(reports.monthly_sales_growth)
top_customers = _report(reports.top_customers)
top_customers_sales_by_quarter = _report(reports.top_customers_sales_by_quarter)
customer_order_history = _report(reports.customer_order_history)
cross_totals_group_year_gender = _report(reports.cross_totals_group_year_gender)
selling_vs_customer_territory = _report(reports.selling_vs_customer_territory)
sales_by_ship_to_country = _report(reports.sales_by_ship_to_country)
sales_by_ship_to_city = _report(reports.sales_by_ship_to_city)
sales_by_ship_to_store = _report(reports.sales_by_ship_to_store)
customer_retention = _report(reports.customer_retention)
products_bought_together = _report(baskets.products_bought_together)
product_recommendations = _report(recommendations.product_recommendations)
sales_by_staff_gender = _report(reports.sales_by_staff_gender)
employee_sales = _report(reports.employee_sales)
order_measures_by_product = _report(reports.order_measures_by_product)
order_and_line_measures_by_month = _report(reports.order_and_line_measures_by_month)
catalog_measures_by_category = _report(reports.catalog_measures_by_category)
line_measures_by_subcategory = _report(reports.line_measures_by_subcategory)
line_revenue_by_subcategory_with_unknown = _report(reports.line_revenue_by_subcategory_with_unknown)
product_revenue = _report(reports.product_revenue)
distinct_orders_by_product = _report(reports.distinct_orders_by_product)
distinct_customers_by_territory = _report(reports.distinct_customers_by_territory)
customer_count_by_territory = _report(reports.customer_count_by_territory)
fact_with_roles = _report(reports.fact_with_roles)


# ------------------------------------------------------------------- graph

def household_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and stores linked, directly or through others, by a shared address."""
    links = SourceTables(spark, source_dir)["entity_address"]
    return linked_groups(links, "entity_id", "address_id")


# --------------------------------------------------------- sketches and cube

def _sketch(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_mart(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


approx_distinct_customers_by_month = _sketch(sketches.approx_distinct_customers_by_month)
approx_order_value_quantiles = _sketch(sketches.approx_order_value_quantiles)
approx_top_products = _sketch(sketches.approx_top_products)


def materialize_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the pre-joined line summary by date, territory and product."""
    return cube.materialize_sales_summary(_mart(spark, source_dir),
                                          fresh_dir(spark, "sales-summary"))


def sales_summary_by_year_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the line summary, then rolls it up to order year and selling
    territory; distinct orders and customers are recounted exactly from the
    key pairs written beside it."""
    target = fresh_dir(spark, "sales-summary")
    cube.materialize_sales_summary(_mart(spark, source_dir), target)
    return cube.rollup_sales_summary(spark, target, ["year", "territory_id"])


def rolling_category_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the bitmaps of who bought what in each month, then counts distinct
    customers and orders of each category over one, three and twelve months."""
    target = fresh_dir(spark, "reach")
    reach.write_reach_summary(_mart(spark, source_dir), target)
    return reach.rolling_category_reach(spark, target)


def process_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates and writes every analysis dimension and measure group; returns the log."""
    return cube.process_cube(_mart(spark, source_dir))


# ---------------------------------------------------------------- streaming

def stream_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact kept current from the order header and line streams."""
    return orders_stream.stream_fact_upsert(spark, source_dir)


def stream_fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's rejects kept current from the order header and line streams."""
    return orders_stream.stream_fact_rejects(spark, source_dir)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revenue per order day from the order streams."""
    return orders_stream.stream_daily_sales(spark, source_dir)


def stream_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order totals view maintained from the order streams."""
    return orders_stream.stream_order_totals(spark, source_dir)


def stream_online_orders_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online orders per hour of order time from the header stream."""
    return orders_stream.stream_online_orders_hourly(spark, source_dir)


# ----------------------------------------------------------------- summarize

def summarize(spark: SparkSession, source_dir: str) -> DataFrame:
    """General query entry point, here asking total sales, number of sales,
    product profit and male-staff sales by order year and territory group."""
    return analysis.summarize_example(_mart(spark, source_dir))


def summarize_from_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by order year, selling territory group and product category,
    answered from the measure-group cells that model processing writes."""
    mart = _mart(spark, source_dir)
    target = fresh_dir(spark, "cube")
    cube.process_cube(mart, target, on_key_error="report")
    result = analysis.summarize(
        mart, ["quantity", "list_amount", "cost_amount", "product_profit", "line_count",
               "distinct_orders", "distinct_customers", "total_sales"],
        by=["date.year", "territory.territory_group", "subcategory.category_id",
            "subcategory.category_name"], cells=cube.read_cells(spark, target))
    return result.toDF(*[c.rpartition("__")[2] for c in result.columns])


def customer_territory_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order, line and customer measures side by side, by order year and the
    territory group of the customer's home."""
    result = analysis.summarize(
        _mart(spark, source_dir),
        ["subtotal", "total_sales", "order_count", "quantity", "list_amount", "cost_amount",
         "line_count", "distinct_customers", "customer_count"],
        by=["date.year", "order_customer_territory.territory_group"])
    return result.withColumnsRenamed({"date__year": "year",
                                      "order_customer_territory__territory_group": "home_territory_group"})


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six months of total sales forecast per selling territory."""
    return forecast.monthly_sales_forecast(_mart(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers clustered by recency, frequency and value."""
    return segments.customer_segments(_mart(spark, source_dir))
