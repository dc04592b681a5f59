"""Processing the analysis model into precomputed cells, and the sales summary.

``process_cube`` validates every analysis dimension (unique keys, attribute
dependencies), then aggregates each measure group to the grain of its
foreign keys and writes it; queries can then read those cells instead of
the lines. ``materialize_sales_summary`` writes a pre-joined line-grain
summary whose distinct counts stay exact when rolled up, because the
distinct keys behind them are written beside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import line_amount, money_sum, order_measure_aggs
from martlet.operators.quality import check_primary_key
from martlet.plans import checks
from martlet.plans.mart import SalesMart
from martlet.plans.views import ORDER_KEYS, sales_with_cost
from martlet.sources.tables import fresh_dir, write_table

SUMMARY_KEYS = ["order_date", "territory_id", "product_id"]


def sales_summary(mart: SalesMart) -> DataFrame:
    """Line measures per (order date, selling territory, product) present,
    as one lazy plan (see :func:`materialize_sales_summary` for the written,
    roll-up friendly form)."""
    return mart.sales_with_cost.groupBy(*SUMMARY_KEYS).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum(line_amount("quantity", "unit_price")).alias("line_amount"),
        money_sum("list_amount").alias("list_amount"),
        money_sum("cost_amount").alias("cost_amount"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").cast("bigint").alias("distinct_orders"),
        F.count_distinct("customer_id").cast("bigint").alias("distinct_customers"))


def materialize_sales_summary(mart: SalesMart, target: str) -> DataFrame:
    """Writes the summary under ``target`` (partitioned by order year, sorted
    by date) with the distinct (keys, order) and (keys, customer) pairs that
    keep distinct counts exact at coarser levels; returns the summary.

    The pairs are written first; the summary's distinct counts are then
    plain row counts of the pairs, joined to the sums on the same keys, so
    no line is expanded once per distinct column.
    """
    spark = mart.spark
    year = F.year("order_date").alias("order_year")
    counts = []
    for name, col, out in (("order_keys", "order_id", "distinct_orders"),
                           ("customer_keys", "customer_id", "distinct_customers")):
        pairs = mart.fact_sales.select(*SUMMARY_KEYS, col).distinct()
        write_table(pairs.withColumn("order_year", year), f"{target}/{name}",
                    sort_by=["order_date"], partition_by=["order_year"])
        counts.append(spark.read.parquet(f"{target}/{name}").groupBy(*SUMMARY_KEYS)
                      .agg(F.count(F.lit(1)).alias(out)))
    sums = mart.sales_with_cost.groupBy(*SUMMARY_KEYS).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum(line_amount("quantity", "unit_price")).alias("line_amount"),
        money_sum("list_amount").alias("list_amount"),
        money_sum("cost_amount").alias("cost_amount"),
        F.count(F.lit(1)).alias("line_count"))
    summary = (sums.join(counts[0], SUMMARY_KEYS).join(counts[1], SUMMARY_KEYS)
               .select(*SUMMARY_KEYS, "quantity", "line_amount", "list_amount", "cost_amount",
                       "line_count", F.col("distinct_orders").cast("bigint"),
                       F.col("distinct_customers").cast("bigint")))
    write_table(summary.withColumn("order_year", year), f"{target}/summary",
                sort_by=["order_date"], partition_by=["order_year"])
    return spark.read.parquet(f"{target}/summary").drop("order_year")


def rollup_sales_summary(spark, target: str, by: Sequence[str]) -> DataFrame:
    """Rolls a written summary up to coarser ``by`` columns (any of the
    summary keys, or ``year``/``month`` of the order date). Sums add up;
    distinct counts are recounted from the written key pairs, so they stay
    exact."""
    def with_parts(df: DataFrame) -> DataFrame:
        return df.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})

    summary = with_parts(spark.read.parquet(f"{target}/summary"))
    sums = summary.groupBy(*by).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        *[money_sum(c).alias(c) for c in ("line_amount", "list_amount", "cost_amount")],
        F.sum("line_count").cast("bigint").alias("line_count"))
    orders = with_parts(spark.read.parquet(f"{target}/order_keys")).groupBy(*by).agg(
        F.count_distinct("order_id").cast("bigint").alias("distinct_orders"))
    customers = with_parts(spark.read.parquet(f"{target}/customer_keys")).groupBy(*by).agg(
        F.count_distinct("customer_id").cast("bigint").alias("distinct_customers"))
    return sums.join(orders, list(by), "left").join(customers, list(by), "left")


# ------------------------------------------------------------ model processing

def _dimension_tables(mart: SalesMart) -> dict[str, tuple[DataFrame, str]]:
    return {
        "product": (mart.product_members, "product_id"),
        "subcategory": (mart.subcategory_members, "subcategory_id"),
        "customer": (mart.customer_members, "customer_id"),
        "employee": (mart.employee_members, "employee_id"),
        "date": (mart.date_members, "date"),
        "territory": (mart.territory_members, "territory_id"),
        "location": (mart.location_members, "location_id"),
        "order": (mart.order_members, "order_id"),
    }


def _measure_groups(mart: SalesMart) -> dict[str, DataFrame]:
    """Each measure group aggregated to the grain of its foreign keys, but for
    :func:`_buyers`. Lines are dealt out by the keys of their order alone, so
    they travel together, without prices, and are summed where they arrive."""
    order_keys = ORDER_KEYS[1:]
    swc = sales_with_cost(mart.fact_sales.repartition(*order_keys), mart.dim_product)
    return {
        "catalog": mart.dim_product.groupBy("product_id", "subcategory_id").agg(
            money_sum("list_price").alias("list_price"),
            money_sum("standard_cost").alias("standard_cost"),
            F.count(F.lit(1)).alias("product_count")),
        "orders": mart.order_totals.groupBy(*order_keys).agg(*order_measure_aggs()),
        "lines": swc.groupBy("product_id", *order_keys).agg(
            F.sum("quantity").cast("bigint").alias("quantity"),
            money_sum("unit_price").alias("unit_price_sum"),
            money_sum("list_price").alias("line_list_price"),
            money_sum("standard_cost").alias("line_standard_cost"),
            money_sum("list_amount").alias("list_amount"),
            money_sum("cost_amount").alias("cost_amount"),
            F.count(F.lit(1)).alias("line_count")),
        "customers": mart.dim_customer.groupBy("customer_id", "location_id").agg(
            F.count(F.lit(1)).alias("customer_count")),
        # Distinct counts cannot be summed, so their cells keep the distinct keys.
        "distinct_orders": mart.fact_sales.select("product_id", *order_keys, "order_id")
                               .repartition("order_id").distinct(),
    }


def _buyers(lines: DataFrame) -> DataFrame:
    """The distinct keys behind distinct customers: those of the written line cells."""
    return lines.select("product_id", *ORDER_KEYS[1:])


def _key_errors(mart: SalesMart) -> DataFrame:
    """Members that break a dimension's key or attribute rules: (object, rule, member, rows)."""
    found = [check_primary_key(df, key, name).select(
        F.col("table_name").alias("object"), F.lit("duplicate_key").alias("rule"),
        F.col("key_value").alias("member"), F.col("row_count").alias("rows"))
        for name, (df, key) in _dimension_tables(mart).items()]
    broken = checks.check_attribute_dependencies(mart).select(
        F.when(F.col("rule") == "month_quarter", "date").otherwise("location").alias("object"),
        "rule", "member", F.col("value_count").cast("bigint").alias("rows"))
    return reduce(DataFrame.unionByName, [*found, broken])


def process_cube(mart: SalesMart, target: str | None = None, *,
                 on_key_error: str = "stop", parallelism: int = 4) -> DataFrame:
    """Validates every analysis dimension, then writes every measure group.

    All members with a duplicate key or a broken attribute dependency are
    written to ``key_errors`` under ``target``. With ``on_key_error="stop"``
    such a dimension fails and nothing else is processed; with ``"report"``
    processing goes on and keeps every row, all store names of a location
    included. Objects are independent, so up to ``parallelism`` of them are
    processed at once. Returns the processing log: one row per object with its
    kind, status (processed, processed_with_errors, failed or skipped), row
    count and detail.
    """
    if on_key_error not in ("stop", "report"):
        raise ValueError("on_key_error is 'stop' or 'report'")
    spark = mart.spark
    target = target or fresh_dir(spark, "cube")
    mart.stage_orders()
    errors_path = write_table(_key_errors(mart), f"{target}/key_errors")
    errors = {row["object"]: row["count"] for row in
              spark.read.parquet(errors_path).groupBy("object").count().collect()}
    objects = [(name, "dimension", df) for name, (df, _) in _dimension_tables(mart).items()]
    objects += [(name, "measure_group", df) for name, df in _measure_groups(mart).items()]

    def process(item: tuple[str, str, DataFrame]) -> tuple[str, str, str, int, str]:
        name, kind, df = item
        bad = errors.get(name, 0) if kind == "dimension" else 0
        detail = f"{bad} members in {errors_path}" if bad else ""
        if errors and on_key_error == "stop":
            return name, kind, "failed" if bad else "skipped", 0, detail
        path = write_table(df, f"{target}/{kind}s/{name}")
        return (name, kind, "processed_with_errors" if bad else "processed",
                spark.read.parquet(path).count(), detail)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        log = list(pool.map(process, objects))
    stopped = errors and on_key_error == "stop"
    log.append(process(("distinct_customers", "measure_group", None if stopped else
                        _buyers(spark.read.parquet(f"{target}/measure_groups/lines")))))
    return spark.createDataFrame(
        log, "object string, kind string, status string, row_count bigint, detail string")


# Measure group of each grain, as written by ``process_cube``.
GRAIN_GROUPS = {"product": "catalog", "order": "orders", "line": "lines",
                "customer": "customers", "distinct_orders": "distinct_orders",
                "distinct_customers": "distinct_customers"}
# Column of each additive measure in its group's cells.
CELL_COLUMNS = {"catalog_list_price": "list_price", "catalog_standard_cost": "standard_cost"}


def read_cells(spark, target: str) -> dict[str, DataFrame]:
    """The measure-group cells written by :func:`process_cube`, by grain."""
    return {grain: spark.read.parquet(f"{target}/measure_groups/{group}")
            for grain, group in GRAIN_GROUPS.items()}
