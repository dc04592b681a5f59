"""The sales mart as a set of DataFrames, either built from source tables
or read from a folder written by a load."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from martlet.plans import dimensions as dims
from martlet.plans import views
from martlet.plans.load import MartBuild, read_mart_table
from martlet.sources.tables import SourceTables, stage


class SalesMart:
    """Mart tables, derived views and analysis dimensions.

    ``table`` returns a mart table by name (``dim_country`` ... ``fact_sales``).
    Views and members are built on demand, once per instance, as lazy plans.
    """

    def __init__(self, spark: SparkSession, table: Callable[[str], DataFrame],
                 build: MartBuild | None = None):
        self.spark = spark
        self._table = table
        self._cache: dict[str, DataFrame] = {}
        self.build = build
        self._orders_staged = False

    @classmethod
    def from_sources(cls, spark: SparkSession, location: str, *,
                     out_dir: str | None = None, fmt: str = "parquet",
                     options: Mapping[str, str] | None = None,
                     table_options: Mapping[str, Mapping[str, str]] | None = None) -> "SalesMart":
        """A mart derived lazily from the source tables at ``location``."""
        sources = SourceTables(spark, location, fmt=fmt, options=options,
                               table_options=table_options)
        build = MartBuild(sources, out_dir)
        return cls(spark, build.table, build)

    @classmethod
    def from_build(cls, build: MartBuild) -> "SalesMart":
        return cls(build.spark, build.table, build)

    @classmethod
    def from_tables(cls, spark: SparkSession, mart_dir: str) -> "SalesMart":
        """A mart read from the folder a load wrote."""
        return cls(spark, lambda name: read_mart_table(spark, mart_dir, name))

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._table(name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith(("dim_", "fact_")):
            return self.table(name)
        raise AttributeError(name)

    # ---- views
    @cached_property
    def order_line_totals(self) -> DataFrame:
        return views.order_line_totals(self.fact_sales)

    @cached_property
    def order_subtotals(self) -> DataFrame:
        return views.order_subtotals(self.fact_sales)

    @cached_property
    def order_totals(self) -> DataFrame:
        return views.order_totals(self.fact_sales, self.dim_order_charges)

    def stage_orders(self) -> "SalesMart":
        """Works the order totals out once, for plans that read them several
        times or have a task's memory to spare for other steps."""
        if not self._orders_staged:
            self.order_totals = stage(self.order_totals, "order-totals")
            self._orders_staged = True
        return self

    def orders_where(self, condition: Column) -> DataFrame:
        """The order totals of lines that meet a condition on the order's header keys."""
        return views.order_totals(self.fact_sales.where(condition), self.dim_order_charges)

    @cached_property
    def sales_with_cost(self) -> DataFrame:
        return views.sales_with_cost(self.fact_sales, self.dim_product)

    @cached_property
    def locations_with_store(self) -> DataFrame:
        return views.locations_with_store(self.dim_location, self.dim_store)

    # ---- analysis dimensions
    @cached_property
    def product_members(self) -> DataFrame:
        return dims.product_members(self.dim_product)

    @cached_property
    def subcategory_members(self) -> DataFrame:
        return dims.subcategory_members(self.dim_subcategory, self.dim_category)

    @cached_property
    def customer_members(self) -> DataFrame:
        return dims.customer_members(self.dim_customer)

    @cached_property
    def employee_members(self) -> DataFrame:
        return dims.employee_members(self.dim_employee)

    @cached_property
    def date_members(self) -> DataFrame:
        return dims.date_members(self.dim_date)

    @cached_property
    def territory_members(self) -> DataFrame:
        return dims.territory_members(self.dim_territory, self.dim_country)

    @cached_property
    def location_members(self) -> DataFrame:
        return dims.location_members(self.locations_with_store, self.dim_state, self.dim_country)

    @cached_property
    def order_members(self) -> DataFrame:
        return dims.order_members(self.order_totals)

    def register_views(self) -> None:
        """Registers the order totals view (and the mart tables) for SQL users."""
        self.order_totals.createOrReplaceTempView("order_totals")
        self.sales_with_cost.createOrReplaceTempView("sales_with_cost")
