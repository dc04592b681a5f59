"""Dimensional reports over the mart.

Order-grain measures come from the order totals view, line-grain measures
from the lines, and the two are never mixed in one aggregation, so tax and
freight count once per order. Reports that slice by a large or skewed
dimension (customer, location, employee) first aggregate the facts by the
foreign key — a map-side combine, so a hot key costs one partial row per
task — and join the dimension to that much smaller result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import month_index
from martlet.functions.money import (
    line_amount,
    money_sum,
    order_measure_aggs,
    reaggregate_order_measures,
    subtract_empty_as_zero,
    total_sales,
)
from martlet.functions.text import amount_text
from martlet.operators.joins import attach_single_row, broadcast_if_small
from martlet.plans.mart import SalesMart
from martlet.sources.schemas import MONEY_SUM
from martlet.sources.tables import stage

ORDER_MEASURES = ["subtotal", "tax_amount", "freight", "total_sales", "order_count"]


def order_measures(df: DataFrame, by: Sequence[str], *, reaggregate: bool = False) -> DataFrame:
    """Order measures per group: subtotal, tax, freight, order count, total sales."""
    aggs = reaggregate_order_measures() if reaggregate else order_measure_aggs()
    return df.groupBy(*by).agg(*aggs).withColumn("total_sales", total_sales())


def _with_date_parts(df: DataFrame, column: str = "order_date") -> DataFrame:
    d = F.col(column)
    return df.withColumns({"year": F.year(d), "quarter": F.quarter(d), "month": F.month(d)})


# ---------------------------------------------------------------- headline

def sales_by_year_territory_group(mart: SalesMart) -> DataFrame:
    """Revenue, tax, freight, total sales and orders by order year and the
    selling territory's group."""
    per_key = order_measures(mart.order_totals.withColumn("year", F.year("order_date")),
                             ["year", "territory_id"]).drop("total_sales")
    groups = mart.dim_territory.select("territory_id", "territory_group")
    return (order_measures(per_key.join(groups, "territory_id", "left"),
                           ["year", "territory_group"], reaggregate=True)
            .select("year", "territory_group", "subtotal", "tax_amount", "freight",
                    "order_count", "total_sales"))


def formatted_sales_report(mart: SalesMart) -> DataFrame:
    """The headline report with display text: two decimals, thousands separators."""
    return sales_by_year_territory_group(mart).select(
        "year", "territory_group", "total_sales",
        amount_text("total_sales").alias("total_sales_text"))


def sales_for_selected_territories(mart: SalesMart,
                                   territories: Sequence[int] = (1, 6, 10)) -> DataFrame:
    """Total sales and orders restricted to a set of selling territories.
    The lines are filtered as they are scanned."""
    ids = [int(t) for t in territories]
    sliced = mart.orders_where(F.col("territory_id").isin(*ids))
    names = mart.dim_territory.select("territory_id", "territory_name")
    return (order_measures(sliced, ["territory_id"]).join(names, "territory_id", "left")
            .select("territory_id", "territory_name", "order_count", "total_sales"))


# ----------------------------------------------------------- calendar

def calendar_rollup(mart: SalesMart) -> DataFrame:
    """Order measures and exact distinct counts at all, year, quarter, month
    and day level of the order date.

    Every order with loaded lines has one row in the order view and one
    date, so the fact's distinct orders and customers are those of the view.
    Additive measures and per-day distinct orders (the days' order sets are
    disjoint) are summed to one row per day first; the rollup then expands
    only those day rows. Distinct customers are recounted at each level from
    distinct (period, customer) pairs, each level derived from the one below,
    so no order row is multiplied by the number of levels.
    """
    levels = ["year", "quarter", "month", "date"]
    # Written once, as the measures and both distinct counts read the orders.
    ot = stage(_with_date_parts(mart.order_totals).withColumnRenamed("order_date", "date").select(
        *levels, "order_id", "customer_id", "subtotal", "tax_amount", "freight"), "calendar-orders")
    daily = ot.groupBy(*levels).agg(*order_measure_aggs(),
                                    F.count_distinct("order_id").alias("distinct_orders"))
    rolled = daily.rollup(*levels).agg(
        *reaggregate_order_measures(),
        F.sum("distinct_orders").cast("bigint").alias("distinct_orders"),
        F.grouping_id().alias("_gid"))
    pairs = ot.select(*levels, "customer_id").distinct()
    counts = []
    for depth in range(len(levels), -1, -1):
        keys = levels[:depth]
        if depth < len(levels):
            pairs = pairs.select(*keys, "customer_id").distinct()
        counted = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_customers"))
        counts.append(counted.select(
            *[F.col(c) if c in keys else F.lit(None).cast(ot.schema[c].dataType).alias(c)
              for c in levels],
            F.lit((1 << (len(levels) - depth)) - 1).alias("_gid"), "distinct_customers"))
    customers = counts[0]
    for c in counts[1:]:
        customers = customers.unionByName(c)
    cond = (rolled["_gid"] == customers["_gid"])
    for c in levels:
        cond = cond & rolled[c].eqNullSafe(customers[c])
    joined = rolled.join(customers, cond, "left")
    gid = rolled["_gid"]
    level = (F.when(gid == 15, "all").when(gid == 7, "year").when(gid == 3, "quarter")
             .when(gid == 1, "month").otherwise("day"))
    return joined.select(
        level.alias("level"), *[rolled[c] for c in levels], rolled["subtotal"],
        total_sales(rolled["subtotal"], rolled["tax_amount"], rolled["freight"])
        .alias("total_sales"),
        rolled["order_count"], rolled["distinct_orders"],
        customers["distinct_customers"].cast("bigint").alias("distinct_customers"))


def year_to_date_sales(mart: SalesMart) -> DataFrame:
    """Monthly total sales with a running total within each year."""
    monthly = order_measures(_with_date_parts(mart.order_totals), ["year", "month"])
    w = (Window.partitionBy("year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("year", "month", F.col("total_sales").alias("month_sales"),
                          F.sum("total_sales").over(w).cast(MONEY_SUM).alias("ytd_sales"))


def monthly_sales_growth(mart: SalesMart) -> DataFrame:
    """Month-over-month change of total sales against the calendar month just
    before (null when that month had no orders or no sales)."""
    monthly = (order_measures(_with_date_parts(mart.order_totals), ["year", "month"])
               .select("year", "month", F.col("total_sales").alias("month_sales"),
                       month_index("year", "month").alias("_m")))
    previous = monthly.select((F.col("_m") + 1).alias("_m"),
                              F.col("month_sales").alias("previous_sales"))
    joined = monthly.join(previous, "_m", "left")
    growth = F.when(F.col("previous_sales") != 0,
                    (F.col("month_sales") - F.col("previous_sales")).cast("double")
                    / F.col("previous_sales").cast("double"))
    return joined.select("year", "month", "month_sales", "previous_sales",
                         growth.alias("growth"))


# ---------------------------------------------------------- customers

def _customer_sales(mart: SalesMart, where=None) -> DataFrame:
    ot = mart.order_totals if where is None else mart.order_totals.where(where)
    return order_measures(ot, ["customer_id"])


def top_customers(mart: SalesMart, n: int = 10, where=None) -> DataFrame:
    """The ``n`` customers with the highest total sales (ties: lower id first).

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by one merge,
    so no task ever holds more than ``n`` rows per partition.
    """
    top = (_customer_sales(mart, where)
           .orderBy(F.col("total_sales").desc(), F.col("customer_id").asc())
           .limit(n)
           .select("customer_id", "total_sales"))
    # The ranked list has at most n rows, so one window over it is bounded.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_sales").desc(),
                                                   F.col("customer_id").asc())))
    names = mart.customer_members.select("customer_id", "full_name")
    # Both broadcast sides have at most n rows, so the customers are not shuffled.
    named = names.join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi")
    return ranked.join(F.broadcast(named), "customer_id", "left").select(
        F.col("rank").cast("int"), "customer_id", "full_name", "total_sales")


def top_customers_sales_by_quarter(mart: SalesMart, n: int = 10) -> DataFrame:
    """Total sales per year and quarter beside the sales of the overall top-n
    customers, a set chosen once for the whole query (not per quarter)."""
    top_set = (_customer_sales(mart)
               .orderBy(F.col("total_sales").desc(), F.col("customer_id").asc())
               .limit(n).select("customer_id", F.lit(True).alias("_top")))
    ot = _with_date_parts(mart.order_totals).join(F.broadcast(top_set), "customer_id", "left")
    in_set = F.col("_top").isNotNull()
    agg = ot.groupBy("year", "quarter").agg(
        *order_measure_aggs(),
        money_sum(F.when(in_set, F.col("subtotal"))).alias("_t_subtotal"),
        money_sum(F.when(in_set, F.col("tax_amount"))).alias("_t_tax"),
        money_sum(F.when(in_set, F.col("freight"))).alias("_t_freight"),
        F.count(F.when(in_set, 1)).alias("_t_orders"))
    top_sales = F.when(F.col("_t_orders") > 0,
                       total_sales("_t_subtotal", "_t_tax", "_t_freight"))
    return agg.select("year", "quarter", total_sales().alias("total_sales"),
                      top_sales.alias("top_customers_sales"))


def customer_order_history(mart: SalesMart) -> DataFrame:
    """Per buying customer: first and last order date, orders and total sales."""
    return (mart.order_totals.groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"), *order_measure_aggs())
            .select("customer_id", "first_order_date", "last_order_date", "order_count",
                    total_sales().alias("total_sales")))


# ------------------------------------------------------- role slicing

def cross_totals_group_year_gender(mart: SalesMart) -> DataFrame:
    """Total sales and orders for every combination of territory group, year
    and staff gender, each at member or all level (a cube, with grouping_id
    telling a totalled column from a null gender)."""
    per_key = order_measures(mart.order_totals.withColumn("year", F.year("order_date")),
                             ["territory_id", "year", "employee_id"]).drop("total_sales")
    groups = mart.dim_territory.select("territory_id", "territory_group")
    genders = mart.dim_employee.select("employee_id", "gender")
    keyed = per_key.join(groups, "territory_id", "left").join(genders, "employee_id", "left")
    cubed = keyed.cube("territory_group", "year", "gender").agg(
        *reaggregate_order_measures(), F.grouping_id().alias("grouping_id"))
    return cubed.select("territory_group", "year", "gender",
                        F.col("grouping_id").cast("int"),
                        total_sales().alias("total_sales"), "order_count")


def _customer_territory(mart: SalesMart) -> DataFrame:
    """Customer id -> territory of the state of the customer's own location."""
    return (mart.dim_customer.select("customer_id", "location_id")
            .join(mart.dim_location.select("location_id", "state_id"), "location_id", "left")
            .join(mart.dim_state.select("state_id", "territory_id"), "state_id", "left")
            .select("customer_id", "territory_id"))


def selling_vs_customer_territory(mart: SalesMart) -> DataFrame:
    """Total sales by selling territory against the customer's home territory:
    one dimension in two roles."""
    per_key = order_measures(mart.order_totals, ["territory_id", "customer_id"]).drop(
        "total_sales").withColumnRenamed("territory_id", "selling_territory_id")
    home = _customer_territory(mart).withColumnRenamed("territory_id", "customer_territory_id")
    joined = per_key.join(home, "customer_id", "left")
    return (order_measures(joined, ["selling_territory_id", "customer_territory_id"],
                           reaggregate=True)
            .select("selling_territory_id", "customer_territory_id", "order_count",
                    "total_sales"))


def _per_location(mart: SalesMart) -> DataFrame:
    return order_measures(mart.order_totals, ["location_id"]).drop("total_sales")


def sales_by_ship_to_country(mart: SalesMart) -> DataFrame:
    """Total sales by the country of the ship-to address (location > state > country)."""
    loc = (mart.dim_location.select("location_id", "state_id")
           .join(mart.dim_state.select("state_id", "country_code"), "state_id", "left")
           .join(mart.dim_country, "country_code", "left"))
    joined = _per_location(mart).join(loc, "location_id", "left")
    return (order_measures(joined, ["country_code", "country_name"], reaggregate=True)
            .select("country_code", "country_name", "order_count", "total_sales"))


def sales_by_ship_to_city(mart: SalesMart) -> DataFrame:
    """Total sales per ship-to city name; equal names in different states are
    one member, compared exactly."""
    joined = _per_location(mart).join(mart.dim_location.select("location_id", "city"),
                                      "location_id", "left")
    return (order_measures(joined, ["city"], reaggregate=True)
            .select("city", "order_count", "total_sales"))


def sales_by_ship_to_store(mart: SalesMart) -> DataFrame:
    """Total sales by the stores at the ship-to address, null where there is none.

    The names of all stores at one address are one member, so an order sent
    there counts once.
    """
    names = F.array_sort(F.collect_set("store_name"))
    stores = mart.dim_store.groupBy("location_id").agg(
        F.when(F.size(names) > 0, F.array_join(names, " | ")).alias("store_names"))
    return (order_measures(_per_location(mart).join(stores, "location_id", "left"), ["store_names"], reaggregate=True)
            .select("store_names", "order_count", "total_sales"))


def customer_retention(mart: SalesMart) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how much.

    Orders are summed by customer and month before they are shuffled, so a
    customer with very many orders is a few rows. A cohort's size is the number
    of its customers who ordered in its first month: all of them.
    """
    month = F.trunc("order_date", "month")
    monthly = order_measures(mart.order_totals.withColumn("month", month), ["customer_id", "month"]).drop("total_sales")
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (monthly.withColumn("cohort_month", cohort)
              .withColumn("months_since", since).withColumn("order_count", F.lit(1)))
    rows = order_measures(active, ["cohort_month", "months_since"], reaggregate=True)
    # One row a month and distance: few, however many customers there are.
    size = F.max(F.when(F.col("months_since") == 0, F.col("order_count"))).over(Window.partitionBy("cohort_month"))
    return rows.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", F.col("order_count").alias("active_customers"),
        (F.col("order_count") / F.col("cohort_size")).alias("retention"), "total_sales")


def _per_employee(mart: SalesMart) -> DataFrame:
    return order_measures(mart.order_totals, ["employee_id"]).drop("total_sales")


def sales_by_staff_gender(mart: SalesMart) -> DataFrame:
    """Total sales per salesperson gender, beside male-staff and female-staff
    sales (gender pinned to exactly 'M' or 'F', repeated on every row)."""
    genders = mart.dim_employee.select("employee_id", "gender")
    per_gender = order_measures(_per_employee(mart).join(genders, "employee_id", "left"),
                                ["gender"], reaggregate=True)
    pinned = per_gender.agg(
        money_sum(F.when(F.col("gender") == "M", F.col("total_sales"))).alias("sales_by_male_staff"),
        money_sum(F.when(F.col("gender") == "F", F.col("total_sales"))).alias("sales_by_female_staff"))
    return attach_single_row(per_gender, pinned).select(
        "gender", "total_sales", "order_count", "sales_by_male_staff", "sales_by_female_staff")


def employee_sales(mart: SalesMart) -> DataFrame:
    """Orders and total sales of every real salesperson, including those who
    sold nothing (0 orders, null sales)."""
    people = mart.employee_members.where(F.col("employee_id") != 0).select(
        "employee_id", "full_name")
    per = _per_employee(mart).withColumn("total_sales", total_sales())
    return people.join(per, "employee_id", "left").select(
        "employee_id", "full_name",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "total_sales")


def order_measures_by_product(mart: SalesMart) -> DataFrame:
    """Order measures requested by product: product is unrelated to the order
    grain, so each product shows the grand totals."""
    totals = order_measures(mart.order_totals, [])
    return attach_single_row(mart.dim_product.select("product_id", "product_name"),
                             totals).select(
        "product_id", "product_name", "subtotal", "tax_amount", "freight", "total_sales",
        "order_count")


def order_and_line_measures_by_month(mart: SalesMart) -> DataFrame:
    """Order-grain and line-grain measures side by side per order month, each
    aggregated on its own grain and joined on the month (drill-across)."""
    orders = order_measures(_with_date_parts(mart.order_totals), ["year", "month"])
    lines = (_with_date_parts(mart.sales_with_cost).groupBy("year", "month").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum("list_amount").alias("list_amount"),
        money_sum("cost_amount").alias("cost_amount"),
        F.count_distinct("order_id").alias("distinct_orders")))
    return orders.join(lines, ["year", "month"], "full_outer").select(
        "year", "month", "subtotal", "tax_amount", "freight", "total_sales", "order_count",
        "quantity", "line_count", "list_amount", "cost_amount",
        F.col("distinct_orders").cast("bigint"))


# ------------------------------------------------------------ products

def catalog_measures_by_category(mart: SalesMart) -> DataFrame:
    """List price, standard cost and count of catalogued products per category,
    sold or not (category 0 collects products without a subcategory)."""
    cat = mart.subcategory_members.select("subcategory_id", "category_id", "category_name")
    return (mart.dim_product.join(cat, "subcategory_id", "left")
            .groupBy("category_id", "category_name")
            .agg(money_sum("list_price").alias("catalog_list_price"),
                 money_sum("standard_cost").alias("catalog_standard_cost"),
                 F.count(F.lit(1)).alias("product_count")))


def line_measures_by_subcategory(mart: SalesMart) -> DataFrame:
    """Line-grain measures per product subcategory; profit is list value minus
    cost (the price actually paid plays no part)."""
    per_product = mart.sales_with_cost.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("unit_price").alias("unit_price_sum"),
        F.sum("list_price").alias("line_list_price"),
        F.sum("standard_cost").alias("line_standard_cost"),
        F.sum("list_amount").alias("list_amount"),
        F.sum("cost_amount").alias("cost_amount"),
        F.count(F.lit(1)).alias("line_count"))
    sub = mart.dim_product.select("product_id", "subcategory_id")
    agg = per_product.join(sub, "product_id", "left").groupBy("subcategory_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        *[money_sum(c).alias(c) for c in ("unit_price_sum", "line_list_price",
                                           "line_standard_cost", "list_amount",
                                           "cost_amount")],
        F.sum("line_count").cast("bigint").alias("line_count"))
    return agg.withColumn("product_profit", subtract_empty_as_zero("list_amount", "cost_amount"))


def line_revenue_by_subcategory_with_unknown(mart: SalesMart) -> DataFrame:
    """Line revenue per subcategory; lines whose product has no row in the
    product dimension fall under a visible 'Unknown' member, distinct from
    placeholder subcategory 0."""
    per_product = mart.fact_sales.groupBy("product_id").agg(
        F.sum(line_amount("quantity", "unit_price")).alias("line_revenue"),
        F.count(F.lit(1)).alias("line_count"))
    sub = mart.dim_product.select("product_id", "subcategory_id")
    names = mart.dim_subcategory.select("subcategory_id", "subcategory_name")
    agg = (per_product.join(sub, "product_id", "left")
           .groupBy("subcategory_id")
           .agg(money_sum("line_revenue").alias("line_revenue"),
                F.sum("line_count").cast("bigint").alias("line_count"))
           .join(names, "subcategory_id", "left"))
    label = F.when(F.col("subcategory_id").isNull(), F.lit("Unknown")).otherwise(
        F.col("subcategory_name"))
    return agg.select("subcategory_id", label.alias("subcategory_label"), "line_revenue",
                      "line_count")


def product_revenue(mart: SalesMart) -> DataFrame:
    """True revenue, units and lines per product, summed from the lines."""
    per = mart.fact_sales.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum(line_amount("quantity", "unit_price")).alias("revenue"))
    names = mart.dim_product.select("product_id", "product_name")
    return per.join(names, "product_id", "left").select(
        "product_id", "product_name", "quantity", "line_count", "revenue")


def distinct_orders_by_product(mart: SalesMart) -> DataFrame:
    """Exact distinct orders per product. Spark first de-duplicates
    (product, order) pairs on their combined hash, so the hot product is
    spread over many tasks before its final count."""
    per = mart.fact_sales.groupBy("product_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("distinct_orders"))
    names = mart.dim_product.select("product_id", "product_name")
    return per.join(names, "product_id", "left").select(
        "product_id", "product_name", "distinct_orders")


def distinct_customers_by_territory(mart: SalesMart) -> DataFrame:
    """Exact distinct buying customers per selling territory."""
    per = mart.fact_sales.groupBy("territory_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("distinct_customers"))
    names = mart.dim_territory.select("territory_id", "territory_name")
    return per.join(names, "territory_id", "left").select(
        "territory_id", "territory_name", "distinct_customers")


def customer_count_by_territory(mart: SalesMart) -> DataFrame:
    """Customers, buying or not, per territory of their own home location."""
    counts = _customer_territory(mart).groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("customer_count"))
    names = mart.dim_territory.select("territory_id", "territory_name")
    return counts.join(names, "territory_id", "left").select(
        "territory_id", "territory_name", "customer_count")


def fact_with_roles(mart: SalesMart) -> DataFrame:
    """Fact lines with the attributes of every directly related dimension.

    All joins are many-to-one left joins on unique keys, so no line is lost
    or repeated. Fixed-size lookups (calendar, territory, product) are
    broadcast by the planner. Customer, employee and location are found once
    per order, so lines are shuffled on the order id only, never on a key
    that many orders share.
    """
    cal = mart.dim_date.select(F.col("date").alias("order_date"),
                               F.col("year").alias("order_year"),
                               F.col("month").alias("order_month"))
    cust = mart.customer_members.select("customer_id",
                                        F.col("full_name").alias("customer_full_name"))
    emp = mart.employee_members.select("employee_id",
                                       F.col("full_name").alias("employee_full_name"))
    terr = mart.dim_territory.select("territory_id", "territory_name")
    loc = mart.dim_location.select("location_id", F.col("city").alias("ship_to_city"))
    prod = mart.dim_product.select("product_id", "product_name", "subcategory_id")
    orders = (mart.fact_sales.groupBy("order_id")
              .agg(*[F.max(key).alias(key) for key in ("employee_id", "customer_id", "location_id")])
              .join(broadcast_if_small(emp), "employee_id", "left")
              .join(cust, "customer_id", "left")
              .join(loc, "location_id", "left")
              .select("order_id", "employee_full_name", "customer_full_name", "ship_to_city"))
    out = (mart.fact_sales
           .join(cal, "order_date", "left")
           .join(terr, "territory_id", "left")
           .join(prod, "product_id", "left")
           .join(orders, "order_id", "left"))
    return out.select("line_id", "order_id", "customer_full_name", "employee_full_name",
                      "order_year", "order_month", "territory_name", "ship_to_city",
                      "product_name", "subcategory_id", "quantity", "unit_price")


def late_line_changes(headers: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Current lines changed more than ``days`` days after their order was
    placed, with how many distinct versions each line has.

    ``headers`` are the latest header per order; ``lines`` all raw line rows.
    Ranking and counting versions share one window, so the lines are
    shuffled once on the line id and once more on the order id.
    """
    w_order = Window.partitionBy("line_id").orderBy(F.col("modified_date").desc())
    w_line = Window.partitionBy("line_id")
    ranked = lines.select("line_id", "order_id", "modified_date").withColumns({
        "_rank": F.row_number().over(w_order),
        "_dense": F.dense_rank().over(w_order)}).withColumn(
        "versions", F.max("_dense").over(w_line))
    current = ranked.where(F.col("_rank") == 1).drop("_rank", "_dense")
    heads = headers.select("order_id", "order_date")
    late = current.join(heads, "order_id", "inner").where(
        F.col("modified_date") > F.col("order_date") + F.expr(f"INTERVAL {int(days)} DAYS"))
    days_late = F.floor(F.expr("timestampdiff(SECOND, order_date, modified_date)") / 86400)
    return late.select("line_id", "order_id", "order_date", "modified_date",
                       days_late.cast("int").alias("days_late"),
                       F.col("versions").cast("int"))
