"""Analysis dimensions: each mart dimension flattened with its parents and
given display labels, one row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import member_label


def product_members(product: DataFrame) -> DataFrame:
    return product.select("product_id", "product_name", "subcategory_id")


def subcategory_members(subcategory: DataFrame, category: DataFrame) -> DataFrame:
    return subcategory.join(category, "category_id", "left").select(
        "subcategory_id", "subcategory_name", "category_id", "category_name")


def customer_members(customer: DataFrame) -> DataFrame:
    return customer.select(
        "customer_id",
        member_label("first_name", "last_name", "customer_id").alias("full_name"),
        "first_name", "last_name", "location_id")


def employee_members(employee: DataFrame) -> DataFrame:
    return employee.select(
        "employee_id", "gender", "hire_date",
        member_label("first_name", "last_name", "employee_id").alias("full_name"),
        "national_id", "first_name", "last_name")


def date_members(calendar: DataFrame) -> DataFrame:
    """Date attributes; quarter and month are keyed together with the year."""
    return calendar.select("date", "year", "quarter", "month", "day", "month_name")


def territory_members(territory: DataFrame, country: DataFrame) -> DataFrame:
    return territory.join(country, "country_code", "left").select(
        "territory_id", "territory_name", "territory_group", "country_code", "country_name")


def location_members(locations_with_store: DataFrame, state: DataFrame,
                     country: DataFrame) -> DataFrame:
    """Locations with store name, state, the state's country and territory.
    One row per location and store, so a shared address appears twice."""
    states = state.select("state_id", "state_name", "country_code", "territory_id")
    countries = country.select("country_code", "country_name")
    return (locations_with_store.join(states, "state_id", "left")
            .join(countries, "country_code", "left")
            .select("location_id", "address", "city", "postal_code", "store_name",
                    "state_id", "state_name", "country_code", "country_name",
                    "territory_id"))


def order_members(order_totals: DataFrame) -> DataFrame:
    return order_totals.select("order_id", "customer_id", "employee_id", "order_date",
                               "territory_id", "location_id")


def real_employees(employee_members_df: DataFrame) -> DataFrame:
    """Every employee except placeholder 0, whether or not they sold."""
    return employee_members_df.where(~F.col("employee_id").eqNullSafe(0)).select(
        "employee_id", "full_name")
