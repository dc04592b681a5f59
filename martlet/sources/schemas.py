"""Declared schemas of the order-entry source tables and of the sales mart.

Source tables are read with these schemas instead of inferring them, and
every mart table is conformed to its declared column order and types before
it is written, so a change in an upstream extract fails loudly instead of
silently changing the mart.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
# Type of summed money columns in reports: wide enough for any realistic total.
MONEY_SUM = T.DecimalType(38, 4)

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "country_region": _schema(("country_code", STR), ("name", STR), ("modified_date", TS)),
    "sales_territory": _schema(
        ("territory_id", LONG), ("name", STR), ("country_code", STR),
        ("territory_group", STR), ("modified_date", TS),
    ),
    "state_province": _schema(
        ("state_id", LONG), ("state_code", STR), ("country_code", STR),
        ("territory_id", LONG), ("name", STR), ("modified_date", TS),
    ),
    "product_subcategory": _schema(
        ("subcategory_id", LONG), ("category_id", LONG), ("category_name", STR),
        ("name", STR), ("modified_date", TS),
    ),
    "product": _schema(
        ("product_id", LONG), ("product_number", STR), ("name", STR), ("color", STR),
        ("list_price", MONEY), ("standard_cost", MONEY), ("subcategory_id", LONG),
        ("sell_start_date", TS), ("sell_end_date", TS), ("modified_date", TS),
    ),
    "person": _schema(
        ("entity_id", LONG), ("person_type", STR), ("title", STR), ("first_name", STR),
        ("middle_name", STR), ("last_name", STR), ("email_promotion", INT),
        ("national_id", STR), ("gender", STR), ("hire_date", DATE), ("modified_date", TS),
    ),
    "address": _schema(
        ("address_id", LONG), ("line1", STR), ("line2", STR), ("city", STR),
        ("state_id", LONG), ("postal_code", STR), ("modified_date", TS),
    ),
    "entity_address": _schema(
        ("entity_id", LONG), ("address_id", LONG), ("address_type", STR), ("modified_date", TS),
    ),
    "store": _schema(
        ("entity_id", LONG), ("name", STR), ("sales_person_id", LONG), ("modified_date", TS),
    ),
    "sales_customer": _schema(
        ("customer_id", LONG), ("person_id", LONG), ("store_id", LONG),
        ("territory_id", LONG), ("account_number", STR), ("modified_date", TS),
    ),
    "order_header": _schema(
        ("order_id", LONG), ("revision_number", INT), ("order_date", TS), ("due_date", TS),
        ("ship_date", TS), ("status", INT), ("online_order_flag", BOOL),
        ("purchase_order_number", STR), ("account_number", STR), ("customer_id", LONG),
        ("sales_person_id", LONG), ("territory_id", LONG), ("bill_to_address_id", LONG),
        ("ship_to_address_id", LONG), ("ship_method_id", INT), ("tax_amount", MONEY),
        ("freight", MONEY), ("comment", STR), ("modified_date", TS),
    ),
    "order_detail": _schema(
        ("line_id", LONG), ("order_id", LONG), ("carrier_tracking_number", STR),
        ("order_qty", INT), ("product_id", LONG), ("special_offer_id", INT),
        ("unit_price", MONEY), ("unit_price_discount", MONEY), ("modified_date", TS),
    ),
}

# Lookup tables keep a fixed size however much order data there is, so they
# may be broadcast; every other source table grows with the number of orders.
LOOKUP_TABLES = frozenset(
    {"country_region", "sales_territory", "state_province", "product_subcategory", "product"}
)

MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_country": _schema(("country_code", STR), ("country_name", STR)),
    "dim_territory": _schema(
        ("territory_id", LONG), ("territory_name", STR), ("territory_group", STR),
        ("country_code", STR),
    ),
    "dim_state": _schema(
        ("state_id", LONG), ("state_name", STR), ("country_code", STR), ("territory_id", LONG),
    ),
    "dim_location": _schema(
        ("location_id", LONG), ("address", STR), ("city", STR), ("postal_code", STR),
        ("state_id", LONG),
    ),
    "dim_customer": _schema(
        ("customer_id", LONG), ("first_name", STR), ("last_name", STR), ("location_id", LONG),
    ),
    "dim_employee": _schema(
        ("employee_id", LONG), ("national_id", STR), ("first_name", STR), ("last_name", STR),
        ("gender", STR), ("hire_date", DATE),
    ),
    "dim_store": _schema(
        ("store_id", LONG), ("store_name", STR), ("location_id", LONG), ("employee_id", LONG),
    ),
    "dim_category": _schema(("category_id", LONG), ("category_name", STR)),
    "dim_subcategory": _schema(
        ("subcategory_id", LONG), ("subcategory_name", STR), ("category_id", LONG),
    ),
    "dim_product": _schema(
        ("product_id", LONG), ("product_name", STR), ("list_price", MONEY),
        ("standard_cost", MONEY), ("subcategory_id", LONG),
    ),
    "dim_date": _schema(
        ("date", DATE), ("day", INT), ("day_suffix", STR), ("day_name", STR),
        ("day_of_week", INT), ("week", INT), ("iso_week", INT), ("month_name", STR),
        ("month", INT), ("quarter", INT), ("quarter_start", DATE), ("quarter_end", DATE),
        ("year", INT), ("date_text", STR),
    ),
    "dim_order_charges": _schema(("order_id", LONG), ("tax_amount", MONEY), ("freight", MONEY)),
    "fact_sales": _schema(
        ("line_id", LONG), ("order_id", LONG), ("customer_id", LONG), ("employee_id", LONG),
        ("order_date", DATE), ("territory_id", LONG), ("location_id", LONG),
        ("product_id", LONG), ("quantity", INT), ("unit_price", MONEY),
    ),
}

# Load order: parents before children, the fact last.
MART_TABLES = (
    "dim_country", "dim_territory", "dim_state", "dim_location", "dim_customer",
    "dim_employee", "dim_store", "dim_category", "dim_subcategory", "dim_product",
    "dim_date", "dim_order_charges", "fact_sales",
)

# Key of each mart table (always its first column).
MART_KEYS = {name: schema.fields[0].name for name, schema in MART_SCHEMAS.items()}

# Placeholder ("default") members that stand for "none" in a foreign key.
# Columns that are not listed are null.
DEFAULT_MEMBERS: dict[str, dict[str, object]] = {
    "dim_category": {"category_id": 0},
    "dim_subcategory": {"subcategory_id": 0, "category_id": 0},
    "dim_country": {"country_code": "NAN"},
    "dim_territory": {"territory_id": 0, "country_code": "NAN"},
    "dim_state": {"state_id": 0, "country_code": "NAN", "territory_id": 0},
    "dim_location": {"location_id": 0, "state_id": 0},
    "dim_employee": {"employee_id": 0},
    "dim_store": {"store_id": 0, "location_id": 0, "employee_id": 0},
}

# Declared text widths of the mart, in characters: (table, column) -> width.
TEXT_WIDTHS: dict[tuple[str, str], int] = {
    ("dim_country", "country_code"): 3,
    ("dim_country", "country_name"): 50,
    ("dim_territory", "territory_name"): 50,
    ("dim_territory", "territory_group"): 50,
    ("dim_territory", "country_code"): 3,
    ("dim_state", "state_name"): 50,
    ("dim_state", "country_code"): 3,
    ("dim_location", "address"): 60,
    ("dim_location", "city"): 30,
    ("dim_location", "postal_code"): 15,
    ("dim_customer", "first_name"): 50,
    ("dim_customer", "last_name"): 50,
    ("dim_employee", "national_id"): 15,
    ("dim_employee", "first_name"): 50,
    ("dim_employee", "last_name"): 50,
    ("dim_employee", "gender"): 1,
    ("dim_store", "store_name"): 50,
    ("dim_category", "category_name"): 50,
    ("dim_subcategory", "subcategory_name"): 50,
    ("dim_product", "product_name"): 50,
    ("dim_date", "day_suffix"): 2,
    ("dim_date", "day_name"): 30,
    ("dim_date", "month_name"): 30,
    ("dim_date", "date_text"): 10,
}

# Columns that must never be null, besides every key.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_territory": ("country_code",),
    "dim_state": ("country_code", "territory_id"),
    "dim_location": ("state_id",),
    "dim_store": ("location_id", "employee_id"),
    "dim_subcategory": ("category_id",),
    "dim_product": ("product_name", "list_price", "standard_cost"),
    "dim_date": tuple(f.name for f in MART_SCHEMAS["dim_date"].fields),
    "fact_sales": tuple(f.name for f in MART_SCHEMAS["fact_sales"].fields),
}

# Foreign keys of the mart: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_territory", "country_code", "dim_country", "country_code"),
    ("dim_state", "country_code", "dim_country", "country_code"),
    ("dim_state", "territory_id", "dim_territory", "territory_id"),
    ("dim_location", "state_id", "dim_state", "state_id"),
    ("dim_customer", "location_id", "dim_location", "location_id"),
    ("dim_store", "location_id", "dim_location", "location_id"),
    ("dim_store", "employee_id", "dim_employee", "employee_id"),
    ("dim_subcategory", "category_id", "dim_category", "category_id"),
    ("dim_product", "subcategory_id", "dim_subcategory", "subcategory_id"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "employee_id", "dim_employee", "employee_id"),
    ("fact_sales", "order_date", "dim_date", "date"),
    ("fact_sales", "territory_id", "dim_territory", "territory_id"),
    ("fact_sales", "location_id", "dim_location", "location_id"),
    ("fact_sales", "order_id", "dim_order_charges", "order_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("order_totals", "customer_id", "dim_customer", "customer_id"),
    ("order_totals", "employee_id", "dim_employee", "employee_id"),
    ("order_totals", "order_date", "dim_date", "date"),
    ("order_totals", "territory_id", "dim_territory", "territory_id"),
    ("order_totals", "location_id", "dim_location", "location_id"),
)

# The calendar covers these whole years.
CALENDAR_START = "2005-01-01"
CALENDAR_YEARS = 20
CALENDAR_END = "2024-12-31"
