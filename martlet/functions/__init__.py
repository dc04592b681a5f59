"""Column functions: calendar parts, exact money measures and display text."""

from martlet.functions.dates import (
    day_name,
    day_of_week,
    day_suffix,
    iso_date_text,
    iso_week,
    month_index,
    month_name,
    month_start,
    plain_week,
    year_end,
)
from martlet.functions.money import (
    add_empty_as_zero,
    line_amount,
    money_sum,
    order_measure_aggs,
    reaggregate_order_measures,
    subtract_empty_as_zero,
    total_sales,
)
from martlet.functions.text import amount_text, currency_text, join_address_lines, member_label

__all__ = [
    "add_empty_as_zero", "amount_text", "currency_text", "day_name", "day_of_week",
    "day_suffix", "iso_date_text", "iso_week", "join_address_lines", "line_amount",
    "member_label", "money_sum", "month_index", "month_name", "month_start",
    "order_measure_aggs", "plain_week", "reaggregate_order_measures",
    "subtract_empty_as_zero", "total_sales", "year_end",
]
