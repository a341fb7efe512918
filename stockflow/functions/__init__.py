"""Column expressions shared by the reports: revenue, stock flags, calendar
periods, text labels and the typing of raw CSV text. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from stockflow.functions.core import (
    is_low,
    is_out,
    revenue,
    revenue_total,
    stock_status,
)
from stockflow.functions.labels import compact_label, grouped_integer, money_label, signed_percent_label
from stockflow.functions.periods import (
    GRAINS,
    long_date_label,
    month_label,
    month_name_label,
    period_start,
    week_ending,
    week_label,
    year_label,
)
from stockflow.functions.parsing import parse_date_text, parse_decimal_text, parse_integer_text, null_if_missing

__all__ = [
    "GRAINS",
    "compact_label",
    "grouped_integer",
    "is_low",
    "is_out",
    "long_date_label",
    "money_label",
    "month_label",
    "month_name_label",
    "null_if_missing",
    "parse_date_text",
    "parse_decimal_text",
    "parse_integer_text",
    "period_start",
    "revenue",
    "revenue_total",
    "signed_percent_label",
    "stock_status",
    "week_ending",
    "week_label",
    "year_label",
]
