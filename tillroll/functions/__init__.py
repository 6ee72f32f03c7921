"""Column expressions shared by the operators: text cleanup, number and date
parsing, money arithmetic and seeded draws. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from tillroll.functions.text import (
    file_day,
    is_missing,
    midnight_utc,
    missing_to_null,
    parse_number,
    parse_order_date,
    parse_iso_day,
)
from tillroll.functions.money import format_money, net_revenue, fail_if, checked_cast

__all__ = [
    "file_day", "is_missing", "midnight_utc", "missing_to_null", "parse_number", "parse_order_date",
    "parse_iso_day", "format_money", "net_revenue", "fail_if", "checked_cast",
]
