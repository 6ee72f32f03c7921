"""Money arithmetic and strict casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x price x (1 - discount) in doubles, in that order, then
    rounded to cents with halves to even (scale by 100, rint, divide)."""
    gross = quantity * unit_price * (F.lit(1.0) - discount)
    return F.rint(gross * F.lit(100.0)) / F.lit(100.0)


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """value, but fail the running job on any row where condition holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def checked_cast(c: Column, data_type: str, name: str) -> Column:
    """Cast that fails the job when a non-null value does not fit the type,
    whatever the session's ANSI setting."""
    cast = c.try_cast(data_type)
    return fail_if(c.isNotNull() & cast.isNull(), f"{name} does not fit {data_type}", cast)


def format_money(c: Column) -> Column:
    """Comma thousands separators and exactly two decimals: 1,234,567.89."""
    return F.format_number(c, 2)
