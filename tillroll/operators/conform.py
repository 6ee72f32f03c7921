"""Conforming clean lines to the warehouse's fact types."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import checked_cast, fail_if
from tillroll.schemas import FACT_COLUMNS


def load_time(at: _dt.datetime | None = None) -> Column:
    """One load timestamp for every row of a run, fixed on the driver so that
    re-evaluating a plan cannot give a run two different times."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def fact_numbers() -> dict[str, tuple[Column, str]]:
    """The fact table's number columns, each as rounded from a clean line, and its
    type: quantity, unit_price and discount half away from zero; revenue, already in
    cents, as it is."""
    return {
        "quantity": (F.round(F.col("quantity"), 0), "int"),
        "unit_price": (F.round(F.col("unit_price"), 2), "decimal(10,2)"),
        "discount": (F.round(F.col("discount"), 2), "decimal(4,2)"),
        "revenue": (F.col("revenue"), "decimal(12,2)"),
    }


def conform_fact(clean: DataFrame, loaded_at: Column | None = None, fail_on_null_date: bool = True) -> DataFrame:
    """Cast clean lines to the fact types and stamp the load time.

    Numbers are rounded as `fact_numbers` says; revenue is not recomputed. A value
    that does not fit its type fails the job, as does a null order_date.
    """
    order_date = F.col("order_date")
    if fail_on_null_date:
        order_date = fail_if(order_date.isNull(), "a fact row has a null order_date", order_date)
    stamp = loaded_at if loaded_at is not None else load_time()
    return clean.select(
        F.col("order_id"),
        order_date.alias("order_date"),
        F.col("customer_id"),
        F.col("customer_name"),
        F.col("region"),
        F.col("category"),
        F.col("product"),
        *[checked_cast(value, kind, name).alias(name) for name, (value, kind) in fact_numbers().items()],
        stamp.alias("loaded_at"),
    ).select(*FACT_COLUMNS)
