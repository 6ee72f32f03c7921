"""Data-quality gates and constraint checks.

Parquet tables have no NOT NULL or PRIMARY KEY enforcement, so the warehouse's
constraints are checked on the batch and its rollups before any write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rollups import agg_daily_sales, total_from_daily


class ConstraintViolation(ValueError):
    """A load batch or rollup breaks a warehouse constraint."""


class NoRowsLoaded(ValueError):
    """A run loaded zero rows for a day."""


def _key_checks(rollup: DataFrame, key: list[str], prefix: str) -> DataFrame:
    """Null-key rows and repeated key values of a rollup, as two check rows."""
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    nulls = rollup.agg(F.count_if(any_null).alias("violations")).select(
        F.lit(f"{prefix}_key_not_null").alias("check_name"), "violations"
    )
    repeated = (
        rollup.groupBy(*key).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(f"{prefix}_key_unique").alias("check_name"), "violations")
    )
    return nulls.unionByName(repeated)


def constraint_checks(batch: DataFrame, agg_daily: DataFrame | None = None, total_daily: DataFrame | None = None) -> DataFrame:
    """One row per constraint with its number of violations: a null fact
    date, null or repeated daily-aggregate keys, null or repeated total-daily
    keys. By default the rollups are built from the batch with their usual
    rules but without failing, so that violations are counted rather than
    raised; they all derive from one aggregation of the batch."""
    if agg_daily is None:
        agg_daily = agg_daily_sales(batch, fail_on_null_category=False)
    if total_daily is None:
        total_daily = total_from_daily(agg_daily)
    fact_dates = batch.agg(F.count_if(F.col("order_date").isNull()).alias("violations")).select(
        F.lit("fact_date_not_null").alias("check_name"), "violations"
    )
    return (
        fact_dates.unionByName(_key_checks(agg_daily, ["order_date", "region", "category"], "agg"))
        .unionByName(_key_checks(total_daily, ["order_date", "region"], "total"))
        .select("check_name", F.col("violations").cast("long"))
    )


def enforce_constraints(checks: DataFrame) -> None:
    """Raise when any constraint check found violations."""
    bad = [(r["check_name"], r["violations"]) for r in checks.where(F.col("violations") > 0).collect()]
    if bad:
        raise ConstraintViolation("constraint violations: " + ", ".join(f"{n}={v}" for n, v in bad))


def check_rows_loaded(rows_loaded: int, ds: str) -> None:
    """The run gate: a day that loaded zero rows fails, after its load."""
    if rows_loaded == 0:
        raise NoRowsLoaded(f"day {ds} has no rows after its load")


def day_calendar(spark, start: str, end: str) -> DataFrame:
    """Every calendar day from start to end inclusive as order_date; a reversed
    range gives no rows. Built by the executors from a number range, so a
    long range is never listed on the driver."""
    start_d = F.lit(start).cast("date")
    n = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days
    return spark.range(max(n + 1, 0)).select(F.date_add(start_d, F.col("id").cast("int")).alias("order_date"))


def rows_loaded_per_day(spark, clean_dates: DataFrame, start: str, end: str) -> DataFrame:
    """Rows per calendar day of a range, 0 where none, flagged as failed.

    clean_dates holds one order_date per loaded line. Counting is a partially
    aggregated group-by; the calendar side is one row per day."""
    counts = (
        clean_dates.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    )
    return (
        day_calendar(spark, start, end)
        .join(counts, "order_date", "left")
        .select(
            "order_date",
            F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        )
        .withColumn("failed", F.col("rows_loaded") == F.lit(0))
    )


def fact_rollup_consistency(fact: DataFrame, agg_daily: DataFrame, total_daily: DataFrame) -> DataFrame:
    """Per date in any of the three tables: lines, units and revenue of the
    fact table and of both rollups, and whether all three agree."""
    money = "decimal(22,2)"
    f = fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("quantity").cast("long")).alias("fact_units"),
        F.sum("revenue").cast(money).alias("fact_revenue"),
    )
    a = agg_daily.groupBy("order_date").agg(
        F.sum("orders").alias("agg_orders"), F.sum("units").alias("agg_units"), F.sum("revenue").cast(money).alias("agg_revenue")
    )
    t = total_daily.groupBy("order_date").agg(
        F.sum("orders").alias("total_orders"), F.sum("units").alias("total_units"), F.sum("revenue").cast(money).alias("total_revenue")
    )
    joined = f.join(a, "order_date", "full_outer").join(t, "order_date", "full_outer")
    zero_l = F.lit(0).cast("long")
    zero_m = F.lit(0).cast(money)
    out = joined.select(
        "order_date",
        F.coalesce("fact_rows", zero_l).alias("fact_rows"),
        F.coalesce("fact_units", zero_l).alias("fact_units"),
        F.coalesce("fact_revenue", zero_m).alias("fact_revenue"),
        F.coalesce("agg_orders", zero_l).alias("agg_orders"),
        F.coalesce("agg_units", zero_l).alias("agg_units"),
        F.coalesce("agg_revenue", zero_m).alias("agg_revenue"),
        F.coalesce("total_orders", zero_l).alias("total_orders"),
        F.coalesce("total_units", zero_l).alias("total_units"),
        F.coalesce("total_revenue", zero_m).alias("total_revenue"),
    )
    return out.withColumn(
        "consistent",
        (F.col("fact_rows") == F.col("agg_orders")) & (F.col("agg_orders") == F.col("total_orders"))
        & (F.col("fact_units") == F.col("agg_units")) & (F.col("agg_units") == F.col("total_units"))
        & (F.col("fact_revenue") == F.col("agg_revenue")) & (F.col("agg_revenue") == F.col("total_revenue")),
    )
