"""Daily, monthly and regional rollups of fact rows.

Each is one group-by with partial (map-side) aggregation: a hot day, region
or category is combined inside every input task before the shuffle, so skew in
the keys does not concentrate rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import fail_if
from tillroll.schemas import AGG_DAILY_COLUMNS, TOTAL_DAILY_COLUMNS


def _measures():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.col("revenue").cast("decimal(12,2)")).cast("decimal(22,2)").alias("revenue"),
    ]


def agg_daily_sales(fact: DataFrame, fail_on_null_category: bool = True) -> DataFrame:
    """orders (lines, not distinct ids), units and revenue per date, region and
    category. A null category fails the job, since it cannot be a rollup key."""
    grouped = fact.groupBy("order_date", "region", "category").agg(*_measures())
    if fail_on_null_category:
        # As a filter the check stays in the plan when no one reads the category.
        grouped = grouped.where(fail_if(F.col("category").isNull(), "a fact row has a null category", F.lit(True)))
    return grouped.select(*AGG_DAILY_COLUMNS)


def total_daily_sales(fact: DataFrame) -> DataFrame:
    """orders, units and revenue per date and region of fact rows."""
    return fact.groupBy("order_date", "region").agg(*_measures()).select(*TOTAL_DAILY_COLUMNS)


def total_from_daily(agg_daily: DataFrame) -> DataFrame:
    """The total daily table derived from the daily aggregate: the measures
    are additive, so summing over categories equals grouping the fact rows."""
    return (
        agg_daily.groupBy("order_date", "region")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
        .select(*TOTAL_DAILY_COLUMNS)
    )


def agg_monthly_sales(fact: DataFrame) -> DataFrame:
    """orders, units and revenue per calendar month (its first day), region
    and category."""
    return (
        fact.withColumn("month", F.trunc(F.col("order_date"), "month"))
        .groupBy("month", "region", "category")
        .agg(*_measures())
        .select("month", "region", "category", "orders", "units", "revenue")
    )
