"""Report datasets over the warehouse: the revenue trend, revenue by region
and by category, top products, headline totals and the combined report and
ad hoc summaries.

The inputs are already aggregated (one row per day, region, category or
product), so the global sorts and the row numbering of the combined reports
run on small data. Top-k uses sort plus limit, which Spark plans as
TakeOrderedAndProject: each task keeps its own k best rows and only those
reach the final merge, with no global sort of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import format_money
from tillroll.schemas import MONEY


class EmptyAggregateError(ValueError):
    """The daily aggregate holds no rows, so there is nothing to report."""


def revenue_trend(agg_daily: DataFrame) -> DataFrame:
    """Revenue per date, oldest first; dates without rows are absent."""
    return (
        agg_daily.groupBy("order_date")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        .orderBy("order_date")
    )


def revenue_by_region(agg_daily: DataFrame) -> DataFrame:
    """All-time revenue per region, smallest first, ties by region."""
    return (
        agg_daily.groupBy("region")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        .orderBy("revenue", "region")
    )


def revenue_by_category(agg_daily: DataFrame) -> DataFrame:
    """All-time revenue per category, smallest first, ties by category."""
    return (
        agg_daily.groupBy("category")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        .orderBy("revenue", "category")
    )


def headline_totals(agg_daily: DataFrame) -> DataFrame:
    """Grand total revenue, the exact number of distinct dates loaded and the
    total as text with thousands separators and two decimals."""
    return (
        agg_daily.agg(
            F.sum("revenue").cast(MONEY).alias("total_revenue"),
            F.count_distinct("order_date").alias("days_loaded"),
        )
        .withColumn("total_text", format_money(F.col("total_revenue")))
    )


def top_products_by_quantity(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units; a null product is left out. Ties
    are broken by product name so the result is repeatable."""
    return (
        fact.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
        .orderBy(F.desc("quantity"), F.asc("product"))
        .limit(k)
    )


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue, with their units; a null product
    forms one group and sorts last among ties."""
    return (
        fact.groupBy("product")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("product"))
        .limit(k)
    )


def aggregate_rows(agg_daily: DataFrame) -> DataFrame:
    """The report-input guard's view: the aggregate's row count and whether
    it is empty."""
    return agg_daily.agg(F.count(F.lit(1)).alias("aggregate_rows")).withColumn(
        "empty", F.col("aggregate_rows") == F.lit(0)
    )


def require_rows(agg_daily: DataFrame) -> None:
    """Fail when the daily aggregate is empty (the report guard)."""
    if agg_daily.isEmpty():
        raise EmptyAggregateError("agg_daily_sales is empty; load at least one day first")


def _numbered(df: DataFrame, order, report_col: str, report: str) -> DataFrame:
    # The window has no partition: it runs on an already aggregated report of
    # at most one row per date, region, category or the k top products.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order))).withColumn(
        report_col, F.lit(report)
    )


def build_report(agg_daily: DataFrame, fact: DataFrame, k: int = 10, check_empty: bool = True) -> DataFrame:
    """The four datasets behind the report charts, stacked: 'trend',
    'region', 'category' and 'top_products', each numbered from 1.

    Fails when the daily aggregate is empty."""
    if check_empty:
        require_rows(agg_daily)
    money = F.lit(None).cast(MONEY)
    units = F.lit(None).cast("long")
    trend = _numbered(
        agg_daily.groupBy("order_date").agg(F.sum("revenue").cast(MONEY).alias("revenue")),
        [F.asc("order_date")], "report", "trend",
    ).select("report", "position", F.date_format("order_date", "yyyy-MM-dd").alias("label"), "revenue", units.alias("units"))
    region = _numbered(
        agg_daily.groupBy("region").agg(F.sum("revenue").cast(MONEY).alias("revenue")),
        [F.asc("revenue"), F.asc("region")], "report", "region",
    ).select("report", "position", F.col("region").alias("label"), "revenue", units.alias("units"))
    category = _numbered(
        agg_daily.groupBy("category").agg(F.sum("revenue").cast(MONEY).alias("revenue")),
        [F.asc("revenue"), F.asc("category")], "report", "category",
    ).select("report", "position", F.col("category").alias("label"), "revenue", units.alias("units"))
    top = _numbered(
        top_products_by_quantity(fact, k), [F.desc("quantity"), F.asc("product")], "report", "top_products",
    ).select("report", "position", F.col("product").alias("label"), money.alias("revenue"), F.col("quantity").alias("units"))
    return trend.unionByName(region).unionByName(category).unionByName(top)


def adhoc_analysis(agg_daily: DataFrame, fact: DataFrame, k: int = 10, notice=print) -> DataFrame:
    """Ad hoc warehouse summary: 'top' products by revenue, the headline
    'total' and the daily 'trend'. On an empty aggregate it gives a notice
    and returns no rows instead of failing."""
    schema = "kind string, position int, label string, revenue decimal(22,2), units bigint, days bigint, text string"
    if agg_daily.isEmpty():
        notice("The warehouse is empty: load at least one day first.")
        return agg_daily.sparkSession.createDataFrame([], schema)
    none_long = F.lit(None).cast("long")
    none_text = F.lit(None).cast("string")
    top = _numbered(
        top_products_by_revenue(fact, k), [F.desc("revenue"), F.asc_nulls_last("product")], "kind", "top",
    ).select("kind", "position", F.col("product").alias("label"), "revenue", "units", none_long.alias("days"), none_text.alias("text"))
    total = headline_totals(agg_daily).select(
        F.lit("total").alias("kind"),
        F.lit(1).alias("position"),
        none_text.alias("label"),
        F.col("total_revenue").alias("revenue"),
        none_long.alias("units"),
        F.col("days_loaded").alias("days"),
        F.col("total_text").alias("text"),
    )
    trend = _numbered(
        agg_daily.groupBy("order_date").agg(F.sum("revenue").cast(MONEY).alias("revenue")),
        [F.asc("order_date")], "kind", "trend",
    ).select("kind", "position", F.date_format("order_date", "yyyy-MM-dd").alias("label"), "revenue", none_long.alias("units"), none_long.alias("days"), none_text.alias("text"))
    return top.unionByName(total).unionByName(trend).select(
        "kind", F.col("position").cast("int"), "label", "revenue", "units", "days", "text"
    )


def flag_high_value_lines(fact: DataFrame, threshold: str = "1000.00") -> DataFrame:
    """Every fact row plus is_high_value = revenue strictly above the threshold."""
    return fact.withColumn("is_high_value", F.col("revenue") > F.lit(threshold).cast("decimal(12,2)"))


def revenue_drop_gate(agg_daily: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Per date: its revenue, the previous calendar day's revenue (null when
    that day has no rows) and whether revenue fell below ratio x previous.

    The previous day is found with an equi-join on date - 1 rather than a
    window, so no single task has to hold the whole date series."""
    daily = agg_daily.groupBy("order_date").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    previous = daily.select(
        F.date_add("order_date", 1).alias("order_date"), F.col("revenue").alias("previous_revenue")
    )
    return (
        daily.join(previous, "order_date", "left")
        .withColumn(
            "dropped",
            F.col("previous_revenue").isNotNull()
            & (F.col("revenue") < F.col("previous_revenue") * F.lit(ratio).cast("decimal(3,2)")),
        )
        .select("order_date", "revenue", "previous_revenue", "dropped")
    )


def fail_dropped_day(gate: DataFrame, ds: str) -> None:
    """Fail the gate of day ds when its revenue dropped."""
    hit = gate.where((F.col("order_date") == F.lit(ds).cast("date")) & F.col("dropped")).limit(1).count()
    if hit:
        raise ValueError(f"revenue on {ds} dropped by more than half against the previous day")


def customer_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month:
    cohort_month, month, months_since, customers, revenue and retention (their share of
    the cohort). Rows without a customer_id are left out.

    Fact rows are summed per customer and month first, so a customer with a large share
    of all rows is one row a month from then on."""
    monthly = (
        fact.where("customer_id IS NOT NULL").groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (
        monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    )
    # In its first month, a cohort is complete.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers", "revenue", (F.col("customers") / size).alias("retention"),
    )
