"""Loading days into the warehouse.

A load writes the conformed lines of its days once, checks what it wrote, adds both
rollups of it, and only then publishes all three at once. Until then nothing in the
warehouse has changed, so a rejected or stopped load leaves every day as it was.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import clean_sales, latest_deliveries
from tillroll.operators.conform import conform_fact, load_time
from tillroll.operators.quality import ConstraintViolation, day_calendar
from tillroll.operators.rollups import agg_daily_sales, total_daily_sales, total_from_daily
from tillroll.sources.landing import Landing
from tillroll.sources.warehouse import PARTITION, TABLES, Warehouse


@dataclass(frozen=True)
class Days:
    """A set of calendar days: an inclusive range, or a table with column order_date."""

    start: str | None = None
    end: str | None = None
    listed: DataFrame | None = None

    @staticmethod
    def range(start: str, end: str) -> Days:
        return Days(start=start, end=end)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per day: order_date."""
        return day_calendar(spark, self.start, self.end) if self.listed is None else self.listed.select(PARTITION).distinct()

    def of(self, rows: DataFrame, column: str = PARTITION) -> DataFrame:
        """The rows whose date in column is one of the days."""
        if self.listed is None:
            return rows.where(F.col(column).between(F.lit(self.start).cast("date"), F.lit(self.end).cast("date")))
        days = self.listed.select(F.col(PARTITION).alias("_day")).distinct()
        return rows.join(days, F.col(column) == F.col("_day"), "left_semi")


@dataclass(frozen=True)
class Load:
    """A load that has written its rows. per_day holds order_date, rows_loaded and
    null_categories of each day that has rows."""

    load_id: str
    rows: DataFrame
    per_day: DataFrame

    def row_count(self) -> int:
        return self.per_day.agg(F.sum("rows_loaded")).first()[0] or 0


def current_lines(landed: DataFrame | Landing, days: Days) -> DataFrame:
    """The current deliveries' lines that can hold sales of the given days. A landing
    table reads those days' lines only, a plain table of landed lines all of them."""
    if isinstance(landed, Landing):
        landed.check_dates()
        return landed.current_lines(days)
    return latest_deliveries(landed)


def conformed_batch(lines: DataFrame, days: Days, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Conformed clean lines of the given days from current landed lines."""
    return conform_fact(days.of(clean_sales(lines)), load_time(loaded_at))


def write_batch(wh: Warehouse, batch: DataFrame, days: Days) -> Load:
    """Write a conformed batch as a new load of the fact table and count its rows.
    A row dated outside the days raises ConstraintViolation."""
    load_id = wh.new_load()
    rows = wh.write(load_id, "fact_sales", batch)
    per_day = rows.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(F.col("category").isNull()).alias("null_categories"))
    # Read again by each later step, so it is kept: one row for each day.
    path = f"{wh.root}/_runs/rows_per_day-{load_id}"
    per_day.write.parquet(path)
    per_day = wh.spark.read.schema(per_day.schema).parquet(path)
    outside = per_day.join(days.table(wh.spark), PARTITION, "left_anti").first()
    if outside:
        raise ConstraintViolation(f"batch rejected before loading: {outside.rows_loaded} rows of {outside.order_date}, which isn't loaded")
    return Load(load_id, rows, per_day)


def load_days(
    wh: Warehouse,
    lines: DataFrame,
    days: Days,
    loaded_at: _dt.datetime | None = None,
    tables: Sequence[str] = tuple(TABLES),
    run: str | None = None,
    skip_failing_days: bool = False,
) -> Load:
    """Replace the given days in the fact table and both rollups (or in tables alone)
    with the conformed clean lines of those days from current landed lines.

    Days without clean lines are cleared, other days of every table stay unchanged.
    A null category can't go into the rollups: it raises ConstraintViolation before
    anything changes or, with skip_failing_days, leaves its day as it was."""
    wh.create_schema()
    load = write_batch(wh, conformed_batch(lines, days, loaded_at), days)
    rows, published = load.rows, days.table(wh.spark)
    if set(tables) != {"fact_sales"}:
        failing = load.per_day.where("null_categories > 0")
        if skip_failing_days:
            published = published.join(failing, PARTITION, "left_anti")
            rows = rows.join(failing, PARTITION, "left_anti")
        elif first := failing.first():
            raise ConstraintViolation(f"batch rejected before loading: null category on {first.null_categories} rows of {first.order_date}")
        # Days with a null category are gone by now. The rollup's own check could still
        # meet their rows, as the optimizer may run it first.
        daily = wh.write(load.load_id, "agg_daily_sales", agg_daily_sales(rows, fail_on_null_category=False))
        if "total_daily_sales" in tables:
            wh.write(load.load_id, "total_daily_sales", total_from_daily(daily))
    wh.publish(load.load_id, tables, published, run)
    return load


def refresh_rollups(wh: Warehouse, days: Days, tables: Sequence[str] = ("agg_daily_sales", "total_daily_sales")) -> None:
    """Recompute the rollups (tables) of the given days from the fact table; a day
    without fact rows leaves them. A null category fails the job before they change."""
    rollups = {"agg_daily_sales": agg_daily_sales, "total_daily_sales": total_daily_sales}
    load_id, fact = wh.new_load(), days.of(wh.fact())
    for table in tables:
        wh.write(load_id, table, rollups[table](fact))
    wh.publish(load_id, tables, days.table(wh.spark))
