"""The daily run, range backfills, rollup rebuilds and scheduler requests."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quality import NoRowsLoaded, check_rows_loaded, rows_loaded_per_day
from tillroll.operators.reports import build_report, fail_dropped_day, revenue_drop_gate
from tillroll.operators.requests import expand_run_requests
from tillroll.operators.rollups import agg_daily_sales, total_from_daily
from tillroll.plans.loading import Days, current_lines, load_days
from tillroll.sources.landing import Landing
from tillroll.sources.warehouse import Warehouse


def refresh_reports(wh: Warehouse) -> str:
    """Rewrite the four report datasets from the whole warehouse; returns
    their folder."""
    out = f"{wh.root}/_reports/report"
    build_report(wh.agg_daily(), wh.fact()).write.mode("overwrite").parquet(out)
    return out


def run_day(
    wh: Warehouse,
    landed: DataFrame | Landing,
    ds: str,
    loaded_at: _dt.datetime | None = None,
    reports: bool = True,
    drop_gate: bool = False,
) -> DataFrame:
    """Take day ds from landed lines into the fact table and both rollups.

    Creates the tables if absent, writes and validates the day's conformed
    clean lines (late lines from later files included), replaces ds in the
    fact table and in both rollups, then gates on rows loaded: a day with no
    clean lines is cleared in all three tables and the run fails afterwards.
    With drop_gate, the run also fails when the day's revenue fell below half
    of the previous day's. Finally the report datasets are refreshed. Returns
    the fact rows of ds.
    """
    days = Days.range(ds, ds)
    check_rows_loaded(load_days(wh, current_lines(landed, days), days, loaded_at).row_count(), ds)
    if drop_gate:
        fail_dropped_day(revenue_drop_gate(wh.agg_daily().where(
            F.col("order_date").between(F.date_sub(F.lit(ds).cast("date"), 1), F.lit(ds).cast("date")))), ds)
    if reports:
        refresh_reports(wh)
    return wh.filter_day(ds)


def load_fact(wh: Warehouse, landed: DataFrame | Landing, ds: str, loaded_at: _dt.datetime | None = None) -> int:
    """Replace day ds of the fact table only; returns the rows loaded."""
    days = Days.range(ds, ds)
    return load_days(wh, current_lines(landed, days), days, loaded_at, tables=("fact_sales",)).row_count()


def backfill_range(
    wh: Warehouse,
    landed: DataFrame | Landing,
    start: str,
    end: str,
    loaded_at: _dt.datetime | None = None,
    fail_on_empty_day: bool = True,
) -> DataFrame:
    """Give every day from start to end the result of run_day, in one job.

    All days are cleaned, written and published together; days of the range
    without clean lines are cleared, and clean lines dated outside the range
    are not loaded. The result equals one run_day per day and does not depend
    on the order of days. A reversed range changes nothing. When any day of
    the range loaded nothing the run fails after loading, as a single day's
    run would. Returns the rows loaded per day.
    """
    wh.create_schema()
    rows = wh.fact().limit(0)
    if start <= end:
        days = Days.range(start, end)
        rows = load_days(wh, current_lines(landed, days), days, loaded_at).rows
    per_day = rows_loaded_per_day(wh.spark, rows.select("order_date"), start, end)
    report = f"{wh.root}/_runs/rows_loaded_per_day-{start}-{end}-{uuid.uuid4().hex[:8]}"
    per_day.write.parquet(report)
    per_day = wh.spark.read.parquet(report)
    if fail_on_empty_day:
        fail_on_empty_days(per_day)
    return per_day


def fail_on_empty_days(per_day: DataFrame) -> None:
    """Raise when a day of a range (see rows_loaded_per_day) loaded nothing."""
    n, first = per_day.where("failed").agg(F.count(F.lit(1)), F.min("order_date")).first()
    if n:
        raise NoRowsLoaded(f"nothing was loaded for {n} day(s) of the range, the first of them {first}")


def _days(start: str, end: str) -> list[str]:
    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def _chunks(start: str, end: str, chunk_days: int) -> list[tuple[str, str]]:
    days = _days(start, end)
    return [(days[i], days[min(i + chunk_days, len(days)) - 1]) for i in range(0, len(days), chunk_days)]


def resumable_backfill(
    wh: Warehouse,
    landed: DataFrame | Landing,
    start: str,
    end: str,
    chunk_days: int = 31,
    max_chunks: int | None = None,
    loaded_at: _dt.datetime | None = None,
    fail_on_empty_day: bool = True,
) -> bool:
    """A backfill that can be stopped at any point and started again.

    The range is loaded in chunks of days. Publishing a chunk changes all its days in
    all three tables at once, and the same entry in the warehouse's log says that the
    backfill has done them. So a stop leaves no day half loaded, and a new attempt with
    the same range goes on where the last one stopped. Once a range is done, the next
    backfill of it starts afresh. max_chunks bounds the chunks that one attempt loads.
    Returns True when the whole range is done; with fail_on_empty_day it then fails, as
    `backfill_range` does, if a day of the range has no rows.

    landed may be a landing table, from which each chunk reads its own days only."""
    wh.create_schema()
    name = f"backfill {start}..{end} #"
    done = wh.log().where(F.startswith("run", F.lit(name)) & (F.col("table_name") == "fact_sales"))
    attempt = F.substring_index("run", "#", -1).cast("int")
    # At most one row for each day of the range.
    last = done.agg(F.max(attempt)).first()[0] or 1
    loaded = {r.order_date.isoformat() for r in done.where(attempt == last).select("order_date").distinct().collect()}
    chunks = _chunks(start, end, chunk_days)
    missing = lambda a, b: [d for d in _days(a, b) if d not in loaded]
    if loaded and not any(missing(*chunk) for chunk in chunks):
        last, loaded = last + 1, set()
    processed = 0
    for chunk in chunks:
        todo = missing(*chunk)
        if not todo:
            continue
        if max_chunks is not None and processed >= max_chunks:
            return False
        days = Days.range(todo[0], todo[-1])
        load_days(wh, current_lines(landed, days), days, loaded_at, run=f"{name}{last}")
        processed += 1
    if fail_on_empty_day:
        fail_on_empty_days(rows_loaded_per_day(wh.spark, wh.fact().select("order_date"), start, end))
    return True


def rebuild_rollups(wh: Warehouse) -> DataFrame:
    """Recompute both rollups for every date from the whole fact table.

    The new daily aggregate is written first, so a null category (which the
    aggregate rejects) fails the job before either rollup changes. Dates
    absent from the fact table disappear from both rollups.
    """
    wh.create_schema()
    load, tables = wh.new_load(), ["agg_daily_sales", "total_daily_sales"]
    agg = wh.write(load, tables[0], agg_daily_sales(wh.fact()))
    wh.write(load, tables[1], total_from_daily(agg))
    days = agg.select("order_date")
    for table in tables:
        days = days.unionByName(wh.current_loads(table).select("order_date"))
    wh.publish(load, tables, days)
    return wh.agg_daily()


def run_scheduled_requests(
    wh: Warehouse,
    landed: DataFrame | Landing,
    requests: DataFrame,
    loaded_at: _dt.datetime | None = None,
) -> DataFrame:
    """Run every valid scheduler request against the warehouse; returns one
    outcome per request and day.

    Requests are expanded to (run, day); those asking for fewer than the
    minimum lines per day are rejected and run nothing. Because each day's
    load depends only on the landed lines, running the valid requests in
    request order equals loading the union of their days once, in one job:
    each named day is replaced by its conformed clean lines, or cleared when
    it has none. A day with no lines, or with a line that the rollups can't take
    (which leaves the day as it was), is that run's failure and stops no other.
    Outcomes are also written to the warehouse's run log.
    """
    expanded = expand_run_requests(requests)
    days = Days(listed=expanded.where("valid").select(F.col("ds").alias("order_date")))
    load = load_days(wh, current_lines(landed, days), days, loaded_at, skip_failing_days=True)
    per_day = load.per_day.withColumnRenamed("order_date", "ds")
    loaded = F.when(F.coalesce("null_categories", F.lit(0)) == 0, F.coalesce("rows_loaded", F.lit(0))).otherwise(F.lit(0))
    outcomes = (
        expanded.join(per_day, "ds", "left")
        .select(
            "run_id", "ds", "trigger", "requested_at", "valid",
            F.when(F.col("valid"), loaded).cast("long").alias("rows_loaded"),
            F.when(F.col("valid") & (F.col("null_categories") > 0), F.lit("null category")).alias("error"),
        )
        .withColumn(
            "outcome",
            F.when(~F.col("valid"), F.lit("rejected"))
            .when(F.col("rows_loaded") > 0, F.lit("loaded"))
            .otherwise(F.lit("failed")),
        )
    )
    out = f"{wh.root}/_runs/requests-{uuid.uuid4().hex[:12]}"
    outcomes.write.parquet(out)
    refresh_reports(wh)
    return wh.spark.read.parquet(out)
