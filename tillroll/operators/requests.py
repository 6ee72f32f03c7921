"""Scheduler requests to run the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parse_iso_day
from tillroll.schemas import DEFAULT_ROWS_PER_DAY, MIN_ROWS_PER_DAY


def expand_run_requests(requests: DataFrame) -> DataFrame:
    """One row per request and calendar day from start_ds to end_ds inclusive.

    A reversed range, or a start or end that is not an ISO date, gives no
    rows. rows_per_day is the request's rows, or the default where null;
    valid is false when it is below the minimum. Each request's days are
    generated by its own row (sequence then explode), so a long range never
    passes through the driver.
    """
    start = parse_iso_day(F.col("start_ds"))
    end = parse_iso_day(F.col("end_ds"))
    rows = F.coalesce(F.col("rows"), F.lit(DEFAULT_ROWS_PER_DAY)).cast("int")
    return (
        requests.where(start.isNotNull() & end.isNotNull() & (start <= end))
        .select(
            "run_id",
            F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("ds"),
            "trigger",
            rows.alias("rows_per_day"),
            "requested_at",
        )
        .withColumn("valid", F.col("rows_per_day") >= F.lit(MIN_ROWS_PER_DAY))
        .select("run_id", "ds", "trigger", "rows_per_day", "valid", "requested_at")
    )
