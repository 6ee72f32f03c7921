"""Columnar staging of clean lines, one folder per order_date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA


def parquet_sink(clean: DataFrame, root: str, ds: str) -> str:
    """Stage the clean lines of date ds, replacing any earlier staging of ds;
    other dates' staging stays. An empty day gives an empty staging."""
    out = f"{root.rstrip('/')}/order_date={ds}"
    (
        clean.where(F.col("order_date") == F.lit(ds).cast("date"))
        .select(*[c for c in CLEAN_COLUMNS if c != "order_date"])
        .hint("rebalance")
        .write.mode("overwrite")
        .parquet(out)
    )
    return out


def stage_clean(clean: DataFrame, root: str) -> None:
    """Stage clean lines of many dates at once: each date present replaces its
    own staging (dynamic partition overwrite); other dates stay."""
    (
        clean.select(*CLEAN_COLUMNS)
        .hint("rebalance", "order_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(root)
    )


def parquet_scan(spark: SparkSession, root: str, start: str, end: str | None = None) -> DataFrame:
    """Staged clean lines of one date or an inclusive range of dates. The date
    filter prunes to the staged folders of the range; dates without staging
    contribute nothing."""
    end = end or start
    return (
        spark.read.schema(CLEAN_SCHEMA)
        .parquet(root)
        .where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select(*CLEAN_COLUMNS)
    )
