"""Seeding dirty raw CSV files for a range of dates (sample deliveries
for backfills)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.generate import generate_sales, inject_defects, inject_duplicates
from tillroll.schemas import DEFAULT_ROWS_PER_DAY, MIN_ROWS_PER_DAY, RAW_FIELDS
from tillroll.sources.csv import WRITE_OPTIONS


def dirty_lines(
    product_catalog: DataFrame,
    sales_regions: DataFrame,
    start: str,
    end: str,
    rows: int = DEFAULT_ROWS_PER_DAY,
    seed: int | None = None,
) -> DataFrame:
    """Generated lines for each date, dirtied and with copies added, plus the
    name of the date's file (sales_<date>.csv)."""
    if rows < MIN_ROWS_PER_DAY:
        raise ValueError(f"rows must be at least {MIN_ROWS_PER_DAY}, got {rows}")
    lines = inject_defects(generate_sales(product_catalog, sales_regions, start, end, rows, seed), seed or 0)
    named = lines.withColumn("source_file", F.concat(F.lit("sales_"), F.col("order_date"), F.lit(".csv")))
    return inject_duplicates(named, "source_file", seed or 0)


def seed_raw_files(
    product_catalog: DataFrame,
    sales_regions: DataFrame,
    start: str,
    end: str,
    root: str,
    rows: int = DEFAULT_ROWS_PER_DAY,
    seed: int | None = None,
) -> None:
    """Write one headed CSV file per date under root, in a folder named
    source_file=sales_<date>.csv, replacing an existing file of that date
    (dynamic partition overwrite); files of other dates stay. Readers take
    the file name from the folder."""
    (
        dirty_lines(product_catalog, sales_regions, start, end, rows, seed)
        .select(*RAW_FIELDS, "source_file")
        .hint("rebalance", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy("source_file")
        .csv(root)
    )
