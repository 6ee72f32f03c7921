"""Shared steps of the corpus operators: tables kept between steps, and
gapless numbering without bringing a whole group into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tillroll.session import stored

#: Texts that a Python worker is handed at a time.
BATCH = 1_000


def partitions(spark: SparkSession) -> int:
    """How many partitions the session deals a shuffle out to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mapped(docs: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """docs.mapInArrow for rows that hold whole texts: it lowers the session's
    batch size to BATCH rows, as batches of 10,000 long texts fill executors."""
    size, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", docs.sparkSession.conf
    if not 0 < int(conf.get(size)) <= BATCH:
        conf.set(size, str(BATCH))
    return docs.mapInArrow(function, schema)


def numbered(df: DataFrame, keys: Sequence[str], lane: Column, order: Sequence[Column], name: str) -> DataFrame:
    """Adds column `name`: the rows of each key numbered from 0 without gaps.

    Rows are numbered inside lanes (lane: an integer expression that spreads a
    key's rows evenly), then shifted by the rows of the lanes before. Only the
    counts per lane meet in one place, so a key may hold any share of all
    rows. df must return the same rows each time it is read."""
    rows = df.withColumn("_lane", lane)
    by_key = Window.partitionBy(*keys).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*keys, "_lane").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(by_key), F.lit(0)))
        .drop("_rows")
    )
    inside = Window.partitionBy(*keys, "_lane").orderBy(*order)
    return (
        rows.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(before, [*keys, "_lane"])
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_lane", "_inside", "_before")
    )
