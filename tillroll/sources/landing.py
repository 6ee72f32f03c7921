"""The landing table: every line of every delivery as it arrived, split by sale day.

Deliveries arrive in intakes. An intake's lines are written first, then its part of
the delivery index (one row for each delivery and sale day), then its entry in the
list of intakes, a single small file. Readers see listed intakes only, so a stop in
between leaves nothing behind that counts, and an intake of the same name isn't
taken in again. A second list holds the intakes that a warehouse has loaded.

The index tells which days a delivery touches and which deliveries are current, so a
load finds its days without reading any lines, and then reads those days' lines only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.functions import parse_number, parse_order_date
from tillroll.schemas import LANDED_COLUMNS, LANDED_SCHEMA
from tillroll.session import stored

DELIVERY = ["source_file", "landed_at"]

_LINES = T.StructType([*LANDED_SCHEMA.fields, T.StructField("part", T.StringType()), T.StructField("sale_day", T.DateType())])
_INDEX = "sale_day date, source_file string, landed_at timestamp, lines long, kept long, part string"
_NAMES = "intake string, part string"


def is_kept():
    """Whether cleaning keeps a landed line: it has a price and a quantity above 0."""
    return F.coalesce(parse_number(F.col("unit_price")).isNotNull() & (parse_number(F.col("quantity")) > F.lit(0.0)), F.lit(False))


class Landing:
    """A landing table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        for name in ("intakes", "loaded"):
            spark.createDataFrame([], _NAMES).coalesce(1).write.mode("ignore").parquet(f"{self.root}/{name}")

    def _names(self, name: str) -> DataFrame:
        return self.spark.read.schema(_NAMES).parquet(f"{self.root}/{name}")

    def add(self, lines: DataFrame, intake: str) -> bool:
        """Take in the landed lines of some deliveries, all twelve columns as they
        are. False if an intake of that name was taken in before."""
        if not self._names("intakes").where(F.col("intake") == intake).isEmpty():
            return False
        part = uuid.uuid4().hex
        path = f"{self.root}/lines/part={part}"
        (
            lines.select(*LANDED_COLUMNS, parse_order_date(F.col("order_date")).alias("sale_day"))
            .hint("rebalance", "sale_day").write.partitionBy("sale_day").parquet(path)
        )
        written = self.spark.read.schema(_LINES).parquet(path)
        index = written.groupBy("sale_day", *DELIVERY).agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_kept()).alias("kept"))
        index.write.parquet(f"{self.root}/deliveries/part={part}")
        self.spark.createDataFrame([(intake, part)], _NAMES).coalesce(1).write.mode("append").parquet(f"{self.root}/intakes")
        return True

    def is_empty(self) -> bool:
        return self._names("intakes").isEmpty()

    def pending(self) -> DataFrame:
        """intake and part of the intakes that haven't been loaded."""
        return self._names("intakes").join(self._names("loaded"), "part", "left_anti")

    def mark_loaded(self, intakes: DataFrame) -> None:
        intakes.select("intake", "part").coalesce(1).write.mode("append").parquet(f"{self.root}/loaded")

    # ---- the delivery index ------------------------------------------------------

    def index(self) -> DataFrame:
        """One row for each delivery and sale day: sale_day (null where lines have no
        valid date), source_file, landed_at, lines, kept (those that cleaning keeps),
        replaced_at (when the file's next delivery landed) and current."""
        if self.is_empty():
            return self.spark.createDataFrame([], _INDEX).drop("part").selectExpr("*", "landed_at AS replaced_at", "true AS current")
        found = self.spark.read.schema(_INDEX).parquet(f"{self.root}/deliveries").join(self._names("intakes").select("part"), "part")
        whole = found.groupBy("sale_day", *DELIVERY).agg(F.sum("lines").alias("lines"), F.sum("kept").alias("kept"))
        return whole.join(replacements(whole), DELIVERY).withColumn("current", F.col("replaced_at").isNull())

    def deliveries_of(self, intakes: DataFrame) -> DataFrame:
        """source_file and landed_at of the deliveries in some intakes."""
        found = self.spark.read.schema(_INDEX).parquet(f"{self.root}/deliveries")
        return found.join(intakes.select("part"), "part", "left_semi").select(*DELIVERY).distinct()

    def touched(self) -> DataFrame:
        """source_file, landed_at and order_date: the days that each delivery changes,
        those of its own kept lines and those of the delivery that it replaces."""
        kept = self.index().where("kept > 0 AND sale_day IS NOT NULL")
        own = kept.select(*DELIVERY, F.col("sale_day").alias("order_date"))
        replaced = kept.where("replaced_at IS NOT NULL").select("source_file", F.col("replaced_at").alias("landed_at"), F.col("sale_day").alias("order_date"))
        return own.unionByName(replaced).distinct()

    def check_dates(self) -> None:
        """Fails when a current delivery has a kept line without a valid date."""
        found = self.index().where("current AND kept > 0 AND sale_day IS NULL").first()
        if found:
            raise ValueError(f"{found.source_file}: {found.kept} kept order lines have a missing or invalid order_date")

    # ---- lines -------------------------------------------------------------------

    def lines(self) -> DataFrame:
        """All landed lines with their sale_day, superseded deliveries included. A
        filter on sale_day prunes to that day's folders."""
        if self.is_empty():
            return self.spark.createDataFrame([], _LINES).drop("part")
        rows = self.spark.read.schema(_LINES).parquet(f"{self.root}/lines")
        return rows.join(self._names("intakes").select("part"), "part", "left_semi").select(*LANDED_COLUMNS, "sale_day")

    def current_lines(self, days) -> DataFrame:
        """The current deliveries' lines of some days (see plans.loading.Days)."""
        current = stored(self.index().where("current").select(*DELIVERY).distinct(), "current-deliveries")
        return days.of(self.lines(), "sale_day").join(current, DELIVERY, "left_semi").select(*LANDED_COLUMNS)


def replacements(rows: DataFrame) -> DataFrame:
    """source_file, landed_at and replaced_at of each delivery in rows: when the next
    delivery of the same file landed, null for the current one."""
    following = Window.partitionBy("source_file").orderBy("landed_at")
    return rows.select(*DELIVERY).distinct().withColumn("replaced_at", F.lead("landed_at").over(following))
