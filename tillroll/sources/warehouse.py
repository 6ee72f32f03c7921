"""The warehouse: three Parquet tables whose days are replaced by versioned loads.

fact_sales holds one row per loaded order line; agg_daily_sales and
total_daily_sales are its rollups per (date, region, category) and per (date,
region). A load writes its rows under its own load_id, split by order_date, and
changes nothing that is there. Publishing it appends one small file to the log of
loads, which names the days and tables that the load now answers for; readers join
to the newest load of each day, as cleaning does with the deliveries of a file. That
file appears in one step, so a stop leaves each day, in all three tables, fully old
or fully new, and a day that a load has no rows for is empty from then on.

Loads are numbered in the order they are published. One process publishes at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import (
    AGG_DAILY_COLUMNS,
    AGG_DAILY_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    TOTAL_DAILY_COLUMNS,
    TOTAL_DAILY_SCHEMA,
)

TABLES = {
    "fact_sales": (FACT_SCHEMA, FACT_COLUMNS),
    "agg_daily_sales": (AGG_DAILY_SCHEMA, AGG_DAILY_COLUMNS),
    "total_daily_sales": (TOTAL_DAILY_SCHEMA, TOTAL_DAILY_COLUMNS),
}

PARTITION = "order_date"
LOAD = "load_id"

_LOG_SCHEMA = "number long, load_id string, table_name string, order_date date, run string, published_at timestamp"


class Warehouse:
    """Path-based warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/loads"
        self._create(self._log, _LOG_SCHEMA)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _create(self, path: str, schema: T.StructType | str) -> None:
        self.spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(path)

    def create_schema(self) -> None:
        """Create whichever of the three tables is absent; existing ones stay
        unchanged (save mode 'ignore'). A table has a file without rows, which holds
        its column types."""
        for table, (schema, _) in TABLES.items():
            columns = T.StructType([f for f in schema.fields if f.name != PARTITION])
            self._create(f"{self.path(table)}/{LOAD}=created/{PARTITION}=1970-01-01", columns)

    def describe(self) -> DataFrame:
        """One row per table and column: Spark type text as stored in the table's
        files, position and the table's row count."""
        rows = []
        for table, (_, columns) in TABLES.items():
            stored = self.spark.read.parquet(self.path(table)).schema
            rows += [(table, name, stored[name].dataType.simpleString(), i) for i, name in enumerate(columns, start=1)]
        columns = self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, position int"
        )
        counts = None
        for table in TABLES:
            c = self.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
            counts = c if counts is None else counts.unionByName(c)
        return columns.join(counts, "table_name", "left").select(
            "table_name", "column_name", "data_type", "position", F.col("row_count").cast("long")
        )

    # ---- loads -------------------------------------------------------------------

    def new_load(self) -> str:
        """The id of a new load, which no reader sees until it is published."""
        return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def write(self, load_id: str, table: str, rows: DataFrame) -> DataFrame:
        """Write rows under a load and return them as written.

        Rebalancing by day keeps each day in few files, while adaptive execution
        splits a hot day over several tasks instead of one."""
        schema, columns = TABLES[table]
        path = f"{self.path(table)}/{LOAD}={load_id}"
        rows = rows.select(*columns)
        # A rollup has few rows a day, so its days can be dealt out to all tasks at once.
        dealt = rows.hint("rebalance", PARTITION) if table == "fact_sales" else rows.repartition(self._tasks(), PARTITION)
        dealt.write.partitionBy(PARTITION).parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(*columns)

    def _tasks(self) -> int:
        return min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)

    def publish(self, load_id: str, tables: Iterable[str], days: DataFrame, run: str | None = None) -> None:
        """From now on, the load answers for the given days (column order_date) of
        the given tables. run names the job that the load belongs to."""
        number = (self.log().agg(F.max("number")).first()[0] or 0) + 1
        rows = days.select(PARTITION).distinct().select(
            F.lit(number).cast("long").alias("number"), F.lit(load_id).alias(LOAD),
            F.explode(F.array(*map(F.lit, tables))).alias("table_name"), PARTITION, F.lit(run).cast("string").alias("run"),
            F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("published_at"),
        )
        # One file, so that all its days change at once.
        rows.coalesce(1).write.mode("append").parquet(self._log)

    def log(self) -> DataFrame:
        """What was published: number, load_id, table_name, order_date, run, published_at."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)

    def current_loads(self, table: str) -> DataFrame:
        """order_date and load_id: the newest load of each day, at most one row for
        each day of the calendar."""
        published = self.log().where(F.col("table_name") == table)
        return published.groupBy(PARTITION).agg(F.max_by(LOAD, "number").alias(LOAD))

    def replace_all(self, table: str, rows: DataFrame) -> None:
        """Replace a table's whole content (every day) with rows."""
        load = self.new_load()
        written = self.write(load, table, rows)
        days = written.select(PARTITION).unionByName(self.current_loads(table).select(PARTITION))
        self.publish(load, [table], days)

    # ---- reading -----------------------------------------------------------------

    def table(self, table: str) -> DataFrame:
        """A table's rows in its fixed column order. A filter on order_date prunes
        to that day's folders, and the join to those of its newest load."""
        schema, columns = TABLES[table]
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])).parquet(self.path(table))
        return rows.join(self.current_loads(table), [PARTITION, LOAD]).select(*columns)

    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    def agg_daily(self) -> DataFrame:
        return self.table("agg_daily_sales")

    def total_daily(self) -> DataFrame:
        return self.table("total_daily_sales")

    def filter_day(self, ds: str) -> DataFrame:
        """Fact rows of one date."""
        return self.fact().where(F.col(PARTITION) == F.lit(ds).cast("date"))

    def sql(self, query: str) -> DataFrame:
        """The result of a query that reads the three tables by name, as they are
        when this is called."""
        self.register()
        return self.spark.sql(query)

    def register(self) -> None:
        """Make the three tables readable by name in this session, as they are now."""
        for table in TABLES:
            self.table(table).createOrReplaceTempView(table)
