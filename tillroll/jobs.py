"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(<name>.parquet) and returns a DataFrame. The landed order lines are
order_lines_raw; the warehouse's existing fact table is fact_lines; scheduler
requests are run_requests; product_catalog and sales_regions are the
lookup lists for generated data. Jobs that write (loads, runs, backfills,
sinks) work in a fresh folder under the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clean as C
from tillroll.operators import generate as G
from tillroll.operators import profile as P
from tillroll.operators import quality as Q
from tillroll.operators import reports as R
from tillroll.operators import rollups as A
from tillroll.operators.conform import conform_fact as _conform, load_time
from tillroll.operators.requests import expand_run_requests as _expand
from tillroll.operators.history import revenue_restatements as _restatements
from tillroll.plans import daily as D
from tillroll.plans.deliveries import catch_up
from tillroll.plans.loading import Days, refresh_rollups
from tillroll.plans.seed import seed_raw_files as seed_files
from tillroll.schemas import FACT_COLUMNS, LANDED_COLUMNS
from tillroll.session import new_work_dir, read_table
from tillroll.sources import csv as CSV
from tillroll.sources import staging as S
from tillroll.sources.landing import Landing
from tillroll.sources.warehouse import Warehouse

DEFAULT_DAY = "2026-03-20"
BACKFILL_START, BACKFILL_END = "2026-01-01", "2026-06-30"
GENERATE_START, GENERATE_END = "2026-06-01", "2026-06-07"


# ---- inputs -----------------------------------------------------------------

def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines_raw")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.latest_deliveries(_landed(spark, tables_dir))


def _fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_lines")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_sales(_current(spark, tables_dir))


def _conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(_clean(spark, tables_dir), load_time())


def _agg_of_fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.agg_daily_sales(_fact_lines(spark, tables_dir))


def warehouse_from_fact_lines(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """A new warehouse whose fact table starts as fact_lines, with both
    rollups computed from it."""
    wh = Warehouse(spark, new_work_dir(spark, name))
    wh.create_schema()
    wh.replace_all("fact_sales", _fact_lines(spark, tables_dir))
    D.rebuild_rollups(wh)
    return wh


def landing_table(spark: SparkSession, tables_dir: str, name: str) -> Landing:
    """order_lines_raw as a new landing table, split by sale day."""
    landing = Landing(spark, new_work_dir(spark, name))
    landing.add(_landed(spark, tables_dir), "order_lines_raw")
    return landing


# ---- cleaning, step by step -------------------------------------------------

def latest_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir).select(*LANDED_COLUMNS)


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedup_exact(_current(spark, tables_dir))


def fill_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fill_region(_current(spark, tables_dir)).select("order_id", "region")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.coerce_numeric(_current(spark, tables_dir)).select("order_id", "quantity", "unit_price", "discount")


def default_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.coerce_numeric(_current(spark, tables_dir)).transform(C.default_discount).select("order_id", "discount")


def filter_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines whose price parses, all twelve columns as landed."""
    return C.filter_priced_text(_current(spark, tables_dir))


def filter_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines whose quantity parses above zero, columns as landed."""
    return C.filter_positive_quantity_text(_current(spark, tables_dir))


def _kept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        C.coerce_numeric(_current(spark, tables_dir))
        .transform(C.default_discount)
        .transform(C.filter_priced)
        .transform(C.filter_positive_quantity)
    )


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.add_net_revenue(_kept_lines(spark, tables_dir)).select(
        "order_id", "quantity", "unit_price", "discount", "revenue"
    )


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_order_date(_kept_lines(spark, tables_dir)).select("order_id", "order_date")


def project_sales_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.project_sales_columns(C.clean_before_projection(_current(spark, tables_dir)))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def conform_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conformed(spark, tables_dir)


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines that can't be loaded, written to a quarantine table: as landed,
    with the reason and whether such a line stops a run."""
    out = new_work_dir(spark, "quarantine")
    C.unloadable_lines(_current(spark, tables_dir).select(*LANDED_COLUMNS)).write.parquet(out)
    return spark.read.parquet(out)


# ---- profiling of landed lines ----------------------------------------------

def cleaning_loss_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cleaning_loss_by_file(_current(spark, tables_dir))


def raw_defect_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.raw_defect_profile(_current(spark, tables_dir))


def duplicate_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_line_groups(_current(spark, tables_dir))


def order_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.order_id_reuse(_current(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_lines(_current(spark, tables_dir))


def delivery_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.delivery_timeliness(_landed(spark, tables_dir))


def daily_sales_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.agg_daily_sales(_conformed(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str, settle_days: int = 1) -> DataFrame:
    """Each day's orders and revenue as first published and as they are now."""
    return _restatements(_landed(spark, tables_dir), settle_days)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units are summed exactly: the aggregate combines before its shuffle and
    spills to disk, so its memory is bounded whatever the number of products."""
    top = R.top_products_by_quantity(_conformed(spark, tables_dir))
    return top.select("product", F.col("quantity").alias("units_estimate"))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint checks of the whole conformed batch; a violation fails the
    job, which is what stops a load before any write."""
    batch = _conform(C.clean_sales(_current(spark, tables_dir)), load_time(), fail_on_null_date=False)
    checks = Q.constraint_checks(batch)
    out = new_work_dir(spark, "checks")
    checks.write.parquet(out)
    result = spark.read.parquet(out)
    Q.enforce_constraints(result)
    return result


def rows_loaded_per_day(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Rows loaded on each day of the range. The report is written first; then the
    run fails if a day has none."""
    out = new_work_dir(spark, "rows-loaded")
    Q.rows_loaded_per_day(spark, _clean(spark, tables_dir).select("order_date"), start, end).write.parquet(out)
    report = spark.read.parquet(out)
    D.fail_on_empty_days(report)
    return report


# ---- rollups and reports over the fact table ----------------------------------

def filter_day(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    return _fact_lines(spark, tables_dir).where(F.col("order_date") == F.lit(ds).cast("date"))


def read_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole fact table (fact_lines), twelve columns in fixed order."""
    return _fact_lines(spark, tables_dir).select(*FACT_COLUMNS)


def agg_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _agg_of_fact_lines(spark, tables_dir)


def total_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_daily_sales(_fact_lines(spark, tables_dir))


def agg_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.agg_monthly_sales(_fact_lines(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_trend(_agg_of_fact_lines(spark, tables_dir))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_region(_agg_of_fact_lines(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_category(_agg_of_fact_lines(spark, tables_dir))


def headline_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.headline_totals(_agg_of_fact_lines(spark, tables_dir))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products_by_quantity(_fact_lines(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products_by_revenue(_fact_lines(spark, tables_dir))


def read_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily aggregate of the fact table (fact_lines), ordered by date."""
    return _agg_of_fact_lines(spark, tables_dir).orderBy("order_date")


def build_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.build_report(_agg_of_fact_lines(spark, tables_dir), _fact_lines(spark, tables_dir))


def adhoc_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.adhoc_analysis(_agg_of_fact_lines(spark, tables_dir), _fact_lines(spark, tables_dir))


def check_report_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.aggregate_rows(_agg_of_fact_lines(spark, tables_dir))


def revenue_drop_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_drop_gate(_agg_of_fact_lines(spark, tables_dir))


def flag_high_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flag_high_value_lines(_fact_lines(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_retention(_fact_lines(spark, tables_dir))


# ---- warehouse jobs -----------------------------------------------------------

def create_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the tables twice over a warehouse that already holds fact_lines
    as its fact table, then describe them."""
    wh = Warehouse(spark, new_work_dir(spark, "create-schema"))
    wh.replace_all("fact_sales", _fact_lines(spark, tables_dir))
    wh.create_schema()
    wh.create_schema()
    return wh.describe()


def load_fact(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    wh = warehouse_from_fact_lines(spark, tables_dir, "load-fact")
    rows = D.load_fact(wh, _landed(spark, tables_dir), ds)
    print(f"load_fact: {rows} rows loaded for {ds}")
    return wh.fact()


def refresh_agg_daily(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    wh = warehouse_from_fact_lines(spark, tables_dir, "refresh-agg")
    D.load_fact(wh, _landed(spark, tables_dir), ds)
    refresh_rollups(wh, Days.range(ds, ds), tables=("agg_daily_sales",))
    return wh.agg_daily()


def refresh_total_daily(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    wh = warehouse_from_fact_lines(spark, tables_dir, "refresh-total")
    D.load_fact(wh, _landed(spark, tables_dir), ds)
    refresh_rollups(wh, Days.range(ds, ds), tables=("total_daily_sales",))
    return wh.total_daily()


def rebuild_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "rebuild"))
    wh.create_schema()
    wh.replace_all("fact_sales", _fact_lines(spark, tables_dir))
    return D.rebuild_rollups(wh)


def run_day(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    wh = warehouse_from_fact_lines(spark, tables_dir, "run-day")
    return D.run_day(wh, _landed(spark, tables_dir), ds)


def check_rows_loaded(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    """Load day ds, then gate on the rows it loaded (failing when zero)."""
    wh = warehouse_from_fact_lines(spark, tables_dir, "check-rows")
    rows = D.load_fact(wh, _landed(spark, tables_dir), ds)
    Q.check_rows_loaded(rows, ds)
    return spark.createDataFrame([(_dt.date.fromisoformat(ds), rows)], "order_date date, rows_loaded bigint")


def backfill_range(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    wh = warehouse_from_fact_lines(spark, tables_dir, "backfill")
    D.backfill_range(wh, _landed(spark, tables_dir), start, end)
    return wh.fact()


def restart_backfill(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """A backfill stopped after two chunks and resumed until done. Each chunk reads
    its own days from the landing table."""
    wh = warehouse_from_fact_lines(spark, tables_dir, "restart-backfill")
    landing = landing_table(spark, tables_dir, "restart-landing")
    finished = D.resumable_backfill(wh, landing, start, end, chunk_days=62, max_chunks=2)
    while not finished:
        finished = D.resumable_backfill(wh, landing, start, end, chunk_days=62)
    return wh.fact()


def organize_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery index of the landing table once it is stored by sale day: which
    deliveries have lines of each day, how many, and whether they are current."""
    return landing_table(spark, tables_dir, "landing").index().select("sale_day", "source_file", "landed_at", "lines", "current")


def catch_up_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the days never loaded or touched since their last load, and report them."""
    wh = warehouse_from_fact_lines(spark, tables_dir, "catch-up")
    return catch_up(landing_table(spark, tables_dir, "catch-up-landing"), wh)


#: Each region's best day, its best category on that day, and how many customers it had.
BEST_DAYS = """
WITH best AS (
  SELECT region, max_by(struct(order_date, revenue), struct(revenue, -unix_date(order_date))) AS day
  FROM total_daily_sales GROUP BY region
), categories AS (
  SELECT region, order_date, category, row_number() OVER (PARTITION BY region, order_date ORDER BY revenue DESC, category) AS place
  FROM agg_daily_sales
), customers AS (
  SELECT region, order_date, count(DISTINCT customer_id) AS customers FROM fact_sales GROUP BY region, order_date
)
SELECT region, day.order_date AS best_day, day.revenue, category AS top_category, customers
FROM best JOIN categories USING (region) JOIN customers USING (region)
WHERE categories.order_date = day.order_date AND place = 1 AND customers.order_date = day.order_date
"""


def warehouse_sql(spark: SparkSession, tables_dir: str, sql: str = BEST_DAYS) -> DataFrame:
    """The result of any query over fact_sales, agg_daily_sales and total_daily_sales."""
    return warehouse_from_fact_lines(spark, tables_dir, "sql").sql(sql)


def fact_rollup_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_from_fact_lines(spark, tables_dir, "consistency")
    D.backfill_range(wh, _landed(spark, tables_dir), BACKFILL_START, BACKFILL_END)
    return Q.fact_rollup_consistency(wh.fact(), wh.agg_daily(), wh.total_daily())


def expand_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _expand(read_table(spark, tables_dir, "run_requests"))


def run_scheduled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_from_fact_lines(spark, tables_dir, "scheduled")
    D.run_scheduled_requests(wh, _landed(spark, tables_dir), read_table(spark, tables_dir, "run_requests"))
    return wh.fact()


# ---- files ----------------------------------------------------------------------

def csv_sink(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    """Write file day ds's current lines as CSV twice (the second run replaces
    the first) and read the day's folder back as text."""
    current = _current(spark, tables_dir)
    day = current.where(F.regexp_extract(F.col("source_file"), r"sales_(\d{4}-\d{2}-\d{2})", 1) == F.lit(ds))
    root = new_work_dir(spark, "csv-sink")
    CSV.csv_sink(day, root, ds)
    out = CSV.csv_sink(day, root, ds)
    return CSV.read_csv_text(spark, out)


def parquet_sink(spark: SparkSession, tables_dir: str, ds: str = DEFAULT_DAY) -> DataFrame:
    root = new_work_dir(spark, "staging")
    clean = _clean(spark, tables_dir)
    S.parquet_sink(clean, root, ds)
    S.parquet_sink(clean, root, ds)
    return S.parquet_scan(spark, root, ds)


# ---- generated data -------------------------------------------------------------

def _catalog(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "product_catalog"), read_table(spark, tables_dir, "sales_regions")


def generate_sales(spark: SparkSession, tables_dir: str, start: str = GENERATE_START, end: str = GENERATE_END, rows: int = 400, seed: int | None = None) -> DataFrame:
    catalog, regions = _catalog(spark, tables_dir)
    return G.generate_sales(catalog, regions, start, end, rows, seed)


def inject_defects(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return G.inject_defects(generate_sales(spark, tables_dir), seed)


def inject_duplicates(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return G.inject_duplicates(_current(spark, tables_dir).select(*LANDED_COLUMNS[:-1]), "source_file", seed)


def seed_raw_files(spark: SparkSession, tables_dir: str, start: str = GENERATE_START, end: str = GENERATE_END, rows: int = 400) -> DataFrame:
    """Dirty raw CSV files, one per date, written twice (a rerun replaces
    them) and read back with their file names."""
    catalog, regions = _catalog(spark, tables_dir)
    root = new_work_dir(spark, "seed")
    seed_files(catalog, regions, start, end, root, rows)
    seed_files(catalog, regions, start, end, root, rows)
    return CSV.read_delivered_csv(spark, root).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LANDED_COLUMNS[:-2]], "source_file"
    )
