"""The writing jobs over the small tables, compared with reference SQL
without their load time, plus the laws of the generator's jobs."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from tillroll import jobs, jobs_sql


@pytest.mark.parametrize("name", ["load_fact", "run_day", "backfill_range", "restart_backfill", "run_scheduled_requests"])
def test_writing_job_matches_sql(spark, small_tables, name):
    got = getattr(jobs, name)(spark, small_tables).drop("loaded_at").collect()
    sql = getattr(jobs_sql, f"{'BACKFILL_RANGE' if name == 'restart_backfill' else name.upper()}_WITHOUT_LOAD_TIME")
    assert diff(got, duck(small_tables).execute(sql).fetchall()) is None


@pytest.mark.parametrize("name", ["catch_up_warehouse", "organize_landing", "warehouse_sql", "refresh_agg_daily", "refresh_total_daily"])
def test_warehouse_job_matches_sql(spark, small_tables, name):
    got = getattr(jobs, name)(spark, small_tables).collect()
    assert diff(got, duck(small_tables).execute(getattr(jobs_sql, name.upper())).fetchall()) is None


def test_one_load_time_per_run(spark, small_tables):
    fact = jobs.run_day(spark, small_tables)
    assert fact.select("loaded_at").distinct().count() == 1


def test_check_rows_loaded(spark, small_tables):
    got = jobs.check_rows_loaded(spark, small_tables).collect()
    assert diff(got, duck(small_tables).execute(jobs_sql.CHECK_ROWS_LOADED).fetchall()) is None


def test_inject_duplicates_laws(spark, small_tables):
    out = jobs.inject_duplicates(spark, small_tables)
    current = jobs.latest_deliveries(spark, small_tables).drop("landed_at")
    n = {r["source_file"]: r["count"] for r in current.groupBy("source_file").count().collect()}
    m = {r["source_file"]: r["count"] for r in out.groupBy("source_file").count().collect()}
    assert m == {f: c + max(1, c // 50) for f, c in n.items()}
    added = out.exceptAll(current)
    assert added.exceptAll(current.distinct()).count() == 0
    assert added.groupBy(*added.columns).count().where("count > 1").count() == 0


def test_seed_raw_files_laws(spark, small_tables):
    out = jobs.seed_raw_files(spark, small_tables, rows=100)
    counts = {r["source_file"]: r["count"] for r in out.groupBy("source_file").count().collect()}
    assert counts == {f"sales_2026-06-0{d}.csv": 102 for d in range(1, 8)}
    wrong_day = out.where(F.concat(F.lit("sales_"), F.col("order_date"), F.lit(".csv")) != F.col("source_file"))
    assert wrong_day.count() == 0
    copies = out.groupBy(*out.columns).count().where("count > 1")
    assert copies.agg(F.sum(F.col("count") - 1)).first()[0] == 14


def test_csv_sink_matches_sql(spark, small_tables):
    got = jobs.csv_sink(spark, small_tables).collect()
    assert diff(got, duck(small_tables).execute(jobs_sql.CSV_SINK).fetchall()) is None
