"""Physical plans: pruning and pushdown reach the scan, top-k avoids a global
sort, and no row-at-a-time Python runs in the cleaning and rollup plans."""

import re

from fixtures import LANDED_AT, landed
from tillroll import jobs
from tillroll.plans.loading import Days
from tillroll.schemas import LANDED_SCHEMA
from tillroll.sources.landing import Landing
from tillroll.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filter_day_prunes_partitions(spark, small_tables, workdir):
    wh = Warehouse(spark, workdir)
    wh.create_schema()
    wh.replace_all("fact_sales", spark.read.parquet(f"{small_tables}/fact_lines.parquet"))
    plan = _plan(wh.filter_day("2026-03-20"))
    assert "PartitionFilters: [isnotnull(order_date" in plan and "= 2026-03-20)" in plan


def test_a_day_load_reads_only_its_day_of_the_landing_table(spark, small_tables, workdir):
    landing = Landing(spark, workdir)
    landing.add(spark.read.parquet(f"{small_tables}/order_lines_raw.parquet").where("source_file < 'sales_2026-02'"), "first")
    plan = _plan(landing.current_lines(Days.range("2026-01-20", "2026-01-20")))
    assert "PartitionFilters: [isnotnull(sale_day" in plan and "2026-01-20" in plan


def test_projection_reads_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.top_products_by_quantity(spark, small_tables))
    assert "ReadSchema: struct<product:string,quantity:int>" in plan
    assert "PushedFilters: [IsNotNull(product)]" in plan


def test_top_k_is_take_ordered(spark, small_tables):
    plan = _plan(jobs.top_products_by_revenue(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_cleaning_and_rollups_stay_in_the_jvm(spark, small_tables):
    for name in ("clean_sales", "daily_sales_from_raw", "cleaning_loss_by_file", "build_report"):
        plan = _plan(getattr(jobs, name)(spark, small_tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan, name
        assert "SortAggregate" not in plan, name


def test_row_filters_run_before_the_copies_shuffle(spark, small_tables):
    plan = _plan(jobs.daily_sales_from_raw(spark, small_tables))
    assert "partial_count(1)" in plan and "partial_sum" in plan
    # The price and quantity rules only read copy-key columns, so the
    # optimizer applies them to landed lines before the distinct's shuffle.
    filter_section = plan[plan.index("(2) Filter"):plan.index("(3) ")]
    assert "RLIKE(unit_price" in filter_section and "RLIKE(quantity" in filter_section


def _joins_without_shuffling_lines(spark, read) -> bool:
    # So low that only a table known to be small is sent to the lines.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "40k")
    try:
        return "SortMergeJoin" not in _plan(read())
    finally:
        spark.conf.set(threshold, before)


def _many_lines(spark, folder) -> str:
    lines = [(f"{i:x}" * 9, "2026-06-01", *[str(i * 7919)] * 8, f"sales_2026-06-0{i % 2 + 1}.csv", LANDED_AT) for i in range(20_000)]
    spark.createDataFrame(lines, LANDED_SCHEMA).coalesce(1).write.parquet(f"{folder}/order_lines_raw.parquet")
    return folder


def test_current_deliveries_are_sent_to_the_lines(spark, workdir):
    tables = _many_lines(spark, workdir)
    assert _joins_without_shuffling_lines(spark, lambda: jobs.latest_deliveries(spark, tables))


def test_adding_copies_shuffles_all_lines_once(spark, workdir):
    tables = _many_lines(spark, workdir)
    assert _joins_without_shuffling_lines(spark, lambda: jobs.inject_duplicates(spark, tables))


def test_a_landing_table_sends_its_current_deliveries_to_the_lines(spark, workdir):
    landing = Landing(spark, f"{workdir}/landing")
    landing.add(spark.read.parquet(f"{_many_lines(spark, workdir)}/order_lines_raw.parquet"), "first")
    assert _joins_without_shuffling_lines(spark, lambda: landing.current_lines(Days.range("2026-06-01", "2026-06-01")))
