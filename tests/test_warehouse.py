"""Write scenarios: reruns, corrections, empty days, rejected batches,
backfills and resumable backfills, on the handwritten lines."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import DAY1, DAY2, LANDED_AT, golden, landed, raw_row
from tillroll.operators.quality import ConstraintViolation, NoRowsLoaded, fact_rollup_consistency
from tillroll.operators.rollups import agg_daily_sales
from tillroll.plans import daily as D
from tillroll.plans.loading import Days, refresh_rollups
from tillroll.sources.warehouse import Warehouse


def _state(wh):
    strip = lambda df: sorted(tuple(v for k, v in r.asDict().items() if k != "loaded_at") for r in df.collect())
    return strip(wh.fact()), strip(wh.agg_daily()), strip(wh.total_daily())


def _loaded(spark, workdir):
    wh = Warehouse(spark, workdir)
    landed_lines = golden(spark)
    D.run_day(wh, landed_lines, "2026-06-01", reports=False)
    D.run_day(wh, landed_lines, "2026-06-02", reports=False)
    return wh, landed_lines


def test_create_schema_is_repeatable(spark, workdir):
    wh, _ = _loaded(spark, workdir)
    before = _state(wh)
    wh.create_schema()
    assert _state(wh) == before
    described = {(r["table_name"], r["column_name"]): r for r in wh.describe().collect()}
    assert described[("fact_sales", "unit_price")]["data_type"] == "decimal(10,2)"
    assert described[("fact_sales", "order_id")]["row_count"] == 10


def test_rerun_changes_nothing_but_load_time(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    before = _state(wh)
    D.run_day(wh, landed_lines, "2026-06-01", reports=False)
    assert _state(wh) == before
    assert wh.fact().count() == 10


def test_correction_replaces_only_its_day(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    day1_before = sorted(map(tuple, wh.filter_day("2026-06-01").drop("loaded_at").collect()))
    corrected = landed(spark, DAY2[:1], "sales_2026-06-02_f000.csv", LANDED_AT + dt.timedelta(days=5))
    D.run_day(wh, landed_lines.unionByName(corrected), "2026-06-02", reports=False)
    assert [r["order_id"] for r in wh.filter_day("2026-06-02").collect()] == ["b1"]
    assert wh.agg_daily().where("region = 'West'").count() == 0
    assert wh.total_daily().where("order_date = '2026-06-02'").count() == 1
    assert sorted(map(tuple, wh.filter_day("2026-06-01").drop("loaded_at").collect())) == day1_before


def test_empty_day_is_cleared_then_fails(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    # The redelivery of day 2 keeps only a line without a price.
    bad = [tuple(list(DAY2[0])[:8] + ["", "0"])]
    redelivered = landed(spark, bad, "sales_2026-06-02_f000.csv", LANDED_AT + dt.timedelta(days=5))
    with pytest.raises(NoRowsLoaded):
        D.run_day(wh, landed_lines.unionByName(redelivered), "2026-06-02", reports=False)
    for table in (wh.fact(), wh.agg_daily(), wh.total_daily()):
        assert table.where("order_date = '2026-06-02'").count() == 0
    assert wh.fact().count() == 8


def test_rejected_batch_leaves_the_day_intact(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    before = _state(wh)
    null_category = [tuple(list(DAY1[0])[:5] + [None] + list(DAY1[0])[6:])]
    extra = landed(spark, null_category, "sales_2026-06-01_f009.csv")
    with pytest.raises(Exception, match="category"):
        D.run_day(wh, landed_lines.unionByName(extra), "2026-06-01", reports=False)
    assert _state(wh) == before


def test_overflowing_price_fails_before_the_write(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    before = _state(wh)
    huge = [tuple(list(DAY1[0])[:8] + ["123456789012.50", "0"])]
    extra = landed(spark, huge, "sales_2026-06-01_f009.csv")
    with pytest.raises(Exception, match="does not fit"):
        D.run_day(wh, landed_lines.unionByName(extra), "2026-06-01", reports=False)
    assert _state(wh) == before


def test_backfill_equals_day_by_day(spark, workdir):
    day_by_day, landed_lines = _loaded(spark, workdir + "/a")
    one_job = Warehouse(spark, workdir + "/b")
    D.backfill_range(one_job, landed_lines, "2026-06-01", "2026-06-02")
    assert _state(one_job) == _state(day_by_day)
    checks = fact_rollup_consistency(one_job.fact(), one_job.agg_daily(), one_job.total_daily()).collect()
    assert all(r["consistent"] for r in checks) and len(checks) == 2


def test_backfill_clears_empty_days_and_leaves_others(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    only_day1 = landed_lines.where(F.col("order_id").startswith("a"))
    with pytest.raises(NoRowsLoaded):
        D.backfill_range(wh, only_day1, "2026-06-02", "2026-06-03")
    assert wh.fact().where("order_date = '2026-06-02'").count() == 0
    assert wh.fact().where("order_date = '2026-06-01'").count() == 8
    D.backfill_range(wh, landed_lines, "2026-06-03", "2026-06-01", fail_on_empty_day=False)
    assert wh.fact().count() == 8


def test_resumed_backfill_equals_uninterrupted(spark, workdir):
    landed_lines = golden(spark)
    straight = Warehouse(spark, workdir + "/a")
    D.backfill_range(straight, landed_lines, "2026-05-30", "2026-06-03", fail_on_empty_day=False)
    resumed = Warehouse(spark, workdir + "/b")
    assert not D.resumable_backfill(resumed, landed_lines, "2026-05-30", "2026-06-03", chunk_days=2, max_chunks=1)
    assert not D.resumable_backfill(resumed, landed_lines, "2026-05-30", "2026-06-03", chunk_days=2, max_chunks=1)
    assert D.resumable_backfill(resumed, landed_lines, "2026-05-30", "2026-06-03", chunk_days=2, fail_on_empty_day=False)
    assert _state(resumed) == _state(straight)


def test_rebuild_rollups_from_fact(spark, workdir):
    wh, _ = _loaded(spark, workdir)
    rebuilt = sorted(map(tuple, D.rebuild_rollups(wh).collect()))
    assert len(rebuilt) == 7
    assert sum(r[5] for r in rebuilt) == Decimal("2614.12")


def test_refreshing_a_cleared_day_empties_only_the_rollup_named(spark, workdir):
    wh, _ = _loaded(spark, workdir)
    total = wh.total_daily().count()
    day = Days.range("2026-06-01", "2026-06-01")
    wh.publish(wh.new_load(), ["fact_sales"], day.table(spark))
    refresh_rollups(wh, day, tables=("agg_daily_sales",))
    assert {str(r.order_date) for r in wh.agg_daily().collect()} == {"2026-06-02"}
    assert wh.total_daily().count() == total


def _without_category(spark):
    return landed(spark, [raw_row(order_id="n1", order_date="2026-06-01", category=None)])


def test_the_fact_table_accepts_a_null_category_and_rollups_reject_it(spark, workdir):
    wh = Warehouse(spark, workdir)
    assert D.load_fact(wh, _without_category(spark), "2026-06-01") == 1
    for read in ("orders", "category"):
        with pytest.raises(Exception, match="null category"):
            agg_daily_sales(wh.fact()).select(read).collect()
    with pytest.raises(ConstraintViolation):
        D.run_day(Warehouse(spark, workdir + "-day"), _without_category(spark), "2026-06-01")


def test_a_backfill_restarted_with_larger_chunks_loads_every_day(spark, workdir):
    whole, parts = Warehouse(spark, workdir + "-whole"), Warehouse(spark, workdir + "-parts")
    D.resumable_backfill(whole, golden(spark), "2026-06-01", "2026-06-02")
    assert not D.resumable_backfill(parts, golden(spark), "2026-06-01", "2026-06-02", chunk_days=1, max_chunks=1)
    assert D.resumable_backfill(parts, golden(spark), "2026-06-01", "2026-06-02", chunk_days=31)
    assert _state(parts) == _state(whole)


def test_a_backfill_stopped_inside_a_write_leaves_days_fully_old_or_new(spark, workdir, monkeypatch):
    straight, stopped = Warehouse(spark, workdir + "/a"), Warehouse(spark, workdir + "/b")
    for wh in (straight, stopped):
        D.run_day(wh, landed(spark, DAY1[:1]), "2026-06-01", reports=False)
    before = _state(stopped)
    D.backfill_range(straight, golden(spark), "2026-06-01", "2026-06-02")
    # The stop comes once the new rows of the fact table, but not all of the load, are written.
    write = Warehouse.write
    with monkeypatch.context() as patch:
        def stop(wh, load, table, rows):
            if table != "fact_sales":
                raise KeyboardInterrupt
            return write(wh, load, table, rows)

        patch.setattr(Warehouse, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            D.resumable_backfill(stopped, golden(spark), "2026-06-01", "2026-06-02")
    assert _state(stopped) == before
    assert D.resumable_backfill(stopped, golden(spark), "2026-06-01", "2026-06-02")
    assert _state(stopped) == _state(straight)


def test_one_bad_day_fails_alone_among_scheduled_requests(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    before = wh.filter_day("2026-06-01").count()
    requests = spark.createDataFrame(
        [(1, "manual", "2026-06-01", "2026-06-01", None, LANDED_AT), (2, "backfill", "2026-06-02", "2026-06-03", 400, LANDED_AT)],
        "run_id long, trigger string, start_ds string, end_ds string, rows int, requested_at timestamp",
    )
    outcomes = D.run_scheduled_requests(wh, landed_lines.unionByName(_without_category(spark).withColumn("source_file", F.lit("sales_x.csv"))), requests)
    found = {(r.run_id, str(r.ds)): (r.outcome, r.rows_loaded, r.error) for r in outcomes.collect()}
    assert found == {
        (1, "2026-06-01"): ("failed", 0, "null category"), (2, "2026-06-02"): ("loaded", 2, None), (2, "2026-06-03"): ("failed", 0, None),
    }
    assert wh.filter_day("2026-06-01").count() == before


def test_the_three_tables_can_be_queried_by_name(spark, workdir):
    wh, landed_lines = _loaded(spark, workdir)
    query = "SELECT (SELECT count(*) FROM fact_sales) f, (SELECT sum(orders) FROM agg_daily_sales) a, (SELECT sum(orders) FROM total_daily_sales) t"
    assert tuple(wh.sql(query).first()) == (10, 10, 10)
    D.load_fact(wh, landed_lines.where("order_id != 'b1'"), "2026-06-02")
    assert tuple(wh.sql(query).first()) == (9, 10, 10)
