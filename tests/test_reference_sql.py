"""Each job compared with its reference SQL, on the small tables and on the
odd copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import diff, duck
from tillroll import jobs, jobs_sql

# Jobs that only read and compute; the writing jobs are covered elsewhere.
READ_ONLY = [
    "latest_deliveries", "fill_region", "coerce_numeric", "default_discount", "filter_priced",
    "filter_positive_quantity", "net_revenue", "parse_order_date", "clean_sales", "daily_sales_from_raw",
    "cleaning_loss_by_file", "raw_defect_profile", "duplicate_line_groups", "order_id_reuse", "late_lines",
    "rows_loaded_per_day", "approx_top_products", "filter_day", "agg_daily_sales", "total_daily_sales",
    "agg_monthly_sales", "revenue_trend", "revenue_by_region", "revenue_by_category", "headline_totals",
    "top_products_by_quantity", "top_products_by_revenue", "build_report", "adhoc_analysis",
    "quarantine_lines", "revenue_restatements", "customer_retention", "delivery_timeliness", "check_constraints",
    "read_fact", "read_aggregate", "check_report_input", "revenue_drop_gate", "flag_high_value_lines", "expand_run_requests",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_small_tables(spark, small_tables, name):
    got = getattr(jobs, name)(spark, small_tables).collect()
    expected = duck(small_tables).execute(getattr(jobs_sql, name.upper())).fetchall()
    assert diff(got, expected) is None


@pytest.mark.parametrize("name", ["cleaning_loss_by_file", "duplicate_line_groups", "order_id_reuse",
                                  "raw_defect_profile", "net_revenue", "total_daily_sales", "agg_monthly_sales",
                                  "top_products_by_quantity", "top_products_by_revenue", "flag_high_value_lines",
                                  "expand_run_requests", "quarantine_lines", "customer_retention"])
def test_odd_tables(spark, odd_tables, name):
    got = getattr(jobs, name)(spark, odd_tables).collect()
    expected = duck(odd_tables).execute(getattr(jobs_sql, name.upper())).fetchall()
    assert diff(got, expected) is None


@pytest.mark.parametrize("name,reason", [
    ("clean_sales", "order_date"), ("daily_sales_from_raw", "order_date|category"),
    ("agg_daily_sales", "category"), ("build_report", "category"),
])
def test_odd_tables_fail_loudly(spark, odd_tables, name, reason):
    # The odd copy has kept lines (priced, positive quantity) with no usable
    # order date, and fact rows with a null category; cleaning and the daily
    # rollup must fail rather than drop or misfile them.
    with pytest.raises(Exception, match=reason):
        getattr(jobs, name)(spark, odd_tables).collect()


def test_ordered_reports_keep_their_order(spark, small_tables):
    trend = [r["order_date"] for r in jobs.revenue_trend(spark, small_tables).collect()]
    assert trend == sorted(trend)
    regions = [(r["revenue"], r["region"]) for r in jobs.revenue_by_region(spark, small_tables).collect()]
    assert regions == sorted(regions)


def test_dedup_removes_exactly_the_copies(spark, small_tables):
    current = jobs.latest_deliveries(spark, small_tables).count()
    deduped = jobs.dedup_exact(spark, small_tables).count()
    groups = jobs.duplicate_line_groups(spark, small_tables).collect()
    assert sum(r["copies"] for r in groups) - len(groups) == current - deduped
