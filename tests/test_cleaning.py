from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import golden, landed, raw_row
from tillroll.operators import clean as C
from tillroll.operators import reports as R
from tillroll.operators.conform import conform_fact
from tillroll.operators.rollups import agg_daily_sales, total_daily_sales


def _clean(spark):
    return C.clean_current_sales(golden(spark))


def test_golden_clean_lines(spark):
    rows = _clean(spark).collect()
    assert len(rows) == 10
    revenue = sorted((r["order_id"], r["region"], r["revenue"]) for r in rows)
    assert revenue == sorted([
        ("a1", "North", 20.0), ("a1", "North", 30.0),
        ("a2", "Unknown", 90.0), ("a2", "Unknown", 90.0),
        ("a7", "South", 1000.0), ("a8", "East", 1280.0),
        ("a9", "North", 2.62), ("a10", "Unknown", 20.0),
        ("b1", "North", 47.5), ("b2", "West", 34.0),
    ])
    a7 = [r for r in rows if r["order_id"] == "a7"][0]
    assert a7["customer_name"] == 'Five, "Ed"' and a7["discount"] == 0.0


def test_golden_daily_aggregate(spark):
    agg = agg_daily_sales(conform_fact(_clean(spark))).collect()
    got = sorted((str(r["order_date"]), r["region"], r["category"], r["orders"], r["units"], r["revenue"]) for r in agg)
    assert got == [
        ("2026-06-01", "East", "Electronics", 1, 8, Decimal("1280.00")),
        ("2026-06-01", "North", "Home", 3, 6, Decimal("52.62")),
        ("2026-06-01", "South", "Electronics", 1, 4, Decimal("1000.00")),
        ("2026-06-01", "Unknown", "Office", 2, 2, Decimal("180.00")),
        ("2026-06-01", "Unknown", "Sports", 1, 1, Decimal("20.00")),
        ("2026-06-02", "North", "Home", 1, 5, Decimal("47.50")),
        ("2026-06-02", "West", "Sports", 1, 2, Decimal("34.00")),
    ]


def test_golden_reports(spark):
    fact = conform_fact(_clean(spark))
    agg = agg_daily_sales(fact)
    assert [(str(r[0]), r[1]) for r in R.revenue_trend(agg).collect()] == [
        ("2026-06-01", Decimal("2532.62")), ("2026-06-02", Decimal("81.50"))]
    assert [tuple(r) for r in R.revenue_by_region(agg).collect()] == [
        ("West", Decimal("34.00")), ("North", Decimal("100.12")), ("Unknown", Decimal("200.00")),
        ("South", Decimal("1000.00")), ("East", Decimal("1280.00"))]
    assert [tuple(r) for r in R.revenue_by_category(agg).collect()] == [
        ("Sports", Decimal("54.00")), ("Home", Decimal("100.12")), ("Office", Decimal("180.00")),
        ("Electronics", Decimal("2280.00"))]
    head = R.headline_totals(agg).first()
    assert (head["total_revenue"], head["days_loaded"], head["total_text"]) == (Decimal("2614.12"), 2, "2,614.12")
    assert [tuple(r) for r in R.top_products_by_quantity(fact).collect()] == [
        ("Monitor", 12), ("Lamp", 10), ("Gloves", 3), ("Folder", 2), ("Mug", 1)]
    assert [(r[0], r[1]) for r in R.top_products_by_revenue(fact).collect()] == [
        ("Monitor", Decimal("2280.00")), ("Folder", Decimal("180.00")), ("Lamp", Decimal("97.50")),
        ("Gloves", Decimal("54.00")), ("Mug", Decimal("2.62"))]
    total = total_daily_sales(fact).where("region = 'Unknown'").collect()
    assert [(r["orders"], r["units"], r["revenue"]) for r in total] == [(3, 3, Decimal("200.00"))]


def test_number_parsing(spark):
    texts = ["2.5", "-1", "1.2e+02", ".1", " 4", "+4", "4.", "inf", "NaN", "12d", "$45.00", "1,000", "45,10", "two", "", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "quantity string").withColumn("unit_price", F.lit("1")).withColumn("discount", F.lit("x"))
    got = [r["quantity"] for r in C.coerce_numeric(df).collect()]
    assert got == [2.5, -1.0, 120.0, 0.1, 4.0, 4.0, 4.0, None, None, None, None, None, None, None, None, None, 1000.0]


def test_dedup_compares_numbers_by_value_and_missing_as_equal(spark):
    rows = [
        raw_row(order_id="x", unit_price="12.5", quantity=" 4", region="NA"),
        raw_row(order_id="x", unit_price="12.50", quantity="4", region=None),
        raw_row(order_id="x", unit_price="12.50", quantity="4", region=""),
        raw_row(order_id="x", unit_price="12.5x", quantity="4", region=""),
        raw_row(order_id="y", unit_price="-0", quantity="4", region=""),
        raw_row(order_id="y", unit_price="0", quantity="4", region=""),
    ]
    out = C.dedup_exact(landed(spark, rows)).collect()
    assert len(out) == 3
    assert all(r["region"] is None for r in out)


def test_odd_rows_fractional_quantity_negative_price_and_bad_dates(spark):
    rows = [
        raw_row(order_id="f", quantity="2.5", unit_price="-10"),
        raw_row(order_id="g", quantity="3.49", order_date="2026-06-02T10:22:00"),
        raw_row(order_id="h", quantity="0", order_date="2026-02-30"),
        raw_row(order_id="i", unit_price="abc", order_date="yesterday"),
        raw_row(order_id="j", customer_id="1234.0", discount="1.5"),
        raw_row(order_id="k", customer_id=" ", product=None),
    ]
    clean = C.clean_current_sales(landed(spark, rows))
    fact = {r["order_id"]: r for r in conform_fact(clean).collect()}
    assert set(fact) == {"f", "g", "j", "k"}
    assert fact["f"]["quantity"] == 3 and fact["f"]["unit_price"] == Decimal("-10.00")
    assert fact["f"]["revenue"] == Decimal("-23.75")
    assert fact["g"]["quantity"] == 3 and str(fact["g"]["order_date"]) == "2026-06-02"
    assert fact["j"]["customer_id"] == 1234 and fact["j"]["discount"] == Decimal("1.50")
    assert fact["k"]["customer_id"] is None and fact["k"]["product"] is None


def test_kept_line_with_bad_date_fails(spark):
    rows = [raw_row(order_id="z", order_date="03/14/2026")]
    with pytest.raises(Exception, match="order_date"):
        C.clean_current_sales(landed(spark, rows)).collect()


def test_null_category_fails_the_rollup(spark):
    rows = [raw_row(order_id="n", category=None)]
    with pytest.raises(Exception, match="category"):
        agg_daily_sales(conform_fact(C.clean_current_sales(landed(spark, rows)))).collect()


def test_redelivery_replaces_earlier_delivery(spark):
    import datetime as dt

    first = landed(spark, [raw_row(order_id="p"), raw_row(order_id="q")], "sales_2026-06-02_f001.csv")
    later = landed(spark, [raw_row(order_id="p", quantity="7")], "sales_2026-06-02_f001.csv",
                   first.first()["landed_at"] + dt.timedelta(days=3))
    current = C.latest_deliveries(first.unionByName(later)).collect()
    assert [(r["order_id"], r["quantity"]) for r in current] == [("p", "7")]


def test_top_products_tie_at_rank_ten_and_null_product(spark):
    fact_rows = [(f"p{i:02d}", 10 if i >= 9 else 20 - i) for i in range(12)] + [(None, 100)]
    fact = spark.createDataFrame(fact_rows, "product string, quantity int").withColumn("revenue", F.lit(1).cast("decimal(12,2)"))
    top = [r["product"] for r in R.top_products_by_quantity(fact).collect()]
    assert top == ["p00", "p01", "p02", "p03", "p04", "p05", "p06", "p07", "p08", "p09"]
    by_rev = [r["product"] for r in R.top_products_by_revenue(fact).collect()]
    assert by_rev[-1] is None or None not in by_rev[:9]


def test_revenue_drop_gate(spark):
    import datetime as dt

    # A made-up daily aggregate: day 2 halves exactly, day 3 drops below half,
    # day 5 follows a missing day.
    rows = [(dt.date(2026, 6, d), "R", "C", 1, 1, Decimal(v)) for d, v in [(1, "100.00"), (2, "50.00"), (3, "24.99"), (5, "1.00")]]
    agg = spark.createDataFrame(rows, "order_date date, region string, category string, orders long, units long, revenue decimal(22,2)")
    gate = {str(r["order_date"]): (r["previous_revenue"], r["dropped"]) for r in R.revenue_drop_gate(agg).collect()}
    assert gate == {"2026-06-01": (None, False), "2026-06-02": (Decimal("100.00"), False),
                    "2026-06-03": (Decimal("50.00"), True), "2026-06-05": (None, False)}
    R.fail_dropped_day(R.revenue_drop_gate(agg), "2026-06-02")
    with pytest.raises(ValueError, match="dropped"):
        R.fail_dropped_day(R.revenue_drop_gate(agg), "2026-06-03")


def test_empty_aggregate_fails_the_report_and_notices_ad_hoc(spark):
    from tillroll.schemas import AGG_DAILY_SCHEMA, FACT_SCHEMA

    agg = spark.createDataFrame([], AGG_DAILY_SCHEMA)
    fact = spark.createDataFrame([], FACT_SCHEMA)
    with pytest.raises(R.EmptyAggregateError):
        R.build_report(agg, fact)
    notices = []
    assert R.adhoc_analysis(agg, fact, notice=notices.append).count() == 0
    assert len(notices) == 1
    assert R.aggregate_rows(agg).first().asDict() == {"aggregate_rows": 0, "empty": True}
