"""Handwritten landed lines covering each cleaning rule, and helpers to
build DataFrames from them. All names, ids and values are made up for the
tests."""

from __future__ import annotations

import datetime as _dt

from tillroll.schemas import LANDED_SCHEMA, RAW_FIELDS

LANDED_AT = _dt.datetime(2026, 6, 2, 6, 0, tzinfo=_dt.timezone.utc)

# order_id, order_date, customer_id, customer_name, region, category, product, quantity, unit_price, discount
DAY1 = [
    ("a1", "2026-06-01", "1000", "Ada One", "North", "Home", "Lamp", "2", "10.00", "0"),
    ("a1", "2026-06-01", "1000", "Ada One", "North", "Home", "Lamp", "2", "10.00", "0"),
    ("a1", "2026-06-01", "1000", "Ada One", "North", "Home", "Lamp", "3", "10.00", "0"),
    ("a2", "2026-06-01", "1001", "Bo Two", "", "Office", "Folder", "1", "100.00", "0.1"),
    ("a2", "2026-06-01", "1001", "Bo Two", "Unknown", "Office", "Folder", "1", "100.00", "0.1"),
    ("a3", "2026-06-01", "1002", "Cy Three", "West", "Home", "Vase", "0", "15.00", "0"),
    ("a4", "2026-06-01", "1002", "Cy Three", "West", "Home", "Vase", "-1", "15.00", "0"),
    ("a5", "2026-06-01", "1003", "Di Four", "West", "Home", "Vase", "1", "", "0"),
    ("a6", "2026-06-01", "1003", "Di Four", "West", "Home", "Vase", "1", "12d", "0"),
    ("a7", "2026-06-01", "1004", 'Five, "Ed"', "South", "Electronics", "Monitor", "4", "250.00", ""),
    ("a8", "2026-06-01", "1005", "Flo Six", "East", "Electronics", "Monitor", "8", "200.00", "0.2"),
    ("a9", "2026-06-01", "1006", "Gus Seven", "North", "Home", "Mug", "1", "5.25", "0.5"),
    ("a10", "2026-06-01", "1007", "Hal Eight", "NA", "Sports", "Gloves", "1", "20.00", "oops"),
    ("a11", "2026-06-01", "1008", "Ivy Nine", "West", "Home", "Vase", "NaN", "15.00", "0"),
]

DAY2 = [
    ("b1", "2026-06-02", "1000", "Ada One", "North", "Home", "Lamp", "5", "10.00", "0.05"),
    ("b2", "2026-06-02", "1009", "Jo Ten", "West", "Sports", "Gloves", "2", "20.00", "0.15"),
]


def landed(spark, rows, source_file="sales_2026-06-01_f000.csv", landed_at=LANDED_AT):
    """Landed lines from ten-field tuples, all in one delivery."""
    return spark.createDataFrame([tuple(r) + (source_file, landed_at) for r in rows], LANDED_SCHEMA)


def golden(spark):
    return landed(spark, DAY1).unionByName(
        landed(spark, DAY2, "sales_2026-06-02_f000.csv", LANDED_AT + _dt.timedelta(days=1))
    )


def raw_row(**fields):
    base = dict(zip(RAW_FIELDS, DAY2[0]))
    base.update(fields)
    return tuple(base[c] for c in RAW_FIELDS)
