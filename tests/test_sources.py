"""Delivered CSV files, columnar staging and JDBC round trips."""

import os

import pytest

from fixtures import landed
from tillroll.schemas import RAW_FIELDS
from tillroll.sources import staging as S


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_staging_replaces_one_date_and_scans_ranges(spark, workdir):
    from tillroll.operators.clean import clean_current_sales
    from fixtures import golden

    clean = clean_current_sales(golden(spark))
    S.stage_clean(clean, workdir)
    assert S.parquet_scan(spark, workdir, "2026-06-01", "2026-06-02").count() == 10
    S.parquet_sink(clean.where("order_id = 'a1'"), workdir, "2026-06-01")
    assert S.parquet_scan(spark, workdir, "2026-06-01").count() == 2
    S.parquet_sink(clean.limit(0), workdir, "2026-06-02")
    assert S.parquet_scan(spark, workdir, "2026-06-02").count() == 0
    assert S.parquet_scan(spark, workdir, "2026-06-03", "2026-06-09").count() == 0


HEADER = ",".join(RAW_FIELDS)
