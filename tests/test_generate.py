"""Generated data: exact counts, value domains, defect rates within four
binomial standard deviations, and independence from partitioning."""

import math

from pyspark.sql import functions as F

from tillroll.operators import generate as G
from tillroll.plans.seed import dirty_lines


def _lists(spark, small_tables):
    return (spark.read.parquet(f"{small_tables}/product_catalog.parquet"),
            spark.read.parquet(f"{small_tables}/sales_regions.parquet"))


def _within(count, n, p):
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_generate_counts_domains_and_rates(spark, small_tables):
    catalog, regions = _lists(spark, small_tables)
    lines = G.generate_sales(catalog, regions, "2026-06-01", "2026-06-07", rows=400)
    rows = lines.collect()
    assert len(rows) == 2800
    assert len({r["order_id"] for r in rows}) == 2800
    assert all(r["order_id"][14] == "4" and r["order_id"][19] in "89ab" for r in rows)
    per_day = {}
    for r in rows:
        per_day[r["order_date"]] = per_day.get(r["order_date"], 0) + 1
    assert set(per_day.values()) == {400} and len(per_day) == 7
    assert all(1000 <= int(r["customer_id"]) <= 1200 for r in rows)
    assert all(1 <= int(r["quantity"]) <= 8 for r in rows)
    assert all(5 <= float(r["unit_price"]) <= 500 for r in rows)
    pairs = {(r["category"], r["product"]) for r in catalog.collect()}
    assert all((r["category"], r["product"]) in pairs for r in rows)
    zero = sum(r["discount"] == "0" for r in rows)
    assert _within(zero, 2800, 3 / 7)


def test_generate_is_independent_of_partitioning_and_reversed_is_empty(spark, small_tables):
    catalog, regions = _lists(spark, small_tables)
    a = G.generate_sales(catalog, regions, "2026-06-01", "2026-06-03", rows=150, seed=7)
    b = G.generate_sales(catalog.repartition(5), regions.repartition(3), "2026-06-01", "2026-06-03", rows=150, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.repartition(7).collect()))
    assert G.generate_sales(catalog, regions, "2026-06-03", "2026-06-01").count() == 0


def test_defect_rates_and_no_other_change(spark, small_tables):
    catalog, regions = _lists(spark, small_tables)
    clean = G.generate_sales(catalog, regions, "2026-06-01", "2026-06-20", rows=400)
    dirty = G.inject_defects(clean, seed=3)
    n = dirty.count()
    assert n == 8000 and dirty.join(clean, "order_id", "left_anti").count() == 0
    d = dirty.agg(
        F.count_if(F.col("region") == "").alias("region"),
        F.count_if(F.col("unit_price") == "").alias("price"),
        F.count_if(F.col("quantity") == "0").alias("zero"),
        F.count_if(F.col("quantity") == "-1").alias("minus"),
    ).first()
    assert _within(d["region"], n, 0.05) and _within(d["price"], n, 0.03)
    assert _within(d["zero"], n, 0.05) and _within(d["minus"], n, 0.05)
    same = clean.select("order_id", "customer_name", "product", "discount").exceptAll(
        dirty.select("order_id", "customer_name", "product", "discount"))
    assert same.count() == 0


def test_duplicates_per_file(spark, small_tables):
    catalog, regions = _lists(spark, small_tables)
    lines = dirty_lines(catalog, regions, "2026-06-01", "2026-06-03", rows=120)
    counts = {r["source_file"]: r["count"] for r in lines.groupBy("source_file").count().collect()}
    assert counts == {f"sales_2026-06-0{d}.csv": 122 for d in (1, 2, 3)}
    copies = lines.groupBy(*lines.columns).count().where("count > 1").collect()
    assert len(copies) == 6 and all(r["count"] == 2 for r in copies)
    again = dirty_lines(catalog, regions, "2026-06-01", "2026-06-03", rows=120)
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, again.collect()))


def test_copies_are_spread_among_the_lines(spark):
    lines = spark.createDataFrame(
        [tuple([str(i)] + ["x"] * 9 + ["one.csv"]) for i in range(500)], ", ".join(f"{c} string" for c in G.RAW_FIELDS + ["source_file"])
    )
    seen, places = set(), []
    for place, row in enumerate(G.inject_duplicates(lines).collect()):
        if row in seen:
            places.append(place)
        seen.add(row)
    assert len(places) == 10 and min(places) < 400


def test_a_file_of_many_copies_still_gets_all_its_copies(spark):
    lines = spark.createDataFrame(
        [tuple([str(i % 30)] + ["x"] * 9 + ["one.csv"]) for i in range(1_500)], ", ".join(f"{c} string" for c in G.RAW_FIELDS + ["source_file"])
    )
    counts = G.inject_duplicates(lines).groupBy("order_id").count().collect()
    assert sorted(r["count"] for r in counts) == [51] * 30
