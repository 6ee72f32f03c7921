"""Command line for the warehouse jobs.

    python -m tillroll.cli seed --start 2026-06-01 --end 2026-06-07 --rows 400 \\
        --lists /data/lists --out /data/raw
    python -m tillroll.cli load-csv --inbox /data/raw --landed /data/landed --warehouse /data/wh
    python -m tillroll.cli catch-up --landed /data/landed --warehouse /data/wh
    python -m tillroll.cli report --warehouse /data/wh [--sql "SELECT ..."]
    python -m tillroll.cli run-day --landed /data/landed --warehouse /data/wh --ds 2026-03-20
    python -m tillroll.cli backfill --landed /data/landed --warehouse /data/wh \\
        --start 2026-01-01 --end 2026-06-30 [--chunk-days 31]

--landed is the landing table that load-csv fills; --inbox a folder of delivered CSV
files, of which load-csv loads the new ones. Each run of seed is a delivery of its own,
which replaces earlier files of its dates when it is loaded. --lists holds product_catalog.parquet and
sales_regions.parquet. The Spark session comes from the environment
(spark-submit or a local default).
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)

    seed = sub.add_parser("seed", help="write dirty raw CSV files, one per date")
    seed.add_argument("--start", required=True)
    seed.add_argument("--end", required=True)
    seed.add_argument("--rows", type=int, default=400)
    seed.add_argument("--seed", type=int, default=None)
    seed.add_argument("--lists", required=True)
    seed.add_argument("--out", required=True)

    load = sub.add_parser("load-csv", help="take new CSV files in and load the days they touch")
    load.add_argument("--inbox", required=True)
    load.add_argument("--landed", required=True)
    load.add_argument("--warehouse", required=True)

    due = sub.add_parser("catch-up", help="load the days that are missing or out of date")
    due.add_argument("--landed", required=True)
    due.add_argument("--warehouse", required=True)

    report = sub.add_parser("report", help="print the report datasets, or a query's result")
    report.add_argument("--warehouse", required=True)
    report.add_argument("--sql", default=None, help="a query over fact_sales, agg_daily_sales and total_daily_sales")

    day = sub.add_parser("run-day", help="load one day into the warehouse")
    day.add_argument("--landed", required=True)
    day.add_argument("--warehouse", required=True)
    day.add_argument("--ds", required=True)
    day.add_argument("--drop-gate", action="store_true", help="also fail when revenue fell by more than half")

    fill = sub.add_parser("backfill", help="load a range of days into the warehouse")
    fill.add_argument("--landed", required=True)
    fill.add_argument("--warehouse", required=True)
    fill.add_argument("--start", required=True)
    fill.add_argument("--end", required=True)
    fill.add_argument("--chunk-days", type=int, default=None,
                      help="load in resumable chunks of this many days")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()

    from tillroll.operators.reports import build_report
    from tillroll.plans import daily
    from tillroll.plans.deliveries import catch_up, load_csv_deliveries
    from tillroll.sources.landing import Landing
    from tillroll.sources.warehouse import Warehouse

    if args.command == "seed":
        from tillroll.plans.seed import seed_raw_files
        from tillroll.sources.csv import delivery_folder

        catalog = spark.read.parquet(f"{args.lists}/product_catalog.parquet")
        regions = spark.read.parquet(f"{args.lists}/sales_regions.parquet")
        out = delivery_folder(args.out, datetime.now(timezone.utc))
        seed_raw_files(catalog, regions, args.start, args.end, out, args.rows, args.seed)
    elif args.command == "load-csv":
        files = load_csv_deliveries(args.inbox, Landing(spark, args.landed), Warehouse(spark, args.warehouse))
        print(f"{files} new files loaded")
    elif args.command == "catch-up":
        catch_up(Landing(spark, args.landed), Warehouse(spark, args.warehouse)).orderBy("order_date").show(1_000, truncate=False)
    elif args.command == "report":
        wh = Warehouse(spark, args.warehouse)
        (wh.sql(args.sql) if args.sql else build_report(wh.agg_daily(), wh.fact())).show(1_000, truncate=False)
    elif args.command == "run-day":
        rows = daily.run_day(
            Warehouse(spark, args.warehouse), Landing(spark, args.landed), args.ds, drop_gate=args.drop_gate
        ).count()
        print(f"{args.ds}: {rows} rows loaded")
    else:
        wh = Warehouse(spark, args.warehouse)
        landed = Landing(spark, args.landed)
        if args.chunk_days:
            done = daily.resumable_backfill(wh, landed, args.start, args.end, chunk_days=args.chunk_days)
            print("backfill complete" if done else "backfill stopped; run again to resume")
        else:
            daily.backfill_range(wh, landed, args.start, args.end).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
