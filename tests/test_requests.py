import datetime as dt

from tillroll.operators.requests import expand_run_requests


def test_expand_reversed_invalid_and_defaults(spark):
    at = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    # Made-up scheduler requests.
    requests = spark.createDataFrame(
        [
            (1, "scheduled", "2026-01-01", "2026-01-01", None, at),
            (2, "backfill", "2026-01-05", "2026-01-03", 400, at),
            (3, "manual", "2026-02-30", "2026-03-01", 400, at),
            (4, "backfill", "2026-01-30", "2026-02-02", 99, at),
            (5, "manual", "01/02/2026", "2026-01-02", 400, at),
        ],
        "run_id bigint, trigger string, start_ds string, end_ds string, rows int, requested_at timestamp",
    )
    out = sorted((r["run_id"], str(r["ds"]), r["rows_per_day"], r["valid"]) for r in expand_run_requests(requests).collect())
    assert out == [
        (1, "2026-01-01", 400, True),
        (4, "2026-01-30", 99, False), (4, "2026-01-31", 99, False),
        (4, "2026-02-01", 99, False), (4, "2026-02-02", 99, False),
    ]
