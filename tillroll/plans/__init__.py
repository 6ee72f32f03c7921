"""Warehouse jobs: loading days, refreshing rollups, the daily run, range
backfills (resumable), rebuilding rollups and running scheduler requests."""
