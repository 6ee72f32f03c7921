"""Structured Streaming jobs over arriving deliveries: landing them, keeping
the fact table and rollups current, and the daily rollup on its own."""
