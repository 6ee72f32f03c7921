"""DataFrame-to-DataFrame operators of the warehouse: cleaning, conforming,
rollups, reports, quality checks, profiling views and data generation."""
