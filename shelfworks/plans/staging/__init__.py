"""Staging table jobs: profiling, estimates, compaction and price history."""
