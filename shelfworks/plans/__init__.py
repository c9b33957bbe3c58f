"""Batch jobs, grouped by subject area.

In each package, ``queries`` has the entry points, which take a session and a folder of tables, and
``sql`` has the DuckDB reference queries they are tested against. The other modules implement the
jobs on DataFrames and stores.
"""
