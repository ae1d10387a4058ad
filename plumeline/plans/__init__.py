"""Batch jobs, one package per subject area.

In each package, `queries` runs the jobs on the tables in a data directory, and `sql/` contains the
DuckDB reference queries that the tests compare their results against.
"""
