"""Predefined reports and job replays over a snapshot folder.

Every query is a function `(spark, folder) -> DataFrame`. The snapshot is read-only: a query that runs a job does so
in a new deployment in the shared folder and returns that job's stored output. Where a query can be expressed in plain
SQL, the matching `_sql` module provides a DuckDB reference implementation, and the tests compare the two.
"""
