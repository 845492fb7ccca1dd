"""Predefined queries. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Queries use a fixed as-of date, so results are deterministic for the same inputs. Those that write
tables use an isolated scratch lake under ``spark.checkpoint.dir``. The ``sql`` package holds DuckDB
reference implementations of the exact (non-approximate) queries, which the tests compare against.
"""
