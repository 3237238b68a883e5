"""The shop's data pipelines.

Each module contains up to three layers:

- transformations, which take DataFrames and return a DataFrame;
- jobs, which take a `Workspace`, validate their input, and write tables and reports;
- queries, which take `(spark, data_dir)` and return a result. A query that wraps a job runs it
  in a scratch workspace, so `data_dir` is never modified.

Each package's `sql` module provides a reference implementation in plain DuckDB SQL; the tests compare the two.
"""
