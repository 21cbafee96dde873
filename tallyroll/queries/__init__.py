"""Predefined jobs and reports over a data directory that holds the input tables as `<name>.parquet`.

Each is a function of `(spark, data_dir)` that returns a DataFrame. The data directory is read-only: jobs
that write create a new store in the shared scratch directory. The `*_sql` modules define equivalent
DuckDB SQL queries, which the tests use as reference implementations.
"""
