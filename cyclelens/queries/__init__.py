"""Predefined analytical queries. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the plant's tables as ``<name>.parquet``. Queries that run a job write to a new
directory in shared storage and read the result back. The ``*_sql`` modules provide equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
