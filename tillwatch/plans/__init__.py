"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is a directory
of ``<table>.parquet`` tables or a warehouse root, and is never modified. Jobs that persist data
write it under ``work_dir``, which defaults to a new subdirectory of the cluster's shared directory.

Each ``*_sql`` module holds the DuckDB reference queries that the tests use to verify the corresponding jobs.
"""
