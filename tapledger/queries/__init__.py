"""Predefined queries over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
use a fresh sandbox under ``spark.checkpoint.dir`` and return the job's persisted output. A
``*_SQL`` constant next to a function is the equivalent DuckDB query; the tests compare the two.
"""
