"""Runnable reports and jobs.

Each takes ``(spark, data_dir)`` plus optional settings and returns a DataFrame. Jobs that write output also
accept ``store_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds DuckDB reference queries for the corresponding Spark module, and the tests compare their results.
"""
