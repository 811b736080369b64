"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take ``out_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the corresponding jobs in DuckDB SQL,
which the tests use as an independent reference.
"""
