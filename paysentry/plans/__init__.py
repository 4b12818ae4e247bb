"""Predefined jobs that run on a directory of exported tables.

Each job takes a SparkSession, the data directory and any job-specific settings, and returns a
DataFrame. Jobs that write output use a new workspace under `spark.checkpoint.dir`. The `*_sql`
modules contain equivalent DuckDB queries, which the tests use as references.
"""
