"""Batch jobs.

Each job takes a SparkSession and either a directory of named Parquet tables, a ``FeedConfig`` or
explicit paths, and returns a DataFrame. Each ``*_sql`` module holds DuckDB reference queries for
the matching job module, and the tests compare their results.
"""
