"""Batch jobs over the football tables.

Each module defines DataFrame transformations, followed by the jobs built from them. A job takes
a SparkSession and the source table directory and returns a DataFrame. Jobs that write output also
take ``out_dir``, which defaults to a new directory in the session's shared storage.

Each ``*_sql`` module provides DuckDB reference queries for testing the corresponding module.
"""
