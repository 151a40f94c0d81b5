"""Batch jobs, organized into one package per domain.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each package's ``sql`` module has equivalent DuckDB queries that give the tests their expected results.
"""
