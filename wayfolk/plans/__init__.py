"""Batch jobs.

Each job takes a Spark session and the warehouse directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, which the tests use as reference implementations.
"""
