"""Predefined queries over a data directory containing the standard tables as ``NAME.parquet``.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. A plan backed by
a job that writes files runs the full job, with a new scratch directory as its output.
"""
