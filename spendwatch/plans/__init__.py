"""Batch jobs and reports.

Each job provides a function that takes DataFrames and threshold parameters, plus a
``(spark, data_dir)`` entry point that runs it on the standard tables in a directory. Each module's
``_sql`` counterpart holds the DuckDB reference queries that the tests compare the jobs against.
"""
