"""Predefined queries for every job and report. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory holds the input tables as ``<name>.parquet``. Jobs that write output use a fresh lake inside the shared
checkpoint directory and read their results back from it. Each module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
