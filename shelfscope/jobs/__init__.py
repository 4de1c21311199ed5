"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

A job reads the tables it needs with declared schemas, runs the operators,
writes what the job writes under the session's shared folder, and returns
its result as a DataFrame.  Modules may also hold DuckDB SQL stating what a
job returns, used by the test suite as an independent check.
"""
