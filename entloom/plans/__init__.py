"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables also accept an ``output_dir``. Reuse the same directory to resume or extend a
previous run; if it is omitted, the job starts from scratch in the session's shared directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries that the tests use as a reference.
"""
