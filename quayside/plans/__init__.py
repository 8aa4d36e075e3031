"""Runnable jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a temporary directory kept for the lifetime
of the application. The ``*_sql`` modules compute the same results in DuckDB SQL and serve as reference
implementations for the tests.
"""
