"""Runnable jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that write results also take ``out_dir``. If it is omitted, they write under ``spark.checkpoint.dir``.

Each ``<module>_sql`` holds DuckDB reference queries for the jobs in ``<module>``. The queries are written for
clarity rather than scale, and the tests compare job output against them.
"""
