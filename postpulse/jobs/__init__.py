"""Runnable jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that persist their result write under ``output_dir``, which defaults to a new directory in
the session's ``spark.checkpoint.dir``. Each module's companion ``<module>_sql`` contains DuckDB
reference queries, which the tests use to verify the job results.
"""
