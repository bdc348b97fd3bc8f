"""Runnable jobs.

A batch job takes a SparkSession and an input directory, and returns its main result. Jobs that write data also take
an ``output`` directory; if it is omitted, they use a scratch directory that lasts for the lifetime of the Spark
application.

Each module has a companion ``<module>_sql`` with DuckDB reference queries for the results that SQL can express. The
tests validate the jobs against those queries.
"""
