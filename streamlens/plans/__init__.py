"""End-to-end jobs, organized by domain.

A *query* takes a SparkSession and a data directory and returns its result as a DataFrame. Queries that write
files also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.

A *streaming job*, whose name ends in ``_job``, takes a SparkSession and its source, output and checkpoint
locations, and returns a ``StreamJob`` that is ready to run. The corresponding query replays a stored
table through that job.
"""
