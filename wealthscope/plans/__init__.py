"""Runnable jobs and queries.

Every function here takes a ``SparkSession`` and the folder that holds the
bank's tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs
that write take their output folders from ``spark.checkpoint.dir``.
"""
