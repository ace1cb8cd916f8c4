"""Batch jobs that write tables. Each takes a SparkSession, the input table directory and an ``output`` directory.

If ``output`` is omitted, a job writes to a new directory under ``spark.checkpoint.dir``. Each returns its main result.
"""
