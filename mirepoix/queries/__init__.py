"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``. To keep the output tables, call the job
in :mod:`mirepoix.plans` or :mod:`mirepoix.streaming` with your own output path.
"""
