"""Spark jobs. Each reads its tables, composes operators, writes its outputs and returns a DataFrame.

A job takes a session and the directory containing its Parquet tables. Jobs that write data also take
``output``, the base output directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
