"""Batch jobs that write tables.

A job takes a Spark session, a data location and an output directory, and returns a DataFrame read
back from its output. It writes only to subdirectories named after its tables. If no output is
given, it does a trial run in a new scratch directory under ``spark.checkpoint.dir``.
"""
