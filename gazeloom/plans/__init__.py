"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
also write tables take ``out_dir``, the root of a :class:`gazeloom.store.Store`, which defaults to
a new directory under ``spark.checkpoint.dir``.
"""
