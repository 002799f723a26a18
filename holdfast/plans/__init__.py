"""Batch jobs.

Every job takes a SparkSession and the input table directory and returns its main result. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
