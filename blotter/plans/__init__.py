"""Spark jobs, organized by subject area.

Each job is a function of DataFrames or tables, paired with a `(spark, data_dir)` entry point that
runs it on a dataset directory and returns the result. Any writes go to a new directory under
`spark.checkpoint.dir`; the input dataset is never modified.
"""
