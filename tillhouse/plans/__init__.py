"""Batch jobs, grouped by purpose.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also
take a ``lake_dir``, which defaults to a new lake in the session's shared directory. Job steps are plain DataFrame
transformations, reused by other jobs and the warehouse build.
"""
