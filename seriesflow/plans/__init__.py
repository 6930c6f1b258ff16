"""Spark jobs, grouped by input feed.

A job is a function that takes `(spark, data_dir)`, reads the landed feeds in that directory and
returns its result. Jobs that write tables also take a `warehouse`, which defaults to a new one in
the cluster's shared directory. Jobs are composed of transforms that take and return DataFrames.
"""
