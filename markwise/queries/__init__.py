"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that run a job write to a new path under the checkpoint directory, which exists for the lifetime of
the application. To persist the output, call the job in `markwise.jobs` or `markwise.streaming` directly.
"""
