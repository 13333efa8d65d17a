"""Batch jobs.

Each module defines its jobs, which take DataFrames and tables, followed by predefined queries. Each
query takes ``(spark, data_dir)``, runs a job on the tables in that directory, writes its outputs to a
new namespace and returns the result.
"""
