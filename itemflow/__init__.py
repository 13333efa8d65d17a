"""Ingest, maintain, serve and validate catalogs of priced items on Apache Spark.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: readers and writers for tables, topics, files and databases.
* ``plans``: batch jobs.
* ``streaming``: streaming jobs.
"""

__version__ = "0.1.0"
