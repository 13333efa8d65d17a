"""Streaming jobs.

Each job takes a streaming DataFrame, so its source can be Kafka, a topic log or a stored table. All
jobs can be stopped at any point and resumed from their checkpoint. As in ``plans``, each module ends
with built-in queries that take ``(spark, data_dir)``.
"""
