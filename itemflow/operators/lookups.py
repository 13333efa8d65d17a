"""Resolve a log of lookup requests in bulk with a single join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.operators.keyed import first_per_key, lookup
from itemflow.schemas import ITEM_FIELDS


def find_by_id(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return each request's ``seq`` and ``path_id`` with status 'found' and the item, or 'not_found'."""
    return _resolve_lookups(
        requests, "path_id", items.withColumn("path_id", F.col("item_id"))
    )


def find_by_name(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Look up items like ``find_by_id``, but by exact ``path_name``. Duplicate names resolve to the lowest id."""
    deduplicated = first_per_key(items, ["item_name"], ["item_id"])
    return _resolve_lookups(
        requests, "path_name", deduplicated.withColumn("path_name", F.col("item_name"))
    )


def _resolve_lookups(requests: DataFrame, join_key: str, items: DataFrame) -> DataFrame:
    joined = lookup(requests.select("seq", join_key), items, [join_key], ["seq"])
    status = F.when(F.col("item_id").isNull(), "not_found").otherwise("found")
    return joined.select("seq", join_key, status.alias("status"), *ITEM_FIELDS)
