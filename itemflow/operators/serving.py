"""Serving table transforms, reconciliation and change detection between item tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.amounts import PRICE_THRESHOLD, is_expensive
from itemflow.functions.text import labels
from itemflow.operators.keyed import null_distinct_grouping_key, last_per_key
from itemflow.operators.records import decode_messages
from itemflow.schemas import ITEM_FIELDS, MESSAGE_ID_COLUMNS, MESSAGE_ORDER_COLUMNS

VALUE_FIELDS = ITEM_FIELDS[1:]


def filter_expensive_versions(
    messages: DataFrame, threshold: float = PRICE_THRESHOLD
) -> DataFrame:
    """Return the item fields and position of messages priced above ``threshold`` (batch or streaming)."""
    return (
        decode_messages(messages)
        .filter(is_expensive(threshold))
        .select(*ITEM_FIELDS, *MESSAGE_ID_COLUMNS)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each item. Rows with a null ``item_id`` are deduplicated by message id."""
    return last_per_key(
        versions,
        null_distinct_grouping_key("item_id", MESSAGE_ID_COLUMNS),
        MESSAGE_ORDER_COLUMNS,
    )


def reconcile(
    catalog_df: DataFrame, serving_df: DataFrame, threshold: float = PRICE_THRESHOLD
) -> DataFrame:
    """Return the reconciliation ``status``, ``differing`` fields and catalog row for each id in either table."""
    is_eligible = F.col("listed.price") > float(threshold)
    differing_fields = _differing_fields("listed", "served")
    status = (
        F.when(F.col("listed").isNull(), "orphan")
        .when(
            F.col("served").isNull(),
            F.when(is_eligible, "missing").otherwise("not_due"),
        )
        .when(~is_eligible, "no_longer_due")
        .when(differing_fields != "", "differs")
        .otherwise("equal")
    )
    joined_df = _pack_values(catalog_df, "listed").join(
        _pack_values(serving_df, "served"), "item_id", "full"
    )
    return joined_df.withColumn("status", status).select(
        "item_id",
        "status",
        F.col("listed.price").alias("catalog_price"),
        F.col("served.price").alias("served_price"),
        F.when(F.col("status") == "differs", differing_fields).alias("differing"),
        "listed.*",
    )


def compute_net_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``before_df`` into ``after_df``.

    Deletes contain the old row's values; inserts and updates contain the new values.
    """
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(_differing_fields("old", "new") != "", "update")
    )
    return (
        _pack_values(before_df, "old")
        .join(_pack_values(after_df, "new"), "item_id", "full")
        .withColumns({"change_kind": change_kind, "shown": F.coalesce("new", "old")})
        .filter("change_kind IS NOT NULL")
        .select(
            "item_id", "change_kind", "shown.*", F.col("old.price").alias("old_price")
        )
    )


def _pack_values(items: DataFrame, alias: str) -> DataFrame:
    return items.select("item_id", F.struct(*VALUE_FIELDS).alias(alias))


def _differing_fields(left: str, right: str) -> Column:
    return labels(
        {
            name: F.expr(f"{left}.{name} IS DISTINCT FROM {right}.{name}")
            for name in VALUE_FIELDS
        }
    )
