"""Backfill, upsert, export and reconciliation jobs for the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import union_by_name
from itemflow.functions.amounts import PRICE_THRESHOLD, is_expensive
from itemflow.operators.serving import (
    VALUE_FIELDS,
    filter_expensive_versions,
    get_latest_versions,
    reconcile,
)
from itemflow.schemas import ITEM_SCHEMA, select_fields
from itemflow.sources.exports import JsonExport
from itemflow.sources.inputs import read_input, create_initial_serving_table
from itemflow.sources.keyed_table import DELETED_COLUMN
from itemflow.sources.namespace import Namespace
from itemflow.sources.stores import ServingTable
from itemflow.sources.tables import Table, split_write


def backfill(
    messages: DataFrame, serving_table: ServingTable, threshold: float = PRICE_THRESHOLD
) -> None:
    """Overwrite the serving table with each item's latest version priced above the threshold.

    The price filter runs before deduplication, so an item repriced from 900 to 100 is served at 900.
    Above-threshold messages without an item id are quarantined.
    """
    latest_versions = get_latest_versions(
        filter_expensive_versions(messages, threshold)
    )
    quarantine = serving_table.companion("keyless_messages")
    split_write(
        latest_versions,
        F.col("item_id").isNull(),
        quarantine,
        serving_table,
        replace=True,
    )


def upsert_batch(items: DataFrame, serving_table: ServingTable) -> DataFrame:
    """Upsert ``items`` and return the table with ``write_kind`` set to 'added', 'replaced' or 'kept'."""
    existing_ids = serving_table.items().selectExpr(
        "item_id", "'replaced' AS write_kind"
    )
    serving_table.upsert(items)
    upserted_ids = (
        items.select("item_id")
        .distinct()
        .join(existing_ids, "item_id", "left")
        .fillna({"write_kind": "added"})
    )
    return (
        serving_table.items()
        .join(upserted_ids, "item_id", "left")
        .fillna({"write_kind": "kept"})
    )


def export_table(namespace: Namespace, table_name: str, path: str) -> JsonExport:
    """Export a serving table as JSON item files, overwriting any previous export at ``path``."""
    return JsonExport(namespace.spark, path).replace(
        ServingTable(namespace, table_name).items()
    )


def plan_repairs(differences: DataFrame, namespace: Namespace) -> tuple[Table, Table]:
    """Write the rows to upsert and the ids to delete, based on the output of ``reconcile``."""
    upserts = namespace.table("rows_to_upsert", ITEM_SCHEMA)
    deletes = namespace.table("ids_to_delete", select_fields(ITEM_SCHEMA, "item_id"))
    mismatches = differences.filter("status NOT IN ('equal', 'not_due')")
    split_write(
        mismatches,
        F.col("status").isin("missing", "differs"),
        upserts,
        deletes,
        replace=True,
    )
    return upserts, deletes


def repair(
    catalog: DataFrame, serving_table: ServingTable, threshold: float = PRICE_THRESHOLD
) -> None:
    """Sync the serving table with the catalog in a single write.

    The topic carries neither deletes nor direct updates, and the consumer ignores price cuts below
    the threshold, so without this job the two tables drift apart.
    """
    upserts, deletes = plan_repairs(
        reconcile(catalog, serving_table.items(), threshold), serving_table.space
    )
    changes = union_by_name(
        upserts.read(), deletes.read().withColumn(DELETED_COLUMN, F.lit(True))
    )
    serving_table.write_valid(serving_table.completed(changes))


def expensive_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving table from the full topic and return its rows."""
    serving_table = ServingTable(Namespace.fresh(spark, "serving"))
    backfill(read_input(spark, data_dir, "topic_messages"), serving_table)
    return serving_table.items()


def serving_batch_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog's above-threshold items and return the serving table."""
    items_to_upsert = read_input(spark, data_dir, "catalog_items").filter(
        is_expensive()
    )
    return upsert_batch(items_to_upsert, create_initial_serving_table(spark, data_dir))


def serving_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving table as JSON files and read them back."""
    serving_table = create_initial_serving_table(spark, data_dir)
    return export_table(
        serving_table.space, serving_table.name, serving_table.space.path("export")
    ).read()


def serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving table with the catalog, write the repair plan and return each item's status."""
    differences = reconcile(
        read_input(spark, data_dir, "catalog_items"),
        read_input(spark, data_dir, "serving_items"),
    )
    plan_repairs(differences, Namespace.fresh(spark, "reconciliation"))
    return differences.drop(*VALUE_FIELDS)


def serving_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the serving table with the catalog and return its rows."""
    serving_table = create_initial_serving_table(spark, data_dir)
    repair(read_input(spark, data_dir, "catalog_items"), serving_table)
    return serving_table.items()
