"""Catalog data quality: repair incorrect totals, detect name collisions and group linked ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize, union_by_name
from itemflow.functions.amounts import fits_float, total
from itemflow.functions.text import normalize_name
from itemflow.operators.components import connected_components
from itemflow.operators.keyed import lookup
from itemflow.sources.inputs import read_input, create_initial_catalog
from itemflow.sources.stores import Catalog

# Relative tolerance for stored totals, which are rounded to 32-bit floats.
TOTAL_TOLERANCE = 1e-6


def check_totals(items: DataFrame) -> DataFrame:
    """Repair ``tax_with_price``, adding the original value as ``stored_total`` and a ``status``."""
    stored_total = F.col("tax_with_price")
    tolerance = TOTAL_TOLERANCE * F.greatest(F.lit(1.0), F.abs(total()))
    status = (
        F.when(~fits_float(total()).eqNullSafe(True), "underivable")
        .when(stored_total.isNull(), "filled")
        .when(F.abs(stored_total - total()) <= tolerance, "ok")
        .otherwise("corrected")
    )
    repaired_total = F.when(
        F.col("status").isin("filled", "corrected"), total().cast("float")
    )
    checked_items = items.withColumns({"stored_total": stored_total, "status": status})
    return checked_items.withColumn(
        "tax_with_price", F.coalesce(repaired_total, stored_total)
    )


def repair_totals(catalog: Catalog) -> DataFrame:
    """Overwrite the catalog with corrected totals and return each item's repair status."""
    checked_items = check_totals(catalog.items())
    catalog.write_valid(checked_items, replace=True, highest_id=catalog.highest_id())
    return checked_items.select("item_id", "stored_total", "tax_with_price", "status")


def find_name_collisions(items: DataFrame) -> DataFrame:
    """Return items with duplicate names, ignoring case and leading or trailing spaces.

    An item is ``shadowed`` if a lower id has exactly the same name, so lookups by name never return it.
    """
    normalized = items.select(
        "item_id", "item_name", normalize_name(F.col("item_name")).alias("folded_name")
    )
    groups = normalized.groupBy("folded_name").agg(
        F.count("*").alias("group_size"), F.min("item_id").alias("first_id")
    )
    collisions = lookup(
        normalized,
        groups.filter("group_size > 1"),
        ["folded_name"],
        ["item_id"],
        "inner",
    )
    min_ids = collisions.groupBy("item_name").agg(F.min("item_id").alias("item_id"))
    flagged = collisions.join(
        min_ids.selectExpr("item_id", "false AS shadowed"), "item_id", "left"
    )
    return flagged.fillna({"shadowed": True}).select(
        *normalized.columns, *groups.columns[1:], "shadowed"
    )


def group_by_shared_names(catalog: DataFrame, serving_items: DataFrame) -> DataFrame:
    """Group ids from both tables by shared names; return each id with its group's minimum id and size.

    Each name is represented by its lowest id. An id has at most two names, one per table, so it adds
    at most one edge between representatives. Only those edges enter the iterative connected
    components search.
    """
    id_name_pairs = union_by_name(
        catalog.select("item_id", "item_name"),
        serving_items.select("item_id", "item_name"),
    )
    representatives = id_name_pairs.groupBy("item_name").agg(
        F.min("item_id").alias("hub")
    )
    edges = materialize(
        lookup(id_name_pairs, representatives, ["item_name"], ["item_id"])
        .groupBy("item_id")
        .agg(
            F.coalesce(F.min("hub"), "item_id").alias("one"),
            F.max("hub").alias("other"),
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "one")
    members = lookup(edges, components, ["one"], ["item_id"]).select(
        "item_id", F.coalesce("component", "one").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min("item_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(
        members, groups.filter("group_size > 1"), ["component"], ["item_id"]
    ).select(
        "item_id",
        F.coalesce("group_id", "item_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def catalog_total_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog item's total before and after repair."""
    return repair_totals(create_initial_catalog(spark, data_dir))


def duplicate_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog items with duplicate normalized names."""
    return find_name_collisions(read_input(spark, data_dir, "catalog_items"))


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids linked by shared names across the catalog and the serving table."""
    return group_by_shared_names(
        read_input(spark, data_dir, "catalog_items"),
        read_input(spark, data_dir, "serving_items"),
    )
