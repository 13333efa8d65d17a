"""Input tables for the built-in queries, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from itemflow import schemas
from itemflow.sources.namespace import Namespace
from itemflow.sources.stores import Catalog, ServingTable
from itemflow.sources.tables import file_stream_reader

INPUT_SCHEMAS = {
    "catalog_items": schemas.ITEM_SCHEMA,
    "serving_items": schemas.ITEM_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "saved_offsets": schemas.SAVED_OFFSET_SCHEMA,
    "item_requests": schemas.REQUEST_SCHEMA,
    "posted_bodies": schemas.POSTED_BODY_SCHEMA,
    "file_lines": schemas.FILE_LINE_SCHEMA,
    "number_lines": schemas.TEXT_LINE_SCHEMA,
    "colon_lines": schemas.TEXT_LINE_SCHEMA,
    "suite_rules": schemas.RULE_SCHEMA,
    "rule_results": schemas.RULE_RESULT_SCHEMA,
    "rule_tolerances": schemas.RULE_TOLERANCE_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, ordered: bool = False
) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    # The braces make this a glob, which can match a single file. A plain path must be a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark, ordered).schema(INPUT_SCHEMAS[name]).parquet(pattern)
    )


def create_initial_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a catalog in a new namespace, seeded from ``catalog_items``."""
    return Catalog(
        Namespace.fresh(spark, "catalog"),
        initial=read_input(spark, data_dir, "catalog_items"),
    )


def create_initial_serving_table(spark: SparkSession, data_dir: str) -> ServingTable:
    """Create a serving table in a new namespace, seeded from ``serving_items``."""
    serving_table = ServingTable(Namespace.fresh(spark, "serving"))
    return serving_table.restore(read_input(spark, data_dir, "serving_items"))
