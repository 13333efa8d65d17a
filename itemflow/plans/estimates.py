"""Sketch-based estimates: distinct item counts, price quantiles and Bloom filter name membership."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.amounts import is_finite
from itemflow.functions.times import sent_day
from itemflow.operators.records import decode_messages
from itemflow.operators.sketches import (
    bloom_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from itemflow.schemas import MESSAGE_ID_COLUMNS
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import Table

# A HyperLogLog sketch of 2 ** 15 registers takes 32 kB and has a standard error of 0.6 percent.
SKETCH_PRECISION = 15

# A quantile's rank error is at most the daily price count divided by this accuracy.
QUANTILE_ACCURACY = 2000
PERCENTILES = (5, 25, 50, 95, 99)

FILTER_BLOCKS_PER_FILE = 2_000_000


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Count daily deliveries with an item id and build a mergeable HyperLogLog sketch of those ids."""
    return (
        decode_messages(messages, "item_id")
        .filter("item_id IS NOT NULL")
        .groupBy(sent_day())
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg("item_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_items(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct items in an inclusive date range."""
    sketches_in_range = sketches.filter(F.col("sent_day").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def estimate_daily_and_weekly_items(sketches: DataFrame) -> DataFrame:
    """Estimate distinct items for each day with a sketch and for its trailing seven-day window."""
    week_ends = F.explode(F.sequence("sent_day", F.date_add("sent_day", 6)))
    is_window_end = F.col("sent_day") == F.col("week_end")
    return (
        sketches.withColumn("week_end", week_ends)
        .groupBy("week_end")
        .agg(
            F.max(F.when(is_window_end, F.col("deliveries"))).alias("deliveries"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "items_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("items_week"),
        )
        .filter("deliveries IS NOT NULL")
        .withColumnRenamed("week_end", "sent_day")
    )


def daily_price_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each day's finite prices; each estimate is an observed price."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        decode_messages(messages, "price")
        .filter(is_finite(F.col("price")))
        .select(*MESSAGE_ID_COLUMNS, sent_day(), "price")
        .distinct()
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("price_count"),
            F.percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "*", F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
        )
        .selectExpr(
            "sent_day", "key AS percentile", "price_count", "value AS price_estimate"
        )
    )


def store_name_filter(items: DataFrame, table: Table) -> None:
    """Write a Bloom filter of item names, using about 1.7 bytes per item."""
    num_blocks = bloom_block_count(items.count())
    num_files = math.ceil(num_blocks / FILTER_BLOCKS_PER_FILE)
    table.replace(
        build_bloom_filter(items, "item_name", num_blocks).repartition(num_files),
        blocks=num_blocks,
    )


def prefilter_names(requests: DataFrame, name_filter: Table) -> DataFrame:
    """Count requests per ``path_name`` and flag Bloom filter matches as ``maybe_stored``."""
    named_requests = requests.filter("path_name IS NOT NULL")
    request_counts = named_requests.groupBy("path_name").agg(
        F.count("*").alias("requests")
    )
    num_blocks = name_filter.properties()["blocks"]
    return probe_bloom_filter(
        request_counts, "path_name", name_filter.read(), num_blocks, "maybe_stored"
    )


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items on the topic per day and trailing week from stored daily sketches."""
    sketches = Namespace.fresh(spark, "estimates").table("daily_item_sketches")
    sketches.replace(
        build_daily_sketches(read_input(spark, data_dir, "topic_messages"))
    )
    return estimate_daily_and_weekly_items(sketches.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each day's prices on the topic."""
    return daily_price_quantiles(read_input(spark, data_dir, "topic_messages"))


def approx_name_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requested names that may exist in the catalog, using only a stored Bloom filter."""
    name_filter = Namespace.fresh(spark, "estimates").table("name_filter")
    store_name_filter(read_input(spark, data_dir, "catalog_items"), name_filter)
    return prefilter_names(read_input(spark, data_dir, "item_requests"), name_filter)
