"""Reports on topic prices: history, drift and the impact of the price filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize, scratch_scope, union_by_name
from itemflow.functions.amounts import PRICE_THRESHOLD, is_expensive, is_finite
from itemflow.functions.bands import band
from itemflow.functions.times import sent_day
from itemflow.operators.keyed import last_per_key, lookup
from itemflow.operators.ordered import KeyedOrder, RunningAggregate, as_of_join, nearest
from itemflow.operators.records import decode_messages, decode_priced_messages
from itemflow.operators.writes import filter_by_kind
from itemflow.schemas import MESSAGE_ID_COLUMNS, MESSAGE_ORDER_COLUMNS
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace

SWEEP_THRESHOLDS = range(0, 10_001, 500)

# Upper edges of the price bins, and the population stability index (PSI) above which drift is flagged.
DRIFT_BIN_EDGES = (500, *range(1000, 10_001, 1000))
DRIFT_PSI_THRESHOLD = 0.2


def find_stale_prices(
    messages: DataFrame, threshold: float = PRICE_THRESHOLD
) -> DataFrame:
    """Return items served at a stale price because their later prices were at or below the threshold.

    Only an item's latest above-threshold message matters, so those are deduplicated up front. That
    leaves one row per item plus the few messages at or below the threshold.
    """
    is_above_threshold = is_expensive(threshold)
    dedup_keys = [
        "item_id",
        *(F.when(~is_above_threshold, F.col(name)) for name in MESSAGE_ID_COLUMNS),
    ]
    deduplicated = materialize(
        last_per_key(
            decode_priced_messages(messages), dedup_keys, MESSAGE_ORDER_COLUMNS
        )
    )

    sort_key = F.struct(*MESSAGE_ORDER_COLUMNS)
    served_prices = deduplicated.filter(is_above_threshold).select(
        "item_id", F.col("price").alias("served_price"), sort_key.alias("served_place")
    )
    return (
        lookup(
            deduplicated.filter(~is_above_threshold),
            served_prices,
            ["item_id"],
            MESSAGE_ID_COLUMNS,
            "inner",
        )
        .filter(sort_key > F.col("served_place"))
        .groupBy("item_id", "served_price")
        .agg(
            F.max_by("price", sort_key).alias("current_price"),
            F.count("*").alias("missed_messages"),
            F.min_by("sent_at", sort_key).alias("stale_since"),
        )
    )


def price_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an item's consecutive messages at one price.

    The first pass numbers the messages and keeps the price changes. In a second pass over only those
    rows, each change closes the previous interval. A null-price sentinel row closes the last one.
    """
    priced_messages = materialize(decode_priced_messages(messages).distinct())
    ordering = KeyedOrder(
        priced_messages, ["item_id"], [*MESSAGE_ORDER_COLUMNS, "is_end"]
    )
    sentinels = priced_messages.groupBy("item_id").agg(
        *(F.max(name).alias(name) for name in MESSAGE_ORDER_COLUMNS),
        F.lit(True).alias("is_end"),
    )
    running_count = RunningAggregate(F.sum, F.lit(1))
    numbered = ordering.running(
        union_by_name(priced_messages, sentinels),
        before={
            "earlier": running_count,
            "previous": RunningAggregate(nearest, F.col("price")),
        },
    )
    price_changes = materialize(
        numbered.filter("price IS DISTINCT FROM previous").drop("previous")
    )
    interval_start = RunningAggregate(nearest, F.struct("price", "earlier", "sent_at"))
    intervals = ordering.running(
        price_changes, before={"version_no": running_count, "opening": interval_start}
    )
    return intervals.filter("opening IS NOT NULL").selectExpr(
        "item_id",
        "version_no",
        "opening.price",
        "earlier - coalesce(opening.earlier, 0) AS messages",
        "opening.sent_at AS valid_from",
        "sent_at AS valid_to",
    )


def get_prices_as_of_lookups(lookups: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the item's latest published price as of the time each lookup by id was received."""
    joined = as_of_join(
        lookups.selectExpr("seq", "path_id AS item_id", "received_at AS sent_at"),
        decode_priced_messages(messages),
        key=["item_id"],
        time="sent_at",
        value=F.struct(*MESSAGE_ORDER_COLUMNS, "price", "sent_at"),
    )
    return joined.selectExpr(
        "seq", "item_id AS path_id", "matched.price", "matched.sent_at AS published_at"
    )


def sweep_thresholds(
    messages: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count retained messages, served items and stale items for each threshold in a single pass."""
    item_stats = (
        decode_priced_messages(messages)
        .drop("sent_at")
        .distinct()
        .groupBy("item_id")
        .agg(
            F.max_by("price", F.struct(*MESSAGE_ORDER_COLUMNS)).alias("last_price"),
            F.array(
                *(F.count_if(is_expensive(threshold)) for threshold in thresholds)
            ).alias("kept"),
        )
    )
    metrics = []
    for index, threshold in enumerate(thresholds):
        retained_count = F.col("kept")[index]
        metrics.append(
            F.struct(
                F.lit(threshold).alias("threshold"),
                F.coalesce(F.sum(retained_count), F.lit(0)).alias("kept_messages"),
                F.count_if(retained_count > 0).alias("served_items"),
                F.count_if(
                    (retained_count > 0) & (F.col("last_price") <= threshold)
                ).alias("stale_items"),
            )
        )
    return item_stats.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def measure_drift(
    messages: DataFrame,
    catalog: DataFrame,
    bin_edges: Sequence[float] = DRIFT_BIN_EDGES,
) -> DataFrame:
    """Compute the daily population stability index of topic prices against the catalog baseline.

    Each bin gets a pseudocount of 0.5 so that an empty bin does not make the score infinite.
    """
    bins = range(len(bin_edges) + 1)
    proportions = [
        (F.count_if(F.col("band") == bin_index) + 0.5)
        / (F.count("*") + 0.5 * len(bins))
        for bin_index in bins
    ]

    def bin_prices(df: DataFrame) -> DataFrame:
        return df.filter(is_finite(F.col("price"))).withColumn(
            "band", band(F.col("price"), bin_edges)
        )

    baseline = bin_prices(catalog).agg(*proportions).first()
    psi = sum(
        (actual - expected) * F.ln(actual / expected)
        for actual, expected in zip(proportions, baseline, strict=True)
    )
    return (
        bin_prices(decode_messages(messages, "price"))
        .select(*MESSAGE_ID_COLUMNS, sent_day(), "band")
        .distinct()
        .groupBy("sent_day")
        .agg(F.count("*").alias("price_count"), psi.alias("drift_score"))
        .withColumn("drifted", F.col("drift_score") > DRIFT_PSI_THRESHOLD)
    )


def stale_serving_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that the consumer still serves at a stale price."""
    return find_stale_prices(read_input(spark, data_dir, "topic_messages"))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price history of every item on the topic."""
    history = Namespace.fresh(spark, "prices").table("price_history")
    with scratch_scope(spark):
        history.replace(price_history(read_input(spark, data_dir, "topic_messages")))
    return history.read()


def price_at_lookup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time published price for each lookup by id."""
    lookups = filter_by_kind(read_input(spark, data_dir, "item_requests"), "get_id")
    return get_prices_as_of_lookups(
        lookups, read_input(spark, data_dir, "topic_messages")
    )


def price_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how alternative price thresholds would affect the serving table."""
    return sweep_thresholds(read_input(spark, data_dir, "topic_messages"))


def price_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of topic prices from the catalog's price distribution."""
    return measure_drift(
        read_input(spark, data_dir, "topic_messages"),
        read_input(spark, data_dir, "catalog_items"),
    )
