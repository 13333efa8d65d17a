"""Flag anomalies in streamed items by comparing them with their previous price and the catalog."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.functions.amounts import is_finite
from itemflow.operators.keyed import last_per_key, lookup
from itemflow.operators.ordered import KeyedOrder, RunningAggregate, nearest
from itemflow.operators.records import decode_messages, decode_priced_messages
from itemflow.schemas import (
    FLOAT,
    LONG,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    MESSAGE_POSITION_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from itemflow.sources.inputs import read_input, stream_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId, Table
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_ordered_batches
from itemflow.streaming.state import run_deduplicated_stream

LAST_PRICE_SCHEMA = record(MESSAGE_POSITION_SCHEMA, item_id=LONG, price=FLOAT)
PRICE_ALERT_SCHEMA = record(
    MESSAGE_POSITION_SCHEMA,
    item_id=LONG,
    sent_at=TIMESTAMP_NTZ,
    previous_price=FLOAT,
    price=FLOAT,
    direction=STRING,
)
CHECKED_MESSAGE_SCHEMA = record(
    MESSAGE_POSITION_SCHEMA,
    item_id=LONG,
    price=FLOAT,
    catalog_price=FLOAT,
    status=STRING,
)


def alert_on_price_jumps(
    messages: DataFrame,
    namespace: Namespace,
    factor: float = 2.0,
    schedule: Schedule = UNTIL_DRAINED,
) -> Table:
    """Append an alert when an item's price rises or falls by at least ``factor`` between messages.

    Each item's messages must arrive in order. The latest prices are stored in a keyed table because
    per-key streaming state would send all messages for a hot key through a single task.
    """
    alerts = namespace.table("price_alerts", PRICE_ALERT_SCHEMA)
    last_prices = namespace.keyed_table(
        "last_prices", LAST_PRICE_SCHEMA, ["item_id"], MESSAGE_ORDER_COLUMNS
    )
    position = F.struct(*MESSAGE_ORDER_COLUMNS)
    price = F.col("price")
    previous_price = F.col("previous_price")
    direction = F.when(price >= previous_price * factor, "up").when(
        price * factor <= previous_price, "down"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if last_prices.has(batch_id):
            return
        prices = materialize(batch_df.distinct())
        stored_prices = last_prices.get(prices).select(
            "item_id", position.alias("known_place"), price.alias("known_price")
        )
        new_prices = lookup(
            prices, stored_prices, ["item_id"], MESSAGE_ID_COLUMNS
        ).filter(F.col("known_place").isNull() | (position > F.col("known_place")))
        order = KeyedOrder(prices, ["item_id"], MESSAGE_ORDER_COLUMNS)
        with_previous = order.running(
            new_prices, before={"previous_price": RunningAggregate(nearest, price)}
        )
        with_previous = with_previous.withColumn(
            "previous_price", F.coalesce(previous_price, "known_price")
        )
        alerts.append(
            with_previous.withColumn("direction", direction).dropna(subset="direction"),
            batch_id,
        )
        last_prices.write_valid(
            last_per_key(prices, ["item_id"], MESSAGE_ORDER_COLUMNS), batch_id
        )

    valid_prices = decode_priced_messages(messages).filter(
        (price > 0) & is_finite(price)
    )
    run_ordered_batches(
        valid_prices,
        "msg_offset",
        process_batch,
        namespace.checkpoint("price_alerts"),
        schedule,
    )
    return alerts


def check_against_catalog(
    messages: DataFrame,
    read_catalog: Callable[[], DataFrame],
    namespace: Namespace,
    schedule: Schedule = UNTIL_DRAINED,
) -> Table:
    """Compare each message that has an item id with the catalog and append it with a ``status``.

    ``read_catalog`` (e.g. ``Catalog.items``) is called for each batch to pick up the latest writes.
    """
    checked_messages = namespace.table("checked_messages", CHECKED_MESSAGE_SCHEMA)
    status = (
        F.when(F.col("listed").isNull(), "unknown_id")
        .when(F.col("item_name").isNull() | F.col("price").isNull(), "incomplete")
        .when(F.col("item_name") != F.col("listed.item_name"), "renamed")
        .when(F.col("price") != F.col("listed.price"), "repriced")
        .otherwise("same")
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        catalog_items = read_catalog().select(
            "item_id", F.struct("item_name", "price").alias("listed")
        )
        joined = lookup(batch_df, catalog_items, ["item_id"], MESSAGE_ID_COLUMNS)
        result_columns = {"catalog_price": F.col("listed.price"), "status": status}
        checked_messages.append(joined.withColumns(result_columns), batch_id)

    fields = ("item_id", "item_name", "price")
    items = (
        decode_messages(messages, *fields)
        .select(*MESSAGE_ID_COLUMNS, *fields)
        .dropna(subset="item_id")
    )
    run_deduplicated_stream(
        items, process_batch, namespace, "checked_messages", schedule
    )
    return checked_messages


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that at least double or halve their item's price."""
    messages = stream_input(spark, data_dir, "topic_messages", ordered=True)
    return alert_on_price_jumps(messages, Namespace.fresh(spark, "alerts")).read()


def topic_catalog_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog comparison status of each message that has an item id."""
    messages = stream_input(spark, data_dir, "topic_messages")
    catalog = read_input(spark, data_dir, "catalog_items")
    return check_against_catalog(
        messages, lambda: catalog, Namespace.fresh(spark, "alerts")
    ).read()
