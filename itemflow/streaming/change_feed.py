"""Change data capture (CDC) from the catalog to the serving table through a topic.

Unlike the basic producer and consumer, this pair also propagates deletes, direct updates and price
cuts, so the serving table needs no repair. A delete is published as a tombstone (a null value).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import union_by_name
from itemflow.functions.amounts import PRICE_THRESHOLD, is_expensive
from itemflow.operators.keyed import last_per_key
from itemflow.operators.records import decode_messages
from itemflow.operators.recovery import Recovery
from itemflow.operators.serving import VALUE_FIELDS
from itemflow.plans.catalog_requests import find_referenced_items
from itemflow.schemas import MESSAGE_ID_COLUMNS
from itemflow.session import run_concurrently
from itemflow.sources.inputs import (
    create_initial_catalog,
    create_initial_serving_table,
    stream_input,
)
from itemflow.sources.keyed_table import DELETED_COLUMN
from itemflow.sources.stores import Catalog, ServingTable
from itemflow.sources.tables import BatchId
from itemflow.sources.topic import Topic, TopicLog
from itemflow.streaming.consumer import write_versions
from itemflow.streaming.producer import publish_outbox
from itemflow.streaming.runner import (
    UNTIL_DRAINED,
    Schedule,
    run_batches,
    run_ordered_batches,
)


def publish_changes(
    requests: DataFrame,
    catalog: Catalog,
    topic: Topic,
    checkpoint: str,
    schedule: Schedule = UNTIL_DRAINED,
) -> bool:
    """Apply a stream of live service requests to the catalog and publish each write or delete.

    As in the producer, messages are held in an outbox until the catalog has committed their batch.
    """
    outbox = catalog.companion("outbox")
    quarantine = catalog.companion("rejected")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        publish_outbox(catalog, topic)
        if catalog.has(batch_id):
            return
        recovery = Recovery(
            find_referenced_items(catalog, batch_df), batch_df, catalog.highest_id()
        )
        run_concurrently(
            catalog.spark,
            lambda: outbox.replace(recovery.row_changes(), waiting=batch_id),
            lambda: quarantine.append(recovery.rejected(), batch_id),
        )
        latest = last_per_key(outbox.read(), ["item_id"], ["seq"])
        changes = latest.withColumn(DELETED_COLUMN, F.col("status") == "deleted")
        catalog.write_valid(changes, batch_id, highest_id=recovery.highest_id)
        publish_outbox(catalog, topic)

    return run_ordered_batches(requests, "seq", process_batch, checkpoint, schedule)


def serve_changes(
    messages: DataFrame,
    serving: ServingTable,
    checkpoint: str,
    schedule: Schedule = UNTIL_DRAINED,
    threshold: float = PRICE_THRESHOLD,
) -> bool:
    """Upsert each changed item whose latest price is above ``threshold``; otherwise delete it."""
    versions = decode_messages(messages, *VALUE_FIELDS).select(
        F.col("msg_key").try_cast("long").alias("item_id"),
        *VALUE_FIELDS,
        *MESSAGE_ID_COLUMNS,
        (~is_expensive(threshold).eqNullSafe(True)).alias(DELETED_COLUMN),
    )
    return run_batches(
        versions,
        lambda df, batch_id: write_versions(serving, df, batch_id),
        checkpoint,
        schedule,
    )


def serving_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's serving state and message count after applying the whole service log."""
    catalog = create_initial_catalog(spark, data_dir)
    serving = create_initial_serving_table(spark, data_dir)
    topic = TopicLog(spark, catalog.space.path("changes"))
    initial_ids = serving.items().select("item_id")
    requests = stream_input(spark, data_dir, "item_requests", ordered=True)
    publish_changes(
        requests, catalog, topic, catalog.space.checkpoint("change_producer")
    )
    serve_changes(topic.stream(), serving, serving.space.checkpoint("change_consumer"))

    messages = topic.read().selectExpr(
        "CAST(msg_key AS BIGINT) AS item_id", "msg_offset"
    )
    counts = (
        union_by_name(initial_ids, messages)
        .groupBy("item_id")
        .agg(F.count("msg_offset").alias("messages"))
    )
    states = counts.join(
        serving.items().withColumn("served", F.lit(True)), "item_id", "left"
    )
    return states.selectExpr(
        "item_id", *VALUE_FIELDS, "messages", "served IS TRUE AS served"
    )
