"""Topic maintenance: publishing, decoding, dead-letter routing and log compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.keyed import null_distinct_grouping_key, last_per_key
from itemflow.operators.records import decode_messages, encode_messages
from itemflow.operators.validation import missing_fields
from itemflow.schemas import (
    ITEM_SCHEMA,
    ITEM_FIELDS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    MESSAGE_POSITION_SCHEMA,
    STRING,
    record,
)
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId, Table, split_write
from itemflow.sources.topic import Topic, TopicLog

DEAD_LETTER_SCHEMA = record(MESSAGE_SCHEMA, reason=STRING, missing_fields=STRING)


def publish_items(items: DataFrame, topic: Topic, batch: BatchId | None = None) -> None:
    """Publish one message per item, so that a new consumer can bootstrap from a full snapshot."""
    topic.publish(encode_messages(items, F.col("item_id").alias("seq")), batch)


def with_dead_letter_reason(decoded_df: DataFrame) -> DataFrame:
    """Add the dead-letter ``reason`` (null for complete items) and ``missing_fields`` to decoded messages."""
    missing = missing_fields()
    reason = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "no_value")
        .when(~F.col("is_object"), "not_object")
        .when(missing != "", "missing_fields")
    )
    return decoded_df.withColumns(
        {"reason": reason, "missing_fields": F.when(F.col("is_object"), missing)}
    )


def route_dead_letters(
    messages: DataFrame, namespace: Namespace, batch: BatchId | None = None
) -> Table:
    """Split messages into a table of complete items and a dead-letter table, and return the latter."""
    validated_df = with_dead_letter_reason(decode_messages(messages.distinct()))
    dead_letters = namespace.table("dead_letters", DEAD_LETTER_SCHEMA)
    complete_items = namespace.table(
        "complete_items", record(MESSAGE_POSITION_SCHEMA, ITEM_SCHEMA)
    )
    split_write(
        validated_df, F.col("reason").isNotNull(), dead_letters, complete_items, batch
    )
    return dead_letters


def compact_log(messages: DataFrame) -> DataFrame:
    """Keep the latest message per partition and key, unless it is a tombstone (null value).

    All messages with a null key are retained.
    """
    key = ["msg_partition", *null_distinct_grouping_key("msg_key", ["msg_offset"])]
    latest_df = last_per_key(messages, key, ["msg_offset"])
    return latest_df.filter("msg_key IS NULL OR msg_value IS NOT NULL")


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the item fields of each distinct message."""
    messages = read_input(spark, data_dir, "topic_messages").distinct()
    return decode_messages(messages).select(
        *MESSAGE_ID_COLUMNS, "is_object", *ITEM_FIELDS
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that do not decode to a complete item, with the reason for each."""
    messages = read_input(spark, data_dir, "topic_messages")
    dead_letters = route_dead_letters(messages, Namespace.fresh(spark, "topic")).read()
    return dead_letters.select(
        *MESSAGE_ID_COLUMNS, "msg_key", "sent_at", "reason", "missing_fields"
    )


def catalog_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full catalog to a new topic and return the decoded messages."""
    topic = TopicLog(spark, Namespace.fresh(spark, "topic").path("messages"))
    publish_items(read_input(spark, data_dir, "catalog_items"), topic)
    value_text = F.col("msg_value").cast("string").alias("value_text")
    return decode_messages(topic.read()).select(*ITEM_FIELDS, "msg_key", value_text)


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log and return the remaining messages with their value sizes in bytes."""
    compacted_table = Namespace.fresh(spark, "topic").table(
        "compacted_messages", MESSAGE_SCHEMA
    )
    compacted_table.replace(compact_log(read_input(spark, data_dir, "topic_messages")))
    value_bytes = F.length("msg_value").cast("long").alias("value_bytes")
    return compacted_table.read().select(
        *MESSAGE_ID_COLUMNS, "msg_key", "sent_at", value_bytes
    )
