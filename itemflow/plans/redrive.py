"""Recover complete items from dead letters and republish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize, scratch_scope
from itemflow.functions.json_values import json_type
from itemflow.operators.keyed import lookup
from itemflow.operators.membership import anti_join
from itemflow.operators.ordered import number_rows
from itemflow.operators.records import decode_json, decode_messages, encode_messages
from itemflow.operators.validation import REQUIRED_IN_STORED_ITEM, missing_fields
from itemflow.plans.topic_upkeep import DEAD_LETTER_SCHEMA, with_dead_letter_reason
from itemflow.schemas import (
    FLOAT,
    INT,
    ITEM_SCHEMA,
    ITEM_FIELDS,
    LONG,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    MESSAGE_POSITION_SCHEMA,
    STRING,
    record,
)
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.topic import TopicLog

REDRIVE_ORIGIN_SCHEMA = record(MESSAGE_POSITION_SCHEMA, entry_no=INT, repair=STRING)


def recover_items(dead_letters: DataFrame) -> DataFrame:
    """Extract complete items from dead letters, with their ``entry_no`` and the ``repair`` applied.

    Handles double-encoded JSON, items in arrays and the legacy ``price_with_tax`` field name. Payloads
    are unwrapped only one level, and no values are derived or coerced.
    """
    payload = F.col("msg_value").cast("string")
    parsed = F.col("parsed")
    repair = F.col("repair")
    repair_by_json_type = F.expr(
        "map('string', 'encoded_twice', 'array', 'array', 'object', 'old_total')"
    )
    elements = F.zip_with(
        parsed.try_cast("ARRAY<VARIANT>"),
        F.from_json(payload, "ARRAY<STRING>"),
        lambda element, element_json: F.when(
            json_type(element) == "object", element_json
        ),
    )
    candidates = (
        F.when(repair == "encoded_twice", F.array(parsed.try_cast("string")))
        .when(repair == "array", elements)
        .when(repair == "old_total", F.array(payload))
    )
    unwrapped = (
        dead_letters.withColumn("parsed", F.try_parse_json(payload))
        .withColumn("repair", F.try_element_at(repair_by_json_type, json_type(parsed)))
        .select(
            *MESSAGE_ID_COLUMNS,
            "repair",
            F.posexplode(candidates).alias("place", "candidate")
        )
    )
    decoded = decode_json(
        unwrapped, "candidate", record(ITEM_SCHEMA, price_with_tax=FLOAT)
    ).withColumns(
        {
            "entry_no": F.col("place") + 1,
            "tax_with_price": F.coalesce("tax_with_price", "price_with_tax"),
        }
    )
    return decoded.filter(missing_fields() == "").select(
        *REDRIVE_ORIGIN_SCHEMA.names, *ITEM_FIELDS
    )


class DeadLetterRedriver:
    """Publishes recovered items to a dedicated retry topic, exactly once and in their original order.

    The ``ledger`` maps each retry message to its source dead letter. It acts as a write-ahead log,
    so a run interrupted before publishing is completed by the next one.
    """

    def __init__(self, namespace: Namespace):
        self.topic = TopicLog(namespace.spark, namespace.path("retry_topic"))
        self.ledger = namespace.table(
            "redriven", record(REDRIVE_ORIGIN_SCHEMA, ITEM_SCHEMA, retry_offset=LONG)
        )
        self.unrecovered = namespace.table(
            "unrecovered_dead_letters", DEAD_LETTER_SCHEMA
        )

    def run(self, dead_letters: DataFrame) -> None:
        """Given all ``dead_letters``, redrive those not yet redriven and store unrecoverable ones unchanged."""
        self._publish_waiting()
        with scratch_scope(self.topic.spark):
            deduplicated = materialize(
                dead_letters.select(*DEAD_LETTER_SCHEMA.names).distinct()
            )
            recovered = materialize(
                recover_items(
                    anti_join(deduplicated, self.ledger.read(), MESSAGE_ID_COLUMNS)
                )
            )
            order_columns, last_offset = [
                *MESSAGE_ORDER_COLUMNS,
                "entry_no",
            ], self.topic.end_offset() - 1
            numbered, last_offset = number_rows(
                recovered, order_columns, "retry_offset", last_offset
            )
            self.ledger.append(numbered, end_offset=last_offset + 1)
            self.unrecovered.replace(
                anti_join(deduplicated, self.ledger.read(), MESSAGE_ID_COLUMNS)
            )
        self._publish_waiting()

    def published(self) -> DataFrame:
        """Return the items on the retry topic, each with a reference to its source dead letter."""
        items = decode_messages(self.topic.read()).select(
            F.col("msg_offset").alias("retry_offset"), *ITEM_FIELDS
        )
        return (
            self.ledger.read()
            .drop(*ITEM_FIELDS)
            .join(items, "retry_offset")
            .drop("retry_offset")
        )

    def _publish_waiting(self) -> None:
        topic_end_offset = self.topic.end_offset()
        if self.ledger.properties().get("end_offset", 0) > topic_end_offset:
            pending_items = self.ledger.read().filter(
                F.col("retry_offset") >= topic_end_offset
            )
            self.topic.publish(
                encode_messages(pending_items, F.col("retry_offset").alias("seq"))
            )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive the topic's dead letters and flag recovered items superseded by a later valid message."""
    messages = read_input(spark, data_dir, "topic_messages")
    validated_messages = with_dead_letter_reason(
        decode_messages(messages, *REQUIRED_IN_STORED_ITEM)
    )
    redriver = DeadLetterRedriver(Namespace.fresh(spark, "topic"))
    redriver.run(validated_messages.filter("reason IS NOT NULL"))

    sort_key = F.struct(*MESSAGE_ORDER_COLUMNS)
    latest_positions = (
        validated_messages.filter("reason IS NULL")
        .groupBy("item_id")
        .agg(F.max(sort_key).alias("latest"))
    )
    joined = lookup(
        materialize(redriver.published()),
        latest_positions,
        ["item_id"],
        REDRIVE_ORIGIN_SCHEMA.names,
    )
    is_superseded = (F.col("latest") > sort_key).eqNullSafe(True).alias("superseded")
    return joined.select(*REDRIVE_ORIGIN_SCHEMA.names, *ITEM_FIELDS, is_superseded)
