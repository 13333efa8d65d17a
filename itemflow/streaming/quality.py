"""Streaming data quality checks on the topic: daily results and a quality gate for the serving table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize, union_by_name
from itemflow.functions.times import sent_day
from itemflow.operators.keyed import lookup
from itemflow.operators.records import decode_messages
from itemflow.operators.rules import (
    DAILY_SUITE,
    Rule,
    add_verdicts,
    apply_tolerances,
    count_breaches,
    run_rules,
    with_tolerances,
)
from itemflow.operators.serving import filter_expensive_versions
from itemflow.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    ITEM_FIELDS,
    LONG,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    RULE_COUNTS_SCHEMA,
    STRING,
    record,
)
from itemflow.sources.inputs import (
    read_input,
    create_initial_serving_table,
    stream_input,
)
from itemflow.sources.keyed_table import KeyedTable
from itemflow.sources.namespace import Namespace
from itemflow.sources.stores import ServingTable
from itemflow.sources.tables import BatchId
from itemflow.streaming.consumer import write_versions
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule
from itemflow.streaming.state import merge_partial_aggregates, run_deduplicated_stream

DAILY_RESULT_SCHEMA = record(
    record(sent_day=DATE, rule_id=LONG, rule_name=STRING),
    RULE_COUNTS_SCHEMA,
    unexpected_percent=DOUBLE,
    success=BOOLEAN,
)


def validate_topic(
    messages: DataFrame,
    namespace: Namespace,
    suite: Sequence[Rule] = DAILY_SUITE,
    schedule: Schedule = UNTIL_DRAINED,
) -> KeyedTable:
    """Maintain validation results by send date. Late messages count toward the day they were sent."""
    results = namespace.keyed_table(
        "daily_results", DAILY_RESULT_SCHEMA, ["sent_day", "rule_id", "rule_name"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts = count_breaches(batch_df, suite, by=["sent_day"])
        totals = merge_partial_aggregates(
            results, counts, dict.fromkeys(RULE_COUNTS_SCHEMA.names, F.sum)
        )
        results.write_valid(add_verdicts(totals), batch_id)

    run_deduplicated_stream(
        _decode_suite_fields(messages, suite),
        upsert_batch,
        namespace,
        "daily_results",
        schedule,
    )
    return results


class QualityGate:
    """Serves topic batches that pass a rule suite and quarantines the rest for review.

    A batch that spans several days, such as a backlog, is validated per day, so a failing day neither
    blocks the others nor is masked by them. The gate uses ``passed``, which respects each rule's
    tolerance; the stored ``success`` is strict, as in all other results.
    """

    def __init__(self, serving: ServingTable, suite: Sequence[Rule] = DAILY_SUITE):
        self.serving = serving
        self._suite = suite
        verdict_schema = record(
            DAILY_RESULT_SCHEMA,
            allowed_share=DOUBLE,
            passed=BOOLEAN,
            batch_no=LONG,
            served=BOOLEAN,
        )
        self.verdicts = serving.companion("gate_verdicts", verdict_schema)
        self.held = serving.companion(
            "held_messages", record(MESSAGE_SCHEMA, batch_no=LONG, sent_day=DATE)
        )

    def run(self, messages: DataFrame, schedule: Schedule = UNTIL_DRAINED) -> bool:
        """Apply the quality gate to a message stream."""
        return run_deduplicated_stream(
            messages, self._decide, self.serving.space, "gate", schedule
        )

    def release(self, batch_no: int, day: date) -> None:
        """Release reviewed messages from quarantine to the serving table without overwriting newer versions."""
        is_reviewed = (F.col("batch_no") == batch_no) & (F.col("sent_day") == day)
        write_versions(
            self.serving,
            filter_expensive_versions(self.held.read().filter(is_reviewed)),
        )

    def _decide(self, messages: DataFrame, batch_id: BatchId) -> None:
        checked_df = _decode_suite_fields(messages, self._suite)
        strict_results = run_rules(checked_df, self._suite, ["sent_day"])
        results = materialize(
            apply_tolerances(strict_results, self._suite, ["sent_day"])
        )
        daily_status = results.groupBy("sent_day").agg(
            F.bool_and("passed").alias("served"),
            F.lit(batch_id.number).alias("batch_no"),
        )
        checked_df = lookup(
            messages.select("*", sent_day()),
            daily_status,
            ["sent_day"],
            MESSAGE_ID_COLUMNS,
        )
        self.held.append(checked_df.filter("NOT served"), batch_id)
        write_versions(
            self.serving,
            filter_expensive_versions(checked_df.filter("served IS NOT FALSE")),
            batch_id,
        )
        self.verdicts.append(results.join(daily_status, "sent_day"), batch_id)


def topic_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily suite on the topic and return the results by send date."""
    messages = stream_input(spark, data_dir, "topic_messages")
    return (
        validate_topic(messages, Namespace.fresh(spark, "quality"))
        .read()
        .drop("rule_id")
    )


def batch_quality_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate metrics by send date, including checked, quarantined and served row counts."""
    suite = with_tolerances(DAILY_SUITE, read_input(spark, data_dir, "rule_tolerances"))
    gate = QualityGate(create_initial_serving_table(spark, data_dir), suite)
    gate.run(stream_input(spark, data_dir, "topic_messages"))

    grouped_verdicts = gate.verdicts.read().groupBy("sent_day", "batch_no", "served")
    message_dates = (
        read_input(spark, data_dir, "topic_messages")
        .select(*MESSAGE_ID_COLUMNS, sent_day())
        .distinct()
    )
    metrics_df = union_by_name(
        grouped_verdicts.agg(
            F.max("element_count").alias("size"),
            F.max("unexpected_percent").alias("worst"),
        ),
        gate.held.read().selectExpr("sent_day", "true AS held"),
        gate.serving.read()
        .join(message_dates, list(MESSAGE_ID_COLUMNS))
        .select("sent_day", "item_id"),
    )
    return metrics_df.groupBy("sent_day").agg(
        F.count("batch_no").alias("batches"),
        F.count_if("served").alias("batches_served"),
        F.max("worst").alias("worst_unexpected_percent"),
        F.sum("size").alias("messages"),
        F.count("held").alias("messages_held"),
        F.count("item_id").alias("items_served"),
    )


def _decode_suite_fields(messages: DataFrame, suite: Sequence[Rule]) -> DataFrame:
    fields = [
        name for name in ITEM_FIELDS if any(rule.column_name == name for rule in suite)
    ]
    return decode_messages(messages, *fields).select(
        *MESSAGE_ID_COLUMNS, sent_day(), *fields
    )
