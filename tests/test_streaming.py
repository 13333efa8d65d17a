"""Tests for the guarantees of individual streaming jobs beyond their final output table."""

import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from itemflow.frames import create_local_df
from itemflow.operators.records import decode_messages
from itemflow.plans.topic_upkeep import publish_items
from itemflow.schemas import (
    ITEM_SCHEMA,
    MESSAGE_SCHEMA,
    SAVED_OFFSET_SCHEMA,
    UPSERT_REQUEST_SCHEMA,
)
from itemflow.session import BATCH_BYTES_SETTING, default_settings
from itemflow.sources.inputs import read_input
from itemflow.sources.lines import stream_dropped_files
from itemflow.sources.row_writer import JsonLinesTarget
from itemflow.sources.stores import ServingTable
from itemflow.streaming import dropped_files, runner, text_lines
from itemflow.streaming.archive import MessageArchive
from itemflow.streaming.counts import count_messages
from itemflow.streaming.hourly import (
    HourlyWindowFinalizer,
    hourly_stats_with_late_cutoff,
)
from itemflow.streaming.live_tail import live_tail, live_tail_run
from itemflow.streaming.quality import batch_quality_gate_stream
from itemflow.streaming.runner import Schedule, run_batches, run_ordered_batches
from tests.support import (
    START_TIME,
    CrashInjector,
    assert_same_rows,
    delete_last_checkpoint_commit,
    make_item,
    make_item_json,
    message,
    retry_until_success,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def topic(space):
    return space.table("messages", MESSAGE_SCHEMA)


def append_and_stream(topic, *messages):
    """Append the messages as a single file and return the topic's stream."""
    return topic.append(
        create_local_df(topic.spark, messages, MESSAGE_SCHEMA).coalesce(1)
    ).stream()


def prices(serving_table):
    return {row.item_id: row.price for row in serving_table.items().collect()}


@pytest.fixture
def started():
    """Record the streaming queries started during the test."""
    queries, original_start = [], runner.start

    def start_and_record(*args):
        queries.append(original_start(*args))
        return queries[-1]

    with patch.object(runner, "start", start_and_record):
        yield queries


def test_timed_run_finishes_current_batch_and_next_run_resumes(spark, space, topic):
    for offset in range(3):
        append_and_stream(topic, message(offset, offset, 900.0))
    stream = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{topic.path}/v*/*")
    )
    sink = space.table("copy", MESSAGE_SCHEMA)

    def append_with_delay(batch_df, batch_id):
        time.sleep(0.7)
        sink.append(batch_df, batch_id)

    assert not run_batches(
        stream, append_with_delay, space.checkpoint("copy"), Schedule(run_seconds=0.01)
    )
    assert 1 <= sink.read().count() < 3 and not spark.streams.active
    assert run_batches(stream, append_with_delay, space.checkpoint("copy"))
    assert_same_rows(sink.read(), topic.read().collect())


def test_batch_failure_fails_run(space, topic):
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_batches(
            append_and_stream(topic, message(1, 1, 1.0)),
            lambda *_: 1 / 0,
            space.checkpoint("broken"),
        )


def test_backlog_is_processed_in_bounded_batches(spark, space, topic):
    for start_offset in (2, 0, 1):
        append_and_stream(
            topic,
            *(message(offset, offset, 900.0) for offset in range(start_offset, 300, 3)),
        )
    unordered_sink = space.table("plain")
    ordered_sink = space.table("ordered")
    offsets_by_batch = {}

    def append_ordered(batch_df, batch_id):
        offsets = sorted(row.msg_offset for row in batch_df.collect())
        assert offsets_by_batch.setdefault(batch_id.number, offsets) == offsets
        ordered_sink.append(batch_df, batch_id)

    with default_settings(spark, {BATCH_BYTES_SETTING: "4000"}), CrashInjector():
        retry_until_success(
            lambda: run_batches(
                topic.stream(), unordered_sink.append, space.checkpoint("plain")
            )
        )
        stream = topic.stream(ordered=True)
        retry_until_success(
            lambda: run_ordered_batches(
                stream, "msg_offset", append_ordered, space.checkpoint("ordered")
            )
        )
    assert sum(offsets_by_batch.values(), []) == list(range(300))
    for sink in (unordered_sink, ordered_sink):
        assert sink.head().number >= 3
        assert_same_rows(sink.read(), topic.read().collect())


def test_resent_item_increments_message_count(space, topic):
    counts = count_messages(
        append_and_stream(topic, message(1, 1, 300.0), message(2, 2, 300.0)), space
    )
    assert_same_rows(counts.read(), [(1, 1), (2, 1)])
    delete_last_checkpoint_commit(space.checkpoint("message_counts"))
    count_messages(append_and_stream(topic, message(1, 1, 300.0)), space)
    assert_same_rows(counts.read(), [(1, 2), (2, 1)])
    assert space.spark.read.parquet(counts.folders()[-1]).count() == 1


def test_archive_is_partitioned_by_day_and_deduplicated(space, topic):
    archive = MessageArchive(space)
    archive.fill(
        append_and_stream(
            topic, message(1, 1, 900.0), message(2, 1, 900.0, minute=MINUTES_PER_DAY)
        )
    )
    delete_last_checkpoint_commit(space.checkpoint("archive"))
    max(Path(archive.path).glob("*/part-*")).unlink()
    archive.fill(
        append_and_stream(topic, message(3, 1, 900.0), message(4, 1, 900.0, minute=1))
    )
    expected = [
        (START_TIME + timedelta(minutes=minute),) for minute in (0, 1, MINUTES_PER_DAY)
    ]
    assert_same_rows(archive.read().select("sent_at"), expected)
    partition_dirs = sorted(
        path.name for path in Path(archive.path).iterdir() if path.is_dir()
    )
    assert partition_dirs == ["sent_day=2026-03-28", "sent_day=2026-03-29"]


@pytest.mark.parametrize("cuts", [[0, 9], [0, 3, 5, 9]])
def test_finalized_windows_and_late_messages_are_independent_of_batch_boundaries(
    space, topic, cuts
):
    messages = [
        message(1, 1, 600.0, minute=5),
        message(2, 1, 10.0, minute=69),
        message(3, 1, 200.0, minute=59),
        message(4, 1, 10.0, minute=70),
        message(3, 1, 200.0, minute=59),
        first_late_message := message(5, 1, 7.0, minute=30),
        message(1, 2, 100.0, minute=30, partition=1),
        message(2, 2, 40.0, minute=75, partition=1),
        second_late_message := message(3, 2, 7.0, minute=-100, partition=1),
    ]
    job = HourlyWindowFinalizer(space, partitions=[0, 1])
    for start, end in zip(cuts, cuts[1:], strict=False):
        assert job.final_hours.read().isEmpty()
        append_and_stream(topic, *messages[start:end])
        with CrashInjector():
            retry_until_success(lambda: job.run(topic.stream(ordered=True)))
    assert_same_rows(
        job.late_messages.read(), [first_late_message, second_late_message]
    )
    assert_same_rows(
        job.report(),
        [
            (START_TIME - timedelta(hours=2), 0, 0, None, None, None, True, 1),
            (START_TIME, 3, 1, 100.0, 600.0, 300.0, True, 1),
            (START_TIME + timedelta(hours=1), 3, 0, 10.0, 40.0, 20.0, False, 0),
        ],
    )


def test_idle_partition_delays_window_finalization_by_at_most_max_lag(space, topic):
    job = HourlyWindowFinalizer(space, partitions=[0, 1], max_lag=timedelta(hours=1))
    append_and_stream(
        topic, message(1, 1, 600.0, minute=5), message(2, 1, 10.0, minute=129)
    )
    job.run(topic.stream(ordered=True))
    assert job.final_hours.read().isEmpty()
    for msg in (
        message(3, 1, 10.0, minute=130),
        late_message := message(1, 2, 7.0, minute=30, partition=1),
    ):
        append_and_stream(topic, msg)
        job.run(topic.stream(ordered=True))
        assert_same_rows(
            job.final_hours.read(), [(START_TIME, 1, 1, 600.0, 600.0, 600.0)]
        )
    assert_same_rows(job.late_messages.read(), [late_message])


def test_late_messages_are_determined_by_per_partition_watermark(spark, sample_data):
    messages_df = read_input(spark, sample_data, "topic_messages").select(
        "msg_offset", "msg_partition", "sent_at"
    )
    max_event_times, counts = {}, Counter()
    for _, partition, sent_at in sorted(set(messages_df.collect())):
        hour = sent_at.replace(minute=0, second=0, microsecond=0)
        max_event_times[partition] = max(
            max_event_times.get(partition, sent_at), sent_at
        )
        counts[hour, hour + timedelta(minutes=70) <= max_event_times[partition]] += 1
    expected = [
        (
            hour,
            counts[hour, False],
            counts[hour, True],
            hour + timedelta(minutes=70) <= min(max_event_times.values()),
        )
        for hour in {hour for hour, _ in counts}
    ]
    hourly_df = hourly_stats_with_late_cutoff(spark, sample_data)
    assert_same_rows(
        hourly_df.select("hour_start", "messages", "late_messages", "is_final"),
        expected,
    )


def test_quality_gate_quarantines_entire_days(spark, sample_data):
    days = batch_quality_gate_stream(spark, sample_data).collect()
    assert (
        sum(day.messages for day in days)
        == read_input(spark, sample_data, "topic_messages").distinct().count()
    )
    quarantined_days = [day for day in days if not day.batches_served]
    assert 0 < len(quarantined_days) < len(days) / 2
    assert all(
        day.messages_held == day.messages and day.items_served == 0
        for day in quarantined_days
    )
    assert all(day.messages_held == 0 for day in days if day.batches_served)


def test_file_stream_upserts_only_name_and_price(spark, space, tmp_path):
    serving_table = ServingTable(space)
    serving_table.load(create_local_df(spark, [make_item(1)], ITEM_SCHEMA))
    files = {
        "b.json": [
            make_item_json(1, "old", 1.0),
            " ",
            "junk",
            make_item_json(1, "new", 2.0, "Ignored."),
        ],
        "a.json": [make_item_json(1, "late", 3.0), make_item_json(2, "added", 4.0)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
        stream = stream_dropped_files(spark, f"{tmp_path}/*.json")
        dropped_files.upsert_names_and_prices(
            stream, serving_table, space.checkpoint("files")
        )
    expected = [
        (1, "new", "A lamp.", 2.0, 0.25, 600.25),
        (2, "added", None, 4.0, None, None),
    ]
    assert_same_rows(serving_table.items(), expected)
    missing_key_df = serving_table.companion("keyless_lines").read().drop("landed_at")
    assert_same_rows(missing_key_df, [("b.json", 3, "junk")])


def test_row_writer_is_idempotent_on_batch_replay(spark, space, tmp_path):
    (tmp_path / "a.json").write_text(
        "\n".join([make_item_json(1), make_item_json(1), "{}", "junk"])
    )
    target = JsonLinesTarget(
        spark, space.path("rows"), dropped_files.NAME_AND_PRICE_SCHEMA
    )
    stream = stream_dropped_files(spark, f"{tmp_path}/*")
    checkpoint = space.checkpoint("rows")
    dropped_files.write_names_and_prices(
        stream, target.writer(), checkpoint, connections=3
    )
    delete_last_checkpoint_commit(checkpoint)
    min(Path(space.path("rows")).glob("*.json")).unlink()
    dropped_files.write_names_and_prices(
        stream, target.writer(), checkpoint, connections=3
    )
    assert_same_rows(target.read(), [("lamp", 600.0), ("lamp", 600.0), (None, None)])


def test_row_writer_discards_rows_on_error(spark, tmp_path):
    output_dir = tmp_path / "with space"
    writer = JsonLinesTarget(
        spark, str(output_dir), dropped_files.NAME_AND_PRICE_SCHEMA
    ).writer()
    assert writer.open(0, 0)
    writer.process(Row(item_name="lamp", price=1.0))
    writer.close(RuntimeError("lost"))
    assert not list(output_dir.iterdir())


def test_line_streams_display_each_batch(spark, space, tmp_path):
    stream = spark.readStream.text(str(tmp_path)).toDF("line_text")
    output_lines = []
    for name, text in (("a", "1\n 7 \nx\n"), ("b", "2147483647\n1.9\n")):
        (tmp_path / name).write_text(text)
        text_lines.sum_numbers(
            stream, space, Schedule(interval=0.1), output_lines.append
        )
    assert output_lines == [
        "batch 0: aggr_so_far = 8",
        "batch 1: aggr_so_far = 2147483656",
    ]

    (tmp_path / "c").write_text("1:lamp::600:0.25:600.25")
    items_df = text_lines.parse_item_lines(
        stream, space, Schedule(), output_lines.append
    ).read()
    assert len(output_lines) == 2 + text_lines.PREVIEW_ROWS
    assert_same_rows(
        items_df.filter("NOT is_short").drop("is_short"), [make_item(1, description="")]
    )
