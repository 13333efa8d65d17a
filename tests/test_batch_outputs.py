"""Tests for the side outputs that batch jobs write. The malformed input is synthetic."""

import pytest

from itemflow.frames import create_local_df
from itemflow.operators.serving import reconcile
from itemflow.plans.catalog_cleanup import repair_totals
from itemflow.plans.file_loads import FileLoader, split_valid_and_invalid_lines
from itemflow.plans.serving import backfill, plan_repairs, upsert_batch
from itemflow.plans.topic_upkeep import compact_log, route_dead_letters
from itemflow.schemas import (
    FILE_LINE_SCHEMA,
    ITEM_SCHEMA,
    MESSAGE_SCHEMA,
    POSTED_BODY_SCHEMA,
    TEXT_LINE_SCHEMA,
)
from itemflow.sources.stores import Catalog, ServingTable
from tests.support import (
    START_TIME,
    Crash,
    CrashInjector,
    assert_same_rows,
    make_item,
    make_item_json,
    message,
)


def test_routing_preserves_dead_letter_bytes_and_separates_complete_items(spark, space):
    malformed_message = ("1", b"\x80\x04", 0, 2, START_TIME)
    messages_df = create_local_df(
        spark,
        [message(1, 1, 600.0), malformed_message, malformed_message],
        MESSAGE_SCHEMA,
    )
    assert_same_rows(
        route_dead_letters(messages_df, space).read(),
        [(*malformed_message, "not_object", None)],
    )
    assert_same_rows(space.table("complete_items").read(), [(0, 1, *make_item(1))])


def test_compaction_preserves_values_and_is_idempotent(spark):
    retained = [message(2, 1, 700.0), (None, None, 0, 5, START_TIME)]
    log = [
        message(1, 1, 600.0),
        message(3, 2, 600.0),
        ("2", None, 0, 4, START_TIME),
        *retained,
        *retained,
    ]
    assert_same_rows(
        compact_log(compact_log(create_local_df(spark, log, MESSAGE_SCHEMA))), retained
    )


def test_backfill_overwrites_table_and_quarantines_messages_without_id(spark, space):
    serving = ServingTable(space).load(
        create_local_df(spark, [make_item(9)], ITEM_SCHEMA)
    )
    messages = [message(1, 1, 600.0), message(2, None, 600.0), message(3, None, 5.0)]
    backfill(create_local_df(spark, messages, MESSAGE_SCHEMA), serving)
    assert_same_rows(serving.items(), [make_item(1)])
    assert_same_rows(
        serving.companion("keyless_messages").read(), [(*make_item(None), 0, 2)]
    )


def test_batch_upsert_replaces_row_backfilled_from_topic(spark, space):
    serving = ServingTable(space)
    batch_df = create_local_df(spark, [make_item(1, description=None)], ITEM_SCHEMA)
    backfill(create_local_df(spark, [message(7, 1, 900.0)], MESSAGE_SCHEMA), serving)
    for _ in range(2):
        assert_same_rows(
            upsert_batch(batch_df, serving),
            [(*make_item(1, description=None), "replaced")],
        )


def test_reconciliation_writes_upserts_and_deletes(spark, space):
    catalog = [
        make_item(1),
        make_item(2),
        make_item(3),
        make_item(4, price=5.0),
        make_item(5, price=5.0),
    ]
    serving = [make_item(1), make_item(2, "old name"), make_item(4), make_item(6)]
    diff_df = reconcile(
        create_local_df(spark, catalog, ITEM_SCHEMA),
        create_local_df(spark, serving, ITEM_SCHEMA),
    )
    upserts, deletes = plan_repairs(diff_df, space)
    assert_same_rows(upserts.read(), [make_item(2), make_item(3)])
    assert_same_rows(deletes.read(), [(4,), (6,)])


def test_repair_totals_is_idempotent(spark, space):
    invalid_rows = [(*make_item(1)[:5], 150.0), (*make_item(2)[:5], None)]
    catalog = Catalog(space, initial=create_local_df(spark, invalid_rows, ITEM_SCHEMA))
    assert_same_rows(
        repair_totals(catalog).select("status"), [("corrected",), ("filled",)]
    )
    assert_same_rows(catalog.items(), [make_item(1), make_item(2)])
    assert_same_rows(repair_totals(catalog).select("status"), [("ok",), ("ok",)])


def test_lines_are_parsed_or_quarantined_with_raw_text(spark, space):
    lines = [
        ("a", 1, START_TIME, make_item_json(1)),
        ("a", 2, START_TIME, make_item_json(2, None)),
        ("a", 3, START_TIME, " "),
    ]
    accepted, quarantine = split_valid_and_invalid_lines(
        create_local_df(spark, lines, FILE_LINE_SCHEMA), space
    )
    assert_same_rows(accepted.read(), [("a", 1, *make_item(1))])
    assert_same_rows(quarantine.read(), [(*lines[1], 2, "name_null")])


def test_interrupted_file_load_resumes_after_new_files_arrive(spark, space):
    valid_file = [
        ("clean", 1, START_TIME, make_item_json(1)),
        ("clean", 2, START_TIME, ""),
    ]
    invalid_file = [
        ("flawed", 1, START_TIME, make_item_json(2)),
        ("flawed", 2, START_TIME, "junk"),
        ("flawed", 3, START_TIME, ""),
    ]
    new_file = [("later", 1, START_TIME, make_item_json(1))]
    loader = FileLoader(space)
    with CrashInjector():
        while not loader.staging.is_written():
            with pytest.raises(Crash):
                loader.run(
                    create_local_df(spark, valid_file + invalid_file, FILE_LINE_SCHEMA)
                )
    assert not loader.ledger.is_written()

    loader.run(
        create_local_df(spark, valid_file + invalid_file + new_file, FILE_LINE_SCHEMA)
    )
    assert_same_rows(
        loader.staging.read(),
        [("clean", 1, *make_item(1)), ("later", 1, *make_item(1))],
    )
    assert_same_rows(loader.quarantine.read(), invalid_file)
    ledger_df = loader.ledger.read().select("file_name", "rows_loaded")
    assert_same_rows(ledger_df, [("clean", 1), ("flawed", 0), ("later", 1)])
