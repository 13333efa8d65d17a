"""Tests for exactly-once delivery of changes to downstream stores. The malformed messages and records are synthetic."""

import json
from collections import Counter

import pytest

from itemflow.frames import create_local_df
from itemflow.operators.records import decode_messages
from itemflow.plans.redrive import DeadLetterRedriver, dead_letter_redrive
from itemflow.plans.topic_upkeep import with_dead_letter_reason
from itemflow.schemas import ITEM_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from itemflow.sources.inputs import read_input
from itemflow.streaming.change_feed import (
    publish_changes,
    serve_changes,
    serving_change_stream,
)
from tests.sequential_service import NULL_ROW, SequentialService
from tests.support import (
    START_TIME,
    CrashInjector,
    assert_same_rows,
    make_item,
    make_item_json,
    message,
    retry_until_success,
    write_tables,
)
from tests.test_mutations import delete, upsert


def make_dead_letter(offset, payload):
    return (None, payload.encode(), 0, offset, START_TIME)


LEGACY_ITEM_JSON = make_item_json(2, price=700.0).replace(
    "tax_with_price", "price_with_tax"
)
RECOVERABLE_MESSAGES = [
    make_dead_letter(1, json.dumps(make_item_json(1, price=900.0))),
    make_dead_letter(
        3,
        f"[7, {make_item_json(1, price=5.0)}, {json.dumps(make_item_json(3))}, {{}}, null, {LEGACY_ITEM_JSON}]",
    ),
    make_dead_letter(4, LEGACY_ITEM_JSON),
]
UNRECOVERABLE_MESSAGES = [
    make_dead_letter(5, json.dumps(json.dumps(make_item_json(4)))),
    make_dead_letter(6, json.dumps(f"[{make_item_json(4)}]")),
    make_dead_letter(7, f"[[{make_item_json(4)}]]"),
    make_dead_letter(8, f"[{make_item_json(4)}, "),
    make_dead_letter(9, make_item_json(2, None)),
]


@pytest.mark.parametrize("folder", ["sample_data", "odd_data"])
def test_change_stream_matches_sequential_service(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog, requests, serving = (
        read_input(spark, data_dir, name).collect()
        for name in ("catalog_items", "item_requests", "serving_items")
    )
    service = SequentialService(catalog, new_ids_are_known=True)
    service.serve_all(requests)
    message_counts = Counter(service.changed_ids)
    serving_by_id = {row.item_id: row for row in serving}
    for item_id in message_counts:
        row = service.rows.get(item_id)
        serving_by_id[item_id] = row if row and row[3] > 500 else None
    expected = [
        (key, *(row or NULL_ROW)[1:], message_counts[key], bool(row))
        for key, row in serving_by_id.items()
    ]
    assert_same_rows(serving_change_stream(spark, data_dir), expected)


def test_dead_letters_are_unwrapped_once(spark, tmp_path):
    messages = [
        *RECOVERABLE_MESSAGES,
        *RECOVERABLE_MESSAGES,
        *UNRECOVERABLE_MESSAGES,
        message(2, 1, 600.0),
    ]
    assert_same_rows(
        dead_letter_redrive(
            spark, write_tables(tmp_path, {"topic_messages": messages})
        ),
        [
            (0, 1, 1, "encoded_twice", *make_item(1, price=900.0), True),
            (0, 3, 2, "array", *make_item(1, price=5.0), False),
            (0, 3, 6, "array", *make_item(2, price=700.0), False),
            (0, 4, 1, "old_total", *make_item(2, price=700.0), False),
        ],
    )


def test_interrupted_redrive_does_not_publish_duplicates(spark, space):
    def redrive(messages):
        DeadLetterRedriver(space).run(
            with_dead_letter_reason(
                decode_messages(create_local_df(spark, messages, MESSAGE_SCHEMA))
            )
        )

    with CrashInjector():
        retry_until_success(lambda: redrive(RECOVERABLE_MESSAGES[:2]))
    redrive(RECOVERABLE_MESSAGES + UNRECOVERABLE_MESSAGES)
    published_df = (
        decode_messages(DeadLetterRedriver(space).topic.read())
        .orderBy("msg_offset")
        .select("msg_key", "price")
    )
    assert published_df.collect() == [
        ("1", 900.0),
        ("1", 5.0),
        ("2", 700.0),
        ("2", 700.0),
    ]
    assert_same_rows(
        DeadLetterRedriver(space).unrecovered.read().select(*MESSAGE_SCHEMA.names),
        UNRECOVERABLE_MESSAGES,
    )
