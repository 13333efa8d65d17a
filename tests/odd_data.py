"""Small edge-case input tables. All data is synthetic, and the malformed text is intentional.

Low cardinality produces many duplicates and ties, one skewed key holds a third of the rows, counters
exceed double precision, and the timestamps cross a daylight saving gap.
"""

import json
import random
from datetime import timedelta

from tests.support import START_TIME

LARGE_ID = 2**55
NAMES = [
    "lamp",
    "Lamp",
    " lamp ",
    "",
    "été",
    "ÉTÉ",
    "🪑" * 50,
    "a:b",
    'say "hi"\n',
    "true",
    "[x]",
]
NAMES += [f"stool-{number}" for number in range(14)]
NEW_NAMES = ["x" * 50, "x" * 51, *(f"new-{number}" for number in range(12))]
DESCRIPTIONS = [None, "", "Plain.", "Plain.", "back\\slash\t", "🪑" * 250, "y" * 251]
PRICES = [
    0.0,
    -5.0,
    1.0,
    250.0,
    500.0,
    500.00001,
    500.5,
    1000.0,
    2000.0,
    9999.99,
    10000.0,
    1e6,
]
TAXES = [0.0, 0.125, 0.25, 0.15, 0.15, 0.35, None]
IDS = [*range(-1, 20), *range(LARGE_ID, LARGE_ID + 12)]

NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "731",
    '"text"',
    "[]",
    '[{"item_id": 1}]',
    '{"item_id": 1, "pri',
]
NON_OBJECT_PAYLOADS += [
    '{"price": [700], "item_id": 3',
    r'{"item_name": "a\q, "price": 700}',
]
INVALID_VALUES = [None, True, "700", "", "n/a", [700], {"price": 9}, 12.5, 7]

NUMBER_LINES = [
    "1",
    " 7 ",
    "1.9",
    "-1.9",
    "5.",
    ".5",
    ".",
    "-.",
    "+3",
    "",
    "-",
    "x",
    "1e2",
    "1.2.3",
]
NUMBER_LINES += [
    "2147483647",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "1 2",
]
NUMBER_LINES += [
    "0" * 40 + "12",
    "9" * 40,
    "\t8\r\n",
    "\x7f4\x01",
    "\xa07",
    "１２",
    "0x10",
    "NaN",
]
COLON_NUMBERS = [
    "600",
    " 600.5 ",
    "-1.5e3",
    "+.5",
    "5.",
    "",
    "1f",
    "NaN",
    "0x1p3",
    "1,5",
    "\t7",
]


def generate_edge_case_tables(seed=0):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    catalog = [(item_id, *_random_item_values(rng)) for item_id in rng.sample(IDS, 26)]
    serving = {
        item_id: (item_id, *_random_item_values(rng)) for item_id in rng.sample(IDS, 20)
    }
    serving |= {row[0]: row for row in catalog[:6]} | {77: (77, *[None] * 5)}
    messages = _random_messages(rng)
    return {
        "catalog_items": catalog,
        "serving_items": list(serving.values()),
        "topic_messages": messages,
        "saved_offsets": [
            ("serving", 0, sorted(row[3] for row in messages if row[2] == 0)[40]),
            ("serving", 1, 2 * LARGE_ID),
            ("serving", 9, 5),
            ("counter", 0, 0),
            ("counter", 2, 100),
        ],
        "item_requests": generate_edge_case_requests(rng, catalog),
        "posted_bodies": [
            (
                LARGE_ID + 3 * number,
                _random_name(rng),
                rng.choice([None, *[_random_json_text(rng)] * 20]),
            )
            for number in range(200)
        ],
        "file_lines": _random_file_lines(rng),
        "number_lines": list(enumerate(NUMBER_LINES * 3, start=LARGE_ID)),
        "colon_lines": [(number, _random_colon_line(rng)) for number in range(80)],
        "suite_rules": [
            (1, "item_warning", "not_null", "description", None, None, None, None),
            (2, "item_warning", "between", "price", 500.0, 10000.0, True, None),
            (10, "amounts", "between", "tax", 0.125, 0.25, False, True),
            (9, "amounts", "between", "tax_with_price", None, 1000.0, True, None),
            (LARGE_ID, "amounts", "between", "item_id", 1.0, 2.0, None, None),
            (11, "open", "between", "price", None, None, True, True),
            (12, "a/b 'c'", "not_null", "Price", None, None, None, None),
            (13, "a/b 'c'", "between", "item_name", 1.0, 50.0, None, None),
            (14, "", "unique", "item_id", None, None, None, None),
        ],
        "rule_results": _random_rule_results(rng),
        "rule_tolerances": [
            (1, 0.5),
            (2, 0.75),
            (9, None),
            (10, -1.0),
            (12, 1.0),
            (99, 0.5),
        ],
    }


def generate_edge_case_requests(rng, catalog, count=500):
    """Generate a shuffled log of mixed requests, with deletes targeting existing, new and unknown ids."""
    highest_id = max((row[0] for row in catalog), default=0)
    ids = [None, *IDS, *range(highest_id + 1, highest_id + 25)]
    kinds = (
        ["upsert"] * 7
        + ["update", "delete", "get_id", "get_name"] * 3
        + ["bulk", "bulk", "patch"]
    )
    rows, seq = [], LARGE_ID
    for index in range(count):
        seq += rng.choice([1, 1, 2, 10**6])
        kind = rng.choice(kinds)
        body = _random_body(rng) if kind in ("upsert", "update") else (None,) * 4
        path_id = rng.choice(ids) if kind in ("delete", "get_id") else None
        path_name = (
            rng.choice([None, *[_random_name(rng)] * 20])
            if kind in ("upsert", "get_name")
            else None
        )
        if kind == "upsert" and rng.random() < 0.7:
            path_name = body[0]
        entries = None
        if kind == "bulk" and rng.random() < 0.9:
            entries = [
                rng.choice([None, *[_random_body(rng)] * 40])
                for _ in range(rng.randrange(6))
            ]
        rows.append(
            (
                seq,
                _random_timestamp(rng, index / count),
                kind,
                path_id,
                path_name,
                *body,
                entries,
            )
        )
    rng.shuffle(rows)
    return rows


def _random_name(rng):
    return "lamp" if rng.random() < 1 / 3 else rng.choice(NAMES + NEW_NAMES)


def _random_timestamp(rng, progress):
    """Return a roughly increasing timestamp over two days, at or one microsecond past a ten-minute boundary."""
    steps = int(progress * 280) - rng.choice([0, 0, 0, 1, 3, 150])
    return START_TIME + timedelta(
        minutes=10 * steps, microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_item_values(rng):
    price, tax = rng.choice(PRICES), rng.choice(TAXES)
    total = rng.choice([price + (tax or 0)] * 3 + [None, price * 2])
    return (
        rng.choice(["lamp"] * 6 + NAMES),
        rng.choice(DESCRIPTIONS[:-1]),
        price,
        tax,
        total,
    )


def _random_body(rng):
    name = rng.choice([None, *[_random_name(rng)] * 30])
    price = rng.choice([*PRICES * 4, None, 1e39, 3e38, float("nan"), float("-inf")])
    return name, rng.choice(DESCRIPTIONS), price, rng.choice([*TAXES * 3, 3e38])


def _random_json_text(rng):
    if rng.random() < 0.08:
        return rng.choice(NON_OBJECT_PAYLOADS)
    _, description, price, tax, total = _random_item_values(rng)
    fields = {
        "item_id": 7 if rng.random() < 1 / 3 else rng.choice([*IDS, 2**63 - 1]),
        "item_name": _random_name(rng),
        "description": rng.choice([description] * 9 + DESCRIPTIONS[-1:]),
        "price": price,
        "tax": tax,
        "tax_with_price": total,
    }
    target_field = rng.choice(list(fields))
    fault_sample = rng.random()
    if fault_sample < 0.15:
        fields[target_field] = rng.choice(INVALID_VALUES)
    elif fault_sample < 0.25:
        fields[rng.choice([target_field.title(), "price_with_tax", "é", "a.b"])] = (
            fields.pop(target_field)
        )
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _random_messages(rng, count=500):
    rows, offsets = [], [LARGE_ID, LARGE_ID, 3]
    for index in range(count):
        key = rng.choice(["7", "7", "7", None, "", "8", "08", "9"])
        value = rng.choice(
            [None, b"\x80\x04\xff", *[_random_json_text(rng).encode()] * 30]
        )
        sent_at = _random_timestamp(rng, index / count)
        for _ in range(rng.choice([1] * 9 + [2])):
            partition = rng.randrange(len(offsets))
            offsets[partition] += rng.choice([1, 1, 1, 2])
            rows += [(key, value, partition, offsets[partition], sent_at)] * rng.choice(
                [1, 1, 1, 3]
            )
    rng.shuffle(rows)
    return rows


def _random_file_lines(rng):
    rows = [("blank.json", 1, START_TIME, " \t")]
    for index, file_name in enumerate(
        ["Z.json", "é.json", "𐀀.json", "ｚ.json", *"abcdefghijklmnop"]
    ):
        landed_at = _random_timestamp(rng, index / 20)
        for line_no in range(1, rng.choice([2, 2, 3, 3, 40])):
            rows.append((file_name, line_no, landed_at, _random_json_text(rng)))
    return rows


def _random_colon_line(rng):
    item_id = rng.choice(
        ["7", " +8 ", "-1", "99", "1.0", "", str(2**63 - 1), str(2**63)]
    )
    text_fields = [rng.choice(NAMES), rng.choice(["", " Plain. "])]
    fields = [item_id, *text_fields, *(rng.choice(COLON_NUMBERS) for _ in range(4))]
    return ":".join(fields[: rng.choice([0, 5, 6, 6, 6, 7])])


def _random_rule_results(rng):
    rows = []
    for run in range(120):
        asset = rng.choice(["shop", "shop", "Shop", "other"])
        run_at = _random_timestamp(rng, run // 3 / 40)
        for rule_id in rng.sample([1, 2, 3], rng.choice([2, 3])):
            counts = [
                rng.choice([0, 100, 100, 640, None]),
                rng.choice([0, 0, 0, 20, 100, None]),
            ]
            unexpected_count = rng.choice([0, 0, 0, 1, 2, 60, None])
            suite = "amounts" if rule_id == 3 else "item_warning"
            row = (
                LARGE_ID - run,
                rule_id,
                suite,
                asset,
                run_at,
                *counts,
                unexpected_count,
                unexpected_count == 0,
            )
            rows += [row] * rng.choice([1, 1, 2])
    return rows
