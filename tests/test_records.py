"""Tests for record decoding, parsing and validation. The malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from itemflow.frames import create_local_df
from itemflow.operators import records
from itemflow.operators.validation import validate_bodies
from itemflow.schemas import BODY_SCHEMA, ITEM_SCHEMA, ITEM_FIELDS, STRING, record
from tests.odd_data import generate_edge_case_tables
from tests.support import assert_same_rows, float32, physical_plan

NULL_ROW = (None,) * 6


def make_lines_df(spark, cases):
    return create_local_df(spark, [(text,) for text in cases], record(line_text=STRING))


def expected(cases):
    return [(text, *result) for text, result in cases.items()]


@pytest.fixture(params=["true", "false"])
def ansi_or_not(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_json_decoding(ansi_or_not):
    cases = {
        '{"item_id": 1, "price": 500.00001, "Tax": 1}': (
            True,
            1,
            None,
            None,
            500.0,
            None,
            None,
        ),
        '{"item_id": 1.0, "price": "600", "tax": 2}': (
            True,
            None,
            None,
            None,
            None,
            2.0,
            None,
        ),
        '{"item_id": 9223372036854775808, "tax": 1e40}': (
            True,
            *NULL_ROW[:4],
            math.inf,
            None,
        ),
        '{"price": {"tax": 3}, "item_id": 4}': (True, 4, *NULL_ROW[:5]),
        '{"item_name": 12345678.50, "description": [1]}': (
            True,
            None,
            "12345678.50",
            "[1]",
            *NULL_ROW[:3],
        ),
        '{"x": {"item_name": 2.0}, "item_name": "1.50"}': (
            True,
            None,
            "1.50",
            *NULL_ROW[:4],
        ),
        " {} ": (True, *NULL_ROW),
        r'{"item_name": "a\q, "price": 700}': (False, *NULL_ROW),
        '{"item_id": 1, "price": 7': (False, *NULL_ROW),
        '[{"item_id": 1}]': (False, *NULL_ROW),
        "null": (False, *NULL_ROW),
        "": (False, *NULL_ROW),
        None: (False, *NULL_ROW),
    }
    assert_same_rows(
        records.decode_json(make_lines_df(ansi_or_not, cases), "line_text"),
        expected(cases),
    )


def test_filters_do_not_reparse_json(spark):
    lines_df = spark.range(1).select(F.col("id").cast("string").alias("line_text"))
    decoded_df = records.decode_json(lines_df, "line_text").filter(
        "price > 500 AND item_id IS NOT NULL"
    )
    assert physical_plan(decoded_df).count("from_json(") == 1


def test_messages_round_trip(spark):
    boundary_rows = [
        (2**63 - 1, "\x00 ", "1.50", math.inf, math.nan, 1e-45),
        (-(2**63), *NULL_ROW[:5]),
    ]
    items_df = create_local_df(
        spark, generate_edge_case_tables()["catalog_items"] + boundary_rows, ITEM_SCHEMA
    )
    messages_df = records.encode_messages(items_df)
    assert_same_rows(
        records.decode_messages(messages_df).select(*ITEM_FIELDS), items_df.collect()
    )
    json_keys_df = messages_df.select(
        F.json_object_keys(F.col("msg_value").cast("string"))
    ).distinct()
    assert_same_rows(json_keys_df, [(list(ITEM_FIELDS),)])


def test_lenient_integer_parsing(ansi_or_not):
    cases = {
        " 7 ": 7,
        "1.9": 1,
        "-1.9": -1,
        "5.": 5,
        ".5": 0,
        ".": 0,
        "+0012": 12,
        "\t8\n": 8,
    }
    cases |= {"-2147483648.9": -(2**31), "0" * 50 + "3": 3}
    cases |= dict.fromkeys(
        ["", "-", "x", "1e2", "2147483648", "1 2", "\xa07", "٣", None]
    )
    assert_same_rows(
        records.parse_numbers(make_lines_df(ansi_or_not, cases)), cases.items()
    )


def test_colon_delimited_line_parsing(ansi_or_not):
    cases = {
        " 1 : a ::6e2:.5:600.5:extra": (False, 1, " a ", "", 600.0, 0.5, 600.5),
        "1.0:a:b: c:NaN:1f": (False, None, "a", "b", None, None, None),
        ":::::": (False, None, "", "", None, None, None),
        "1:a:d:600:0.1": (True, *NULL_ROW),
        "": (True, *NULL_ROW),
    }
    assert_same_rows(
        records.split_lines(make_lines_df(ansi_or_not, cases)), expected(cases)
    )


def test_request_body_validation(ansi_or_not):
    null_body = NULL_ROW[:4]
    cases = {
        '{"item_name": "", "price": " 1e2 ", "x": 1}': ("", "", None, 100.0, None),
        '{"item_name": 1.50, "description": "true", "price": 3, "tax": "-.5"}': (
            ("", "1.50", "true", 3.0, -0.5)
        ),
        '{"item_name": true, "description": [], "price": "NaN", "tax": ""}': (
            ("item_name,description,price,tax", *null_body)
        ),
        '{"item_name": null, "Price": 1, "tax": null}': ("item_name,price", *null_body),
        '{"item_name": "a", "price": 1, "tax": "null"}': ("tax", *null_body),
        '{"item_name": "a", "price": 1, "tax": []}': ("tax", *null_body),
        '"{}"': ("body", *null_body),
        None: ("body", *null_body),
    }
    validated_df = validate_bodies(make_lines_df(ansi_or_not, cases), "line_text")
    assert_same_rows(
        validated_df.select("line_text", "errors", *BODY_SCHEMA.names), expected(cases)
    )


def test_conform_to_schema_adds_missing_and_drops_extra_columns(spark):
    legacy_df = spark.sql("SELECT 300.15 AS price_with_tax, 0.15 AS tax, 1 AS item_id")
    conformed_df = records.conform_to_schema(legacy_df)
    assert conformed_df.dtypes == create_local_df(spark, [], ITEM_SCHEMA).dtypes
    assert_same_rows(conformed_df, [(1, None, None, None, float32(0.15), None)])
