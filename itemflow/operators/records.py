"""Record parsing and serialization. All transforms are stateless and support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemflow.functions.json_values import (
    preserve_raw_value,
    is_json_object,
    to_json_object,
)
from itemflow.functions.parsing import lenient_int, parse_as
from itemflow.functions.text import is_blank
from itemflow.schemas import (
    ITEM_SCHEMA,
    ITEM_FIELDS,
    MESSAGE_ID_COLUMNS,
    STRING,
    select_fields,
    record,
)

_CORRUPT_RECORD_COLUMN = "_flawed_text"


def decode_json(
    df: DataFrame, source_column: str, schema: StructType = ITEM_SCHEMA, **options: str
) -> DataFrame:
    """Parse the JSON in ``source_column``, adding ``is_object`` and the fields of ``schema``.

    Malformed input never raises. Missing or mistyped fields are null, except that string fields keep
    values of other types as JSON text. If the input is not a single complete object, all fields are null.
    ``options`` are passed to Spark's JSON parser.
    """
    json_text = F.col(source_column).cast("string")
    parse_schema = record(schema, **{_CORRUPT_RECORD_COLUMN: STRING})
    parse_expr = F.from_json(
        json_text,
        parse_schema,
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, **options},
    )
    # The explode blocks predicate pushdown. Without it, each filter would parse the JSON again.
    parsed_df = df.withColumn("_parsed", F.explode(F.array(parse_expr)))

    parsed = F.col("_parsed")
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    is_object = parsed.isNotNull() & (
        corrupt_record.isNull() | is_json_object(corrupt_record)
    )
    fields = {}
    for field in schema:
        value = parsed[field.name]
        if field.dataType == STRING:
            value = preserve_raw_value(value, json_text, field.name)
        fields[field.name] = F.when(F.col("is_object"), value)
    return (
        parsed_df.withColumn("is_object", is_object).withColumns(fields).drop("_parsed")
    )


def decode_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the given item fields (all six by default), parsed from each topic message's value."""
    return decode_json(
        messages, "msg_value", select_fields(ITEM_SCHEMA, *(fields or ITEM_FIELDS))
    )


def decode_priced_messages(messages: DataFrame) -> DataFrame:
    """Return the item id, price, message position and send time of messages with an id and a price."""
    decoded_df = decode_messages(messages, "item_id", "price")
    priced_df = decoded_df.filter("item_id IS NOT NULL AND price IS NOT NULL")
    return priced_df.select("item_id", "price", *MESSAGE_ID_COLUMNS, "sent_at")


def decode_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Drop blank lines and add the given item fields (all six by default), parsed from each JSON line."""
    non_blank_df = lines.filter(~is_blank(F.col("line_text")))
    return decode_json(
        non_blank_df, "line_text", select_fields(ITEM_SCHEMA, *(fields or ITEM_FIELDS))
    )


def encode_messages(items: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Serialize items as topic messages, keyed by id to preserve the order of each item's versions."""
    return items.select(
        F.col("item_id").cast("string").alias("msg_key"),
        to_json_object(ITEM_FIELDS).cast("binary").alias("msg_value"),
        *extra_columns,
    )


def split_lines(
    lines: DataFrame, schema: StructType = ITEM_SCHEMA, separator: str = ":"
) -> DataFrame:
    """Parse unquoted, delimited ``line_text`` by position, adding ``is_short`` and the fields of ``schema``.

    ``separator`` is a regular expression. Extra fields are ignored and invalid numbers become null.
    If a line has too few fields, all of its fields are null.
    """
    parts = F.col("_parts")
    is_short = F.size(parts) < len(schema)
    fields = {
        field.name: F.when(~is_short, parse_as(F.get(parts, index), field.dataType))
        for index, field in enumerate(schema)
    }
    return (
        lines.withColumn("_parts", F.split("line_text", separator, len(schema) + 1))
        .withColumns({"is_short": is_short, **fields})
        .drop("_parts")
    )


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Add ``number``: ``line_text`` parsed as a 32-bit integer, or null if invalid."""
    return lines.withColumn("number", lenient_int(F.col("line_text")))


def conform_to_schema(df: DataFrame, schema: StructType = ITEM_SCHEMA) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with null and dropping extras."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def with_schema_differences(
    df: DataFrame, source_column: str, schema: StructType = ITEM_SCHEMA
) -> DataFrame:
    """Compare JSON keys with ``schema``, adding ``absent_fields`` (missing) and ``dropped_fields`` (extra)."""
    json_keys = F.json_object_keys(source_column)
    expected_keys = F.lit(schema.names)
    return df.withColumns(
        {
            "absent_fields": F.array_join(
                F.array_except(expected_keys, json_keys), ","
            ),
            "dropped_fields": F.array_join(
                F.sort_array(F.array_except(json_keys, expected_keys)), ","
            ),
        }
    )
