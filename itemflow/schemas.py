"""Explicit schema definitions. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


ITEM_SCHEMA = record(
    item_id=LONG,
    item_name=STRING,
    description=STRING,
    price=FLOAT,
    tax=FLOAT,
    tax_with_price=FLOAT,
)
ITEM_FIELDS = tuple(ITEM_SCHEMA.names)
AMOUNT_COLUMNS = ("price", "tax", "tax_with_price")

# Column widths of the item table, in characters.
MAX_NAME_LENGTH = 50
MAX_DESCRIPTION_LENGTH = 250

BODY_SCHEMA = record(item_name=STRING, description=STRING, price=DOUBLE, tax=DOUBLE)
REQUEST_SCHEMA = record(
    record(
        seq=LONG, received_at=TIMESTAMP_NTZ, kind=STRING, path_id=LONG, path_name=STRING
    ),
    BODY_SCHEMA,
    entries=ArrayType(BODY_SCHEMA),
)
UPSERT_REQUEST_SCHEMA = record(record(seq=LONG, path_name=STRING), BODY_SCHEMA)
POSTED_BODY_SCHEMA = record(seq=LONG, path_name=STRING, body_text=STRING)

MESSAGE_POSITION_SCHEMA = record(msg_partition=INT, msg_offset=LONG)
MESSAGE_SCHEMA = record(
    record(msg_key=STRING, msg_value=BINARY),
    MESSAGE_POSITION_SCHEMA,
    sent_at=TIMESTAMP_NTZ,
)
SAVED_OFFSET_SCHEMA = record(consumer_name=STRING, msg_partition=INT, next_offset=LONG)

# Rows with the same MESSAGE_ID_COLUMNS are identical redeliveries of one message, so ``distinct``
# deduplicates them. MESSAGE_ORDER_COLUMNS sorts an item's messages from oldest to latest.
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_ORDER_COLUMNS = ("msg_offset", "msg_partition")

TEXT_LINE_SCHEMA = record(line_no=LONG, line_text=STRING)
LINE_POSITION_SCHEMA = record(file_name=STRING, line_no=LONG)
FILE_LINE_SCHEMA = record(
    LINE_POSITION_SCHEMA, landed_at=TIMESTAMP_NTZ, line_text=STRING
)
LINE_ORDER_COLUMNS = ("file_name", "line_no")

RULE_SCHEMA = record(
    rule_id=LONG,
    suite_name=STRING,
    rule_kind=STRING,
    column_name=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    strict_min=BOOLEAN,
    strict_max=BOOLEAN,
)
RULE_TOLERANCE_SCHEMA = record(rule_id=LONG, allowed_share=DOUBLE)
RULE_COUNTS_SCHEMA = record(
    element_count=LONG, missing_count=LONG, unexpected_count=LONG
)
RULE_RESULT_SCHEMA = record(
    record(
        run_id=LONG,
        rule_id=LONG,
        suite_name=STRING,
        asset_name=STRING,
        run_at=TIMESTAMP_NTZ,
    ),
    RULE_COUNTS_SCHEMA,
    success=BOOLEAN,
)
