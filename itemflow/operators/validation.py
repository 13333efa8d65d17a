"""Validation rules for request bodies, writes and stored records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.amounts import fits_float, total
from itemflow.functions.json_values import json_field_type
from itemflow.functions.parsing import parse_as
from itemflow.functions.text import labels
from itemflow.operators.keyed import lookup
from itemflow.operators.records import decode_json
from itemflow.schemas import (
    BODY_SCHEMA,
    DOUBLE,
    MAX_DESCRIPTION_LENGTH,
    MAX_NAME_LENGTH,
)

# Required fields for request bodies and for items returned by the service.
REQUIRED_IN_BODY = ("item_name", "price")
REQUIRED_IN_STORED_ITEM = ("item_id", "item_name", "price", "tax_with_price")


def validate_bodies(bodies: DataFrame, source_column: str = "body_text") -> DataFrame:
    """Validate raw JSON request bodies, adding ``accepted``, ``errors`` and the typed body fields.

    Text fields accept strings or numbers; amount fields accept numbers or numeric strings.
    ``errors`` lists the invalid fields, or is 'body' if the input is not a JSON object. The typed
    fields are null unless the body is accepted.
    """
    text = F.col(source_column)
    decoded_df = decode_json(
        bodies,
        source_column,
        BODY_SCHEMA,
        allowNonNumericNumbers="false",
        allowSingleQuotes="false",
    )
    values, field_errors = {}, {}
    for field in BODY_SCHEMA:
        parse_field = (
            _parse_amount_field if field.dataType == DOUBLE else _parse_text_field
        )
        values[field.name], field_errors[field.name] = parse_field(text, field.name)
        if field.name in REQUIRED_IN_BODY:
            field_errors[field.name] |= values[field.name].isNull()
    return (
        decoded_df.withColumn(
            "errors", F.when(F.col("is_object"), labels(field_errors)).otherwise("body")
        )
        .withColumn("accepted", F.col("errors") == "")
        .withColumns(
            {name: F.when(F.col("accepted"), value) for name, value in values.items()}
        )
        .drop("is_object")
    )


def lacks_required_fields(body: Column | None = None) -> Column:
    """Check for null required fields in the ``body`` struct, or in top-level columns if it is omitted."""
    name, price = (
        F.col(field) if body is None else body[field] for field in REQUIRED_IN_BODY
    )
    return name.isNull() | price.isNull()


def write_errors(insert_name_column: str | None) -> Column:
    """List the validation errors that prevent a typed body from being stored; empty if it is valid.

    ``insert_name_column`` supplies the name of the new row, or is None if the write cannot insert.
    """
    amounts = (F.col("price"), F.col("tax"), total())
    price_fits, tax_fits, total_fits = (fits_float(amount) for amount in amounts)
    checks = {
        "name_null": F.col("item_name").isNull(),
        "price_null": F.col("price").isNull(),
        "tax_null": F.col("tax").isNull(),
        "amount_not_finite": ~(price_fits & tax_fits & total_fits),
        "description_long": F.length("description") > MAX_DESCRIPTION_LENGTH,
    }
    if insert_name_column:
        checks["name_null"] |= F.col(insert_name_column).isNull()
        checks["name_long"] = F.length(insert_name_column) > MAX_NAME_LENGTH
    return labels(checks)


def missing_fields(required: Sequence[str] = REQUIRED_IN_STORED_ITEM) -> Column:
    """List the ``required`` fields that are null; empty if the record is complete."""
    return labels({name: F.col(name).isNull() for name in required})


def check_constraints(
    records: DataFrame, scope: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Check the item table's constraints, adding ``violations`` and ``accepted`` (true if there are none).

    Ids must be unique within each group defined by the ``scope`` columns. Every record with a
    duplicate id is flagged.
    """
    key_columns = [*scope, "item_id"]
    id_counts = (
        records.filter("item_id IS NOT NULL")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("_uses"))
    )
    row_checks = _row_violations()
    violations = {
        "id_null": row_checks.pop("id_null"),
        "id_repeated": F.col("_uses").isNotNull(),
        **row_checks,
    }
    return (
        lookup(records, id_counts.filter("_uses > 1"), key_columns, row_id)
        .withColumn("violations", labels(violations))
        .withColumn("accepted", F.col("violations") == "")
        .drop("_uses")
    )


def first_violation() -> Column:
    """Return the first row-level item table constraint that a record violates, or null if there is none."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in _row_violations().items())
    )


def _row_violations() -> dict[str, Column]:
    return {
        "id_null": F.col("item_id").isNull(),
        "name_null": F.col("item_name").isNull(),
        "name_long": F.length("item_name") > MAX_NAME_LENGTH,
        "description_long": F.length("description") > MAX_DESCRIPTION_LENGTH,
        "price_null": F.col("price").isNull(),
    }


def _parse_text_field(text: Column, name: str) -> tuple[Column, Column]:
    """Return a decoded text field and a type mismatch flag. Only ambiguous values are reparsed."""
    value = F.col(name)
    is_ambiguous = (
        value.isin("true", "false") | value.startswith("[") | value.startswith("{")
    )
    return value, F.when(is_ambiguous, json_field_type(text, name) != "string")


def _parse_amount_field(text: Column, name: str) -> tuple[Column, Column]:
    """Return an amount decoded from a number or numeric string, and a type mismatch flag."""
    raw_value = F.when(F.col(name).isNull(), F.get_json_object(text, f"$.{name}"))
    value = F.coalesce(F.col(name), parse_as(raw_value, DOUBLE))
    return value, raw_value.isNotNull() & value.isNull()
