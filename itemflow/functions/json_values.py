"""Column expressions for inspecting and serializing JSON."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_object(fields: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isNotNull(), "number")
    )


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is a single complete JSON object; false for null."""
    return json_type(F.try_parse_json(text)).eqNullSafe("object")


def json_field_type(text: Column, field_name: str) -> Column:
    """Return the JSON type of a top-level field, or null if the field is missing."""
    return json_type(
        F.try_variant_get(F.try_parse_json(text), f"$['{field_name}']", "variant")
    )


def preserve_raw_value(decoded: Column, text: Column, field_name: str) -> Column:
    """Restore the original formatting of a string field that ``from_json`` decoded from ``text``.

    ``from_json`` reformats floating-point numbers when reading them as strings: 12345678.50
    becomes 1.23456785E7. Values that look reformatted are parsed again with the number quoted.
    """
    is_reformatted = decoded.between('"', ":") & decoded.rlike(
        r'\A(-?\d+\.\d+(E-?\d+)?|"-?Infinity")\z'
    )
    quoted_json = F.regexp_replace(
        text, rf'("{re.escape(field_name)}"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"'
    )
    return F.when(
        is_reformatted, F.get_json_object(quoted_json, f"$['{field_name}']")
    ).otherwise(decoded)
