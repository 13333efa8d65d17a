"""Column expressions for text normalization, tokenization and reason labels."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the checks that evaluate to true, in order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def normalize_name(name: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
