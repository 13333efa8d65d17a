"""Skew-resistant reductions and joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.frames import fits_broadcast, get_unused_column_name, is_tiny
from itemflow.operators.skew import estimate_key_splits


def last_per_key(
    df: DataFrame, key: Sequence[str | Column], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order`` with nulls first.

    Spark also applies the one-row limit on the map side, so a hot key shuffles only one row per task.
    """
    return _top_row_per_key(df, key, [F.desc(name) for name in order])


def first_per_key(
    df: DataFrame, key: Sequence[str | Column], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``. See ``last_per_key``."""
    return _top_row_per_key(df, key, [F.asc(name) for name in order])


def null_distinct_grouping_key(key: str, row_id: Sequence[str]) -> list[Column]:
    """Return grouping columns that keep rows with a null ``key`` distinct by their ``row_id``."""
    is_null_key = F.col(key).isNull()
    return [F.col(key), *(F.when(is_null_key, F.col(name)) for name in row_id)]


def lookup(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``probe_df``, whose join key may be skewed, to a ``lookup_df`` with one row per key.

    The join strategy depends on which side fits within the session's broadcast threshold:

    * The lookup table: broadcast it, unless both sides are tiny and need no exchange at all.
    * Only the probe side, as in streaming: broadcast its keys to prefilter the lookup table, so the
      full table is scanned but not shuffled.
    * Neither: salt the hot keys. Probe rows are salted by ``row_id``, and the lookup row is replicated
      for each salt. Adaptive query execution is not enough, as it cannot split a join whose input is
      an aggregate. Hot keys are detected in ``keys_like`` if given, and otherwise in ``probe_df``.
    """
    if fits_broadcast(lookup_df):
        return _join_if_tiny(probe_df, lookup_df, key, how) or probe_df.join(
            F.broadcast(lookup_df), list(key), how
        )
    if fits_broadcast(probe_df):
        filtered_lookup = lookup_df.join(
            F.broadcast(probe_df.select(*key).distinct()), list(key), "left_semi"
        )
        return probe_df.join(filtered_lookup, list(key), how)
    num_salts = estimate_key_splits(probe_df if keys_like is None else keys_like, key)
    probe_salt = F.pmod(F.hash(*row_id), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    key_casts = {name: F.col(name).cast(probe_df.schema[name].dataType) for name in key}
    salt_col = get_unused_column_name(probe_df, "_salt")
    salted_lookup = lookup_df.withColumns(key_casts).withColumn(salt_col, all_salts)
    return (
        probe_df.withColumn(salt_col, probe_salt)
        .join(salted_lookup, [*key, salt_col], how)
        .drop(salt_col)
    )


def join_unique(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on a key that is not skewed on either side, avoiding an exchange when both sides are tiny."""
    return _join_if_tiny(left, right, key, how) or left.join(right, list(key), how)


def _join_if_tiny(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame | None:
    # A semi join would be pushed below the coalesce and still require exchanges.
    if how != "left_semi" and is_tiny(right) and is_tiny(left):
        return left.coalesce(1).join(
            right.coalesce(1).hint("shuffle_hash"), list(key), how
        )
    return None


def _top_row_per_key(
    df: DataFrame, key: Sequence[str | Column], order: list[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
