"""Filter a large table by another table's keys without shuffling the large table.

Keys that fit within the session's broadcast threshold are broadcast directly. Larger key sets use a
fixed-size Bloom filter, and only the rows that pass it go through an exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.frames import fits_broadcast, get_unused_column_name

# Bloom filter size in 64-bit words. Only non-zero words are broadcast.
FILTER_WORDS = 2**20


def filter_position_sql(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL for the Bloom filter word index and bit mask of the ``key`` expressions."""
    key_hash = f"xxhash64({', '.join(key)})"
    return (
        f"pmod({key_hash} >> 6, {FILTER_WORDS})",
        f"shiftleft(1L, CAST({key_hash} & 63 AS INT))",
    )


def split_by_keys(
    df: DataFrame, filter_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``filter_df`` and rows whose key definitely is not."""
    keys = filter_df.select(*key)
    if fits_broadcast(keys):
        return tuple(
            _filter_join(df, F.broadcast(keys), how)
            for how in ("left_semi", "left_anti")
        )
    word_col = get_unused_column_name(df, "_word")
    bits_col = get_unused_column_name(df, "_bits")
    key_casts = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        for field in keys.schema
    ]
    word_index, bit_mask = map(F.expr, filter_position_sql(key_casts))
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    might_match = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose ``key`` may be in ``filter_df``. Follow with an exact join to drop false positives."""
    return split_by_keys(df, filter_df, key)[0]


def semi_join(df: DataFrame, filter_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``filter_df``."""
    keys = filter_df.select(*key)
    candidates = prefilter_by_keys(df, filter_df, key)
    return (
        candidates
        if fits_broadcast(keys)
        else _filter_join(candidates, keys.distinct(), "left_semi")
    )


def anti_join(df: DataFrame, filter_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``filter_df``."""
    keys = filter_df.select(*key)
    candidates, unmatched = split_by_keys(df, keys, key)
    if fits_broadcast(keys):
        return unmatched
    return unmatched.unionByName(_filter_join(candidates, keys.distinct(), "left_anti"))


def _filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a semi or anti join, preserving column order."""
    renamed = keys.toDF(
        *(get_unused_column_name(df, f"_key_{name}") for name in keys.columns)
    )
    column_pairs = zip(keys.columns, renamed.columns, strict=True)
    return df.join(
        renamed,
        [F.col(f"`{left}`") == F.col(f"`{right}`") for left, right in column_pairs],
        how,
    )
