"""Sketches of large columns: Bloom filters for membership and Misra-Gries for frequent items."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.frames import create_local_df
from itemflow.operators.keyed import lookup

# A value sets one bit in each 64-bit word of one block. At 12 bits per value, the false positive
# rate is about 1 in 200.
WORDS_PER_BLOCK = 8
BITS_PER_VALUE = 12


def bloom_block_count(num_values: int) -> int:
    """Return the number of Bloom filter blocks needed for ``num_values`` values."""
    return max(1, math.ceil(num_values * BITS_PER_VALUE / (64 * WORDS_PER_BLOCK)))


def build_bloom_filter(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    """Build a split-block Bloom filter over ``column``, as rows of ``block`` and ``words``.

    The filter is a distributed table, so no task has to hold all of it in memory.
    """
    words = F.array(*(F.bit_or(mask) for mask in _bits(column)))
    return df.groupBy(_block_index(column, num_blocks).alias("block")).agg(
        words.alias("words")
    )


def probe_bloom_filter(
    df: DataFrame,
    column: str,
    bloom_filter: DataFrame,
    num_blocks: int,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, which is false only if the value is definitely not in the filter."""
    might_contain = F.col("words").isNotNull()
    for word_index, mask in enumerate(_bits(column)):
        might_contain &= F.get("words", word_index).bitwiseAND(mask) != 0
    keyed_df = df.withColumn("block", _block_index(column, num_blocks))
    joined_df = lookup(keyed_df, bloom_filter, ["block"], [column])
    return joined_df.select(*df.columns, might_contain.alias(output_column))


def merge_frequent_items(
    summary: DataFrame, counts: DataFrame, num_counters: int
) -> DataFrame:
    """Merge exact ``counts`` into a Misra-Gries ``summary``; both have a key column and ``count``.

    The result has at most ``num_counters`` rows. Regardless of how the input was batched, a key's
    count is underestimated by at most ``total / (num_counters + 1)`` (Agarwal et al., "Mergeable
    summaries", PODS 2012).
    """
    key = summary.columns[0]
    merged_df = (
        summary.unionByName(counts).groupBy(key).agg(F.sum("count").alias("count"))
    )
    top_rows = merged_df.orderBy(F.desc("count"), key).take(num_counters + 1)
    decrement = top_rows[num_counters]["count"] if len(top_rows) > num_counters else 0
    frequent_items = [
        (value, count - decrement) for value, count in top_rows if count > decrement
    ]
    return create_local_df(summary.sparkSession, frequent_items, summary.schema)


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks))


def _bits(column: str) -> list[Column]:
    """Return a single-bit mask for each word. Only the low six bits of a shift distance are used."""
    return [
        F.expr(
            f"shiftleft(1L, CAST((xxhash64('bits', `{column}`) >> {6 * word_index}) & 63 AS INT))"
        )
        for word_index in range(WORDS_PER_BLOCK)
    ]
