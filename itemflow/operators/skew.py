"""Data skew estimation, used to partition joins and windows evenly.

Each function scans a few columns once, collects a bounded summary and returns a column expression.
The expression only controls partitioning, so its accuracy does not affect correctness.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.bands import band
from itemflow.functions.times import seconds_since_year_one
from itemflow.schemas import TIMESTAMP_NTZ
from itemflow.session import get_shuffle_partitions

# Splits are hash-partitioned across tasks, so several per task are needed to balance the load.
SPLITS_PER_TASK = 4
MAX_SPLITS = 40_000
MAX_HOT_KEYS = 5000


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits to use for a hot key."""
    return min(SPLITS_PER_TASK * get_shuffle_partitions(spark), MAX_SPLITS)


def estimate_key_splits(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Estimate the split count for each row's key: proportional to frequency for hot keys, otherwise 1.

    A key's frequency is estimated as the fraction of key hash quantiles equal to its hash. This
    bounds the total number of splits across hot keys, however many there are.
    """
    num_quantiles = 2 * min(get_split_count(df.sparkSession), MAX_HOT_KEYS)
    # Quantiles are doubles, so truncate the hash to fit their precision.
    key_hash = (
        f"shiftright(xxhash64({', '.join(f'`{name}`' for name in key_columns)}), 12)"
    )
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    quantiles = df.selectExpr(f"{key_hash} AS key").approxQuantile(
        "key", probabilities, 0.25 / num_quantiles
    )
    hot_key_splits = {
        f"{int(value)}L": count
        for value, count in Counter(quantiles).items()
        if count > 1
    }
    if not hot_key_splits:
        return F.lit(1)
    map_entries = ", ".join(
        f"{value}, {count}" for value, count in hot_key_splits.items()
    )
    return F.expr(
        f"IF({key_hash} IN ({', '.join(hot_key_splits)}), map({map_entries})[{key_hash}], 1)"
    )


def is_hot_key(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Return true for keys that account for more than roughly one split's share of the rows."""
    return estimate_key_splits(df, key_columns) > 1


def slice_by(df: DataFrame, column: str, slices: int | None = None) -> Column:
    """Return a zero-based slice index that evenly range-partitions ``df`` by a numeric or time ``column``.

    Boundaries are quantiles, so gaps and bursts in the data do not skew the slices.
    """
    num_slices = min(slices, MAX_SPLITS) if slices else get_split_count(df.sparkSession)
    if num_slices == 1:
        return F.lit(0)
    position = (
        seconds_since_year_one(F.col(column))
        if df.schema[column].dataType == TIMESTAMP_NTZ
        else F.col(column)
    )
    positions = df.select(position.cast("double").alias("position"))
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return band(
        position,
        sorted(
            set(positions.approxQuantile("position", probabilities, 0.25 / num_slices))
        ),
    )
