"""Exact column statistics (profiles, medians and outlier bounds) and seeded sampling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from itemflow.frames import cached, materialize, union_by_name
from itemflow.functions.amounts import is_finite
from itemflow.operators.ordered import KeyedOrder, RunningAggregate
from itemflow.operators.skew import get_split_count


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row, null and distinct counts and the min, max and mean of each column.

    Min, max and mean use finite values for numeric columns and string length for all others.
    """
    column_stats, distinct_counts = [], []
    for field in df.schema:
        name = F.lit(field.name).alias("column_name")
        magnitude = _magnitude(field)
        column_stats.append(
            F.struct(
                name,
                F.count("*").alias("row_count"),
                F.count_if(F.col(field.name).isNull()).alias("null_count"),
                F.min(magnitude).alias("min_value"),
                F.max(magnitude).alias("max_value"),
                F.avg(magnitude).alias("mean_value"),
            )
        )
        distinct_df = df.select(field.name).distinct()
        distinct_counts.append(
            distinct_df.agg(name, F.count(field.name).alias("distinct_count"))
        )

    stats_df = df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    return stats_df.join(union_by_name(*distinct_counts), "column_name").select(
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "min_value",
        "max_value",
        "mean_value",
    )


def seeded_sample(df: DataFrame, row_id: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement. The result is independent of input order.

    Selects the rows with the lowest hashes. Each task returns its own top N, so the input is
    coalesced to limit the number of tasks.
    """
    coalesced_df = df.coalesce(get_split_count(df.sparkSession))
    return coalesced_df.orderBy(F.xxhash64(F.lit(str(seed)), row_id), row_id).limit(
        size
    )


def exact_median(
    df: DataFrame, key_columns: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of the non-null ``value_column`` per key, as ``output_column``.

    Spark's ``median`` buffers all of a key's values in one task's memory. This uses sliced running
    counts instead, to find the values with at most half of the rows on either side.
    """
    counts = materialize(df.groupBy(*key_columns, value_column).count())
    running_count = RunningAggregate(F.sum, F.col("count"))
    ranked_df = KeyedOrder(counts, key_columns, [value_column]).running(
        counts, {"below": running_count}, {"above": running_count}
    )
    middle_df = ranked_df.filter(
        "abs(coalesce(below, 0) - coalesce(above, 0)) <= count"
    )
    return middle_df.groupBy(*key_columns).agg(
        ((F.min(value_column) + F.max(value_column)) / 2).alias(output_column)
    )


@dataclass
class TrimmedRange:
    """A column's range and count after outlier removal, and the number of passes that removed values."""

    column_name: str
    min_value: float | None = None
    max_value: float | None = None
    kept_count: int = 0
    rounds: int = 0


def trim_outliers(
    df: DataFrame,
    columns: Sequence[str],
    num_stddevs: float = 3.0,
    max_passes: int = 20,
) -> list[TrimmedRange]:
    """Iteratively drop finite values over ``num_stddevs`` standard deviations from the mean (sigma clipping).

    The table is scanned once to count each distinct value. Each pass then runs one small query
    over those counts, covering all columns.
    """
    double_df = df.select(*(F.col(name).cast("double") for name in columns))
    values = double_df.unpivot([], list(columns), "column_name", "value")
    ranges = {name: TrimmedRange(name) for name in columns}
    states = {name: _TrimState(F.lit(True), origin=0.0) for name in columns}
    with cached(
        values.filter(is_finite(F.col("value"))).groupBy(*values.columns).count()
    ) as counts:
        while states:
            stats, previous_states, states = (
                _compute_trim_stats(counts, states),
                states,
                {},
            )
            for name, count, low, high, mean_offset, mean_sq_offset in stats:
                result, state = ranges[name], previous_states[name]
                mean, variance = (
                    state.origin + mean_offset,
                    mean_sq_offset - mean_offset**2,
                )
                if (
                    low < high
                    and mean != state.origin
                    and variance < 1e-6 * mean_sq_offset
                ):
                    # A distant origin causes catastrophic cancellation in the variance. Recenter and retry.
                    states[name] = state._replace(origin=mean)
                elif count != result.kept_count:
                    result.rounds += count < result.kept_count
                    result.min_value, result.max_value, result.kept_count = (
                        low,
                        high,
                        count,
                    )
                    if low < high and result.rounds < max_passes:
                        is_inlier = F.abs(
                            F.col("value") - mean
                        ) <= num_stddevs * math.sqrt(variance)
                        states[name] = _TrimState(
                            is_inlier & F.col("value").between(low, high), mean
                        )
    return list(ranges.values())


class _TrimState(NamedTuple):
    """A column's inlier predicate and the origin used to center its variance calculation."""

    keeps: Column
    origin: float


def _compute_trim_stats(counts: DataFrame, states: dict[str, _TrimState]) -> list[Row]:
    """Compute the count, min, max, mean offset and mean squared offset of each column's inliers."""
    offsets = (
        F.when(
            (F.col("column_name") == name) & state.keeps, F.col("value") - state.origin
        )
        for name, state in states.items()
    )
    inliers = counts.withColumn("offset", F.coalesce(*offsets)).filter(
        "offset IS NOT NULL"
    )
    agg_exprs = (
        "sum(count)",
        "min(value)",
        "max(value)",
        "sum(count * offset) / sum(count)",
        "sum(count * offset * offset) / sum(count)",
    )
    return inliers.groupBy("column_name").agg(*map(F.expr, agg_exprs)).collect()


def _magnitude(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        return F.when(is_finite(column), column.cast("double"))
    return F.length(column.cast("string")).cast("double")
