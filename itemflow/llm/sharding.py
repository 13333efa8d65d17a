"""Assign records to weighted shards using rendezvous hashing.

Each shard is scored by hashing its id with the record's key, and the highest score wins
(Schindelhauer and Schomaker, "Weighted distributed hash tables", SPAA 2005). A shard's scores do
not depend on the other shards, so adding, removing or reweighting one moves records only to or from
that shard. Each shard receives records in proportion to its weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import get_unused_column_name, materialize
from itemflow.llm.corpus import read_table, text_or_empty
from itemflow.operators.ordered import KeyedOrder, RunningAggregate

NUM_SHARDS = 16


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for ``key``, given a mapping of shard ids to positive weights.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated like any other key, and ties go to the higher shard id.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    shards_sql = ", ".join(
        f"struct({int(n)} AS number, {float(w)!r}D AS weight)"
        for n, w in weights.items()
    )

    def score_shard(shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard.number), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-shard.weight / F.ln(uniform)).alias("score"), shard.number.alias("number")
        )

    return F.array_max(F.transform(F.expr(f"array({shards_sql})"), score_shard)).number


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its zero-based ``slot`` in that shard, in deterministic hash order.

    No shard is funneled through a single task. Rows with equal keys, including null, get consecutive
    slots in the same shard. Existing ``shard`` and ``slot`` columns are replaced and other columns are
    preserved. Empty input returns no rows.
    """
    sharded_df = materialize(
        df.drop("shard", "slot").select(
            shard_for_key(F.col(key), weights).alias("shard"),
            F.xxhash64(F.col(key).cast("string")).alias("turn"),
            F.struct("*").alias("row"),
        )
    )
    aggs = {"slot": RunningAggregate(F.sum, F.lit(1))}
    ranked_df = KeyedOrder(sharded_df, ["shard"], ["turn", f"row.{key}"]).running(
        sharded_df, aggs
    )
    return ranked_df.select(
        "row.*", "shard", F.coalesce("slot", F.lit(0)).alias("slot")
    )


def find_shard_moves(
    df: DataFrame,
    old: Mapping[int, float],
    new: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return ``key``, ``old_shard`` and ``new_shard`` for rows that move when the shard weights change."""
    shards = (
        shard_for_key(F.col(key), old).alias("old_shard"),
        shard_for_key(F.col(key), new).alias("new_shard"),
    )
    return df.select(key, *shards).filter("old_shard != new_shard")


def write_shards(
    df: DataFrame, weights: Mapping[int, float], path: str, key: str = "doc_id"
) -> None:
    """Write ``df`` to a new directory as Parquet partitioned by shard; large shards span several files."""
    shard_col = get_unused_column_name(df, "shard")
    sharded_df = df.withColumn(shard_col, shard_for_key(F.col(key), weights))
    sharded_df.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 equal shards, and its shard after adding a 17th."""
    docs = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key(
        F.col("doc_id"), dict.fromkeys(range(NUM_SHARDS + 1), 1.0)
    )
    return assign_shards(docs, dict.fromkeys(range(NUM_SHARDS), 1.0)).withColumn(
        "grown_shard", new_shard
    )
