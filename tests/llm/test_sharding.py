"""Shard sizes are proportional to their weights, and resharding moves as few records as possible."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from itemflow.llm.sharding import (
    assign_shards,
    document_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import SCHEMAS, documents, edge_case_rows
from tests.support import assert_same_rows, write_tables

WEIGHTS = {0: 1.0, 1: 1.0, 5: 2.0, 9: 4.0}


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_assigns_shards_by_weight_with_contiguous_slots_regardless_of_partitioning(
    keys,
):
    rows = assign_shards(keys, WEIGHTS).collect()
    assert_contiguous_slots(rows)
    assert Counter(row.shard for row in rows) == pytest.approx(
        {shard: 5000 * weight for shard, weight in WEIGHTS.items()}, rel=0.05
    )
    int_keys_df = keys.repartition(3).select(F.col("doc_id").cast("int"))
    assert sorted(assign_shards(int_keys_df, WEIGHTS).collect()) == sorted(rows)


@pytest.mark.parametrize(
    ("changed", "side", "shard", "share"),
    [
        (WEIGHTS | {3: 2.0}, "new_shard", 3, 2 / 10),
        ({0: 1.0, 1: 1.0, 9: 4.0}, "old_shard", 5, 2 / 8),
        (WEIGHTS | {0: 3.0}, "new_shard", 0, 3 / 10 - 1 / 8),
    ],
)
def test_records_move_only_to_or_from_the_changed_shard(
    keys, changed, side, shard, share
):
    move_counts = dict(
        find_shard_moves(keys, WEIGHTS, changed).groupBy(side).count().collect()
    )
    assert move_counts == pytest.approx({shard: 40_000 * share}, rel=0.05)


def test_edge_case_rows_keep_their_columns_and_can_be_written(spark, tmp_path):
    docs_df = documents(spark, edge_case_rows() + [(7, "one key")] * 30)
    rows = assign_shards(docs_df.withColumn("slot", F.lit("stale")), WEIGHTS).collect()
    assert_contiguous_slots(rows)
    assert_same_rows([row[:-2] for row in rows], docs_df.collect())
    assert len({row.shard for row in rows if row.doc_id == 7}) == 1
    write_shards(docs_df, WEIGHTS, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), [row[:-1] for row in rows]
    )
    assert assign_shards(documents(spark, []), WEIGHTS).collect() == []


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: 1.0, 1: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), weights)


def test_adding_a_shard_moves_documents_only_to_the_new_shard(spark, tmp_path):
    docs = edge_case_rows() + [(doc_id, "text") for doc_id in range(100, 900)]
    rows = document_shards(
        spark, write_tables(tmp_path, {"documents": docs}, SCHEMAS)
    ).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "key")
            for doc_id, text in encoded_docs
        ],
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
