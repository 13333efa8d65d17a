"""Streaming deduplication stays exact across batches, restarts and hash collisions."""

import hashlib
from collections import defaultdict
from pathlib import Path

from itemflow.llm.exact_duplicates import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    to_lowercase_bytes,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, delete_last_checkpoint_commit, write_tables

LONG_TEXT = generate_text(1, 6000)
DUPLICATE_CASES = [
    (1, "Été"),
    (2, "ÉTÉ"),
    (3, "ÉTé"),
    (4, LONG_TEXT.upper()),
    (6, LONG_TEXT + "."),
    (None, "A"),
    (5, "b"),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        groups[to_lowercase_bytes(row[1])].append(row)
    return groups


def expected_groups(rows):
    return [
        (
            doc_id,
            group[-1][0],
            len(group),
            rank == len(group),
            hashlib.sha256(text).hexdigest(),
        )
        for text, group in group_duplicates(rows).items()
        for rank, (doc_id, _) in enumerate(group, start=1)
    ]


def test_groups_sample_documents_by_text(spark, sample_data):
    rows = read_table_rows(sample_data, "documents", "doc_id", "text")
    assert_same_rows(exact_duplicate_groups(spark, sample_data), expected_groups(rows))


def test_hash_collisions_and_restarts_do_not_affect_groups(
    space, tmp_path, no_broadcasts
):
    data_dir = tmp_path / "a b%20c"
    batches = [
        edge_case_rows() + [(n, "hot") for n in range(100, 160)],
        DUPLICATE_CASES + [(90, "HOT"), (200, "hot"), (91, "B")],
    ]
    ingested_rows = []
    for batch in batches:
        ingested_rows += batch
        write_tables(data_dir, {"documents": batch}, SCHEMAS)
        deduplicator = StreamingDeduplicator(
            space, f"{data_dir}/documents.parquet", lambda text: bytes([len(text) % 3])
        )
        deduplicator.run()
        assert_same_rows(
            [row[:4] for row in deduplicator.groups().collect()],
            [row[:4] for row in expected_groups(ingested_rows)],
        )
        delete_last_checkpoint_commit(space.checkpoint("digests"))
    assert list(Path(space.checkpoint("digests")).glob("state/0/*/*.changelog"))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = edge_case_rows() + DUPLICATE_CASES
    deduplicated_df = drop_exact_duplicates(documents(spark, rows))
    expected_df = documents(
        spark, [group[-1] for group in group_duplicates(rows).values()]
    )
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(deduplicated_df, expected_df.collect())


def test_empty_table_has_no_groups(spark, tmp_path):
    assert (
        exact_duplicate_groups(
            spark, write_tables(tmp_path, {"documents": []}, SCHEMAS)
        ).collect()
        == []
    )
