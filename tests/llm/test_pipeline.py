"""Each pipeline stage drops only the documents it targets. The toxic term is made up for these tests."""

from collections import Counter

import corpus_pipeline
from itemflow.frames import materialize
from tests.llm.corpora import SCHEMAS, documents, edge_case_rows, generate_text
from tests.support import write_tables

CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(100, 220)]
TOXIC_DOCS = [(n, f"{generate_text(n, 80)} zogwit") for n in range(300, 340)]
BENCHMARK_QUESTION = generate_text(999, 20)
INJECTED_DOCS = [
    (50, CLEAN_DOCS[0][1].upper()),
    (500, f"{CLEAN_DOCS[1][1]} again"),
    (501, f"{generate_text(501, 80)} {BENCHMARK_QUESTION}"),
]
TABLES = {
    "documents": CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + edge_case_rows(),
    "labels": [(n, 0) for n, _ in CLEAN_DOCS] + [(n, 1) for n, _ in TOXIC_DOCS[:30]],
    "benchmark": [(1, BENCHMARK_QUESTION)],
}


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, TABLES, SCHEMAS)
    docs_df = documents(spark, TABLES["documents"])
    # Null text counts as a duplicate of the empty string, and the row with ID 5 appears twice.
    dropped_ids_by_stage = [
        [doc_id for doc_id, _ in TOXIC_DOCS],
        [5, 10, 50],
        [500],
        [501],
    ]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        before, after = Counter(docs_df.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and after <= before
        assert sorted(row.doc_id for row in (before - after).elements()) == expected_ids
        docs_df = filtered_df
    first_chunks_df = packing_stage(spark, docs_df, data_dir).filter("piece = 0")
    assert Counter(first_chunks_df.select("doc_id").collect()) == Counter(
        docs_df.select("doc_id").collect()
    )


def test_near_deduplication_keeps_or_drops_identical_rows_together(spark, tmp_path):
    retained_rows = [CLEAN_DOCS[1], (None, CLEAN_DOCS[1][1]), (7, None)] * 2
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, documents(spark, retained_rows + [INJECTED_DOCS[1]] * 2), str(tmp_path)
    )
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        retained_rows
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, dict.fromkeys(TABLES, []), SCHEMAS)
        ).collect()
        == []
    )
