"""Winnowing finds the same benchmark overlaps as a brute-force sliding-window search."""

import random

import pyarrow as pa
import pytest

from itemflow.frames import create_local_df
from itemflow.llm.decontamination import (
    BLOCK_BYTES,
    benchmark_contamination,
    build_contamination_report,
    drop_contaminated,
    with_overlap,
)
from itemflow.llm.sieve import NUM_CELLS, build_fingerprint_filter
from itemflow.session import default_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    brute_force_contamination,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    words,
)
from tests.support import assert_same_rows, physical_plan, written_plans

BENCHMARK_WORDS = words(99, 30)


def benchmark(spark, items):
    return create_local_df(spark, items, SCHEMAS["benchmark"])


def make_contaminated_text(start, end, num_filler_words):
    return " ".join([*words(5, num_filler_words), *BENCHMARK_WORDS[start:end]])


def test_contamination_requires_13_word_match_and_5_percent_overlap(spark):
    rows = [
        (1, make_contaminated_text(3, 15, 5)),
        (2, make_contaminated_text(3, 16, 247).upper()),
        (3, make_contaminated_text(3, 16, 248)),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(8, ", ".join(BENCHMARK_WORDS))])
    spans_df = with_overlap(docs_df, benchmark_df, "shared").select(
        "doc_id", "shared.spans"
    )
    spans_by_doc = {
        doc_id: list(map(tuple, spans)) for doc_id, spans in spans_df.collect()
    }
    assert spans_by_doc == {1: [], 2: [(247, 260, "8")], 3: [(248, 261, "8")], 4: []}
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(clean_df, docs_df.filter("doc_id != 2").collect())
    assert "Exchange" not in physical_plan(clean_df)


def test_windows_do_not_cross_document_or_item_boundaries(spark):
    rows = [
        (1, " ".join(BENCHMARK_WORDS[:7])),
        (2, " ".join(BENCHMARK_WORDS[7:14])),
        (3, " ".join(BENCHMARK_WORDS[8:22])),
    ]
    benchmark_df = benchmark(
        spark,
        [(1, " ".join(BENCHMARK_WORDS[:15])), (2, " ".join(BENCHMARK_WORDS[15:]))],
    )
    assert (
        build_contamination_report(documents(spark, rows).coalesce(1), benchmark_df)
        .filter("n_hit > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1000])
def test_repetitive_and_edge_case_texts_match_brute_force(
    spark, no_broadcasts, block_bytes
):
    rng = random.Random(1)

    def make_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B"], [4, 1], k=num_words))

    items = [(i, make_repetitive_text(rng.randint(9, 25))) for i in range(40)]
    items += [
        *enumerate(EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[5:], start=95),
        (3, "world"),
        (None, generate_text(3, 4)),
        (7, "a " * 90),
    ]
    rows = (
        [(100 + i, make_repetitive_text(rng.randint(1, 60))) for i in range(300)]
        + edge_case_rows()
        + [(1, "a " * 9000)]
    )
    report_df = build_contamination_report(
        documents(spark, rows), benchmark(spark, items + items[:2]), block_bytes
    )
    assert_same_rows(report_df, brute_force_contamination(rows, items))


def test_multi_block_benchmark_adds_only_one_corpus_scan(spark, tmp_path):
    items = [(i, generate_text(i, 20)) for i in range(12)]
    rows = [
        (i, f"{generate_text(100 + i, 40)} {text}") for i, text in items
    ] + edge_case_rows()
    documents(spark, rows).write.parquet(corpus_path := str(tmp_path / "corpus"))
    docs_df = spark.read.parquet(corpus_path)
    with written_plans() as plans, default_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        overlap_df = with_overlap(
            docs_df, benchmark(spark, items), "shared", block_bytes=500
        )
    assert sum(corpus_path in plan for plan in plans) == 1
    assert overlap_df.columns == [*docs_df.columns, "shared"]
    span_counts_df = overlap_df.selectExpr("doc_id", "size(shared.spans)")
    assert_same_rows(
        span_counts_df,
        [(row[0], row[3]) for row in brute_force_contamination(rows, items)],
    )


@pytest.mark.parametrize("cells", [1, NUM_CELLS])
def test_fingerprint_filter_has_no_false_negatives_even_when_saturated(spark, cells):
    items = [
        (1, " ".join(BENCHMARK_WORDS)),
        (2, ""),
        *((length, generate_text(length, length)) for length in range(3, 13)),
    ]
    contaminated_texts = [
        make_contaminated_text(start, start + 13, start) for start in range(18)
    ] + [f"x {text}" for _, text in items[2:]]
    clean_texts = ["", *(generate_text(seed, 200) for seed in range(200, 260))]
    fingerprint_filter = build_fingerprint_filter(benchmark(spark, items), 7, 13, cells)
    passed = fingerprint_filter.passes(
        pa.array(clean_texts + contaminated_texts, pa.large_string())
    ).to_pylist()
    assert all(passed[len(clean_texts) :])
    assert any(passed[: len(clean_texts)]) == (cells == 1)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, "")], [(1, None)])],
)
def test_empty_tables(spark, rows, items):
    report_df = build_contamination_report(
        documents(spark, rows), benchmark(spark, items)
    )
    assert_same_rows(report_df, brute_force_contamination(rows, items))


def test_sample_documents_match_brute_force(spark, sample_data):
    rows = read_table_rows(sample_data, "documents", "doc_id", "text")
    expected = list(
        brute_force_contamination(
            rows, read_table_rows(sample_data, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_data), expected)
