"""Nearest-neighbour search is exact, and k-NN voting detects toxic text. The insults are made up for these tests."""

import numpy as np
import pytest

from itemflow.frames import create_local_df
from itemflow.llm.block_max import BlockMaxIndex, SparseVectors
from itemflow.llm.toxicity import (
    document_toxicity,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    is_holdout,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, physical_plan

INSULTS = ["grumpkin", "zogwit", "plonkard"]


def make_toxic_text(seed):
    return f"{generate_text(seed, 30)} {INSULTS[seed % 3]}, {generate_text(seed + 1000, 30)}"


def labels(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["labels"])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(100, 400)
    ]
    near_duplicates = [
        (n, f"{make_toxic_text(7)} harmless ending {n}") for n in range(500, 560)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_labels = [
        (100, 0),
        (101, 0),
        (None, 1),
        (10, 0),
        (11, None),
        (5, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + near_duplicates + edge_case_rows()),
        labels(spark, label_rows + edge_case_labels),
    )


@pytest.mark.parametrize("block_size", [1, 4, 32])
def test_index_matches_brute_force_nearest_neighbours(block_size):
    rng = np.random.default_rng(block_size)
    # Use few distinct weights to produce many tied scores.
    dense = (
        rng.integers(1, 4, (900, 40))
        / 4
        * (rng.random((900, 40)) < np.linspace(0, 0.3, 40))
    )
    rows, terms = np.nonzero(dense)
    vectors = SparseVectors(
        terms, dense[rows, terms], np.searchsorted(rows, np.arange(901))
    )
    index = BlockMaxIndex(vectors, 40, block_size)
    for query in [*dense[:150], *np.eye(40)]:
        dot_products = dense @ query
        expected = sorted(
            np.flatnonzero(dot_products), key=lambda row: (-dot_products[row], row)
        )[:7]
        neighbours, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (
            neighbours.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_toxic_texts_score_high_with_nearest_neighbours_as_evidence(spark, model):
    rows = [
        (1, "ZOGWIT!"),
        (2, make_toxic_text(2002)),
        (3, generate_text(8, 30_000) + " plonkard" * 9),
    ]
    scored_df = score_toxicity(documents(spark, rows), model)
    assert "Exchange" not in physical_plan(scored_df)
    scored_rows = scored_df.collect()
    assert all(
        row.score >= 0.7 and all(example.toxic for example in row.evidence)
        for row in scored_rows
    )
    tied_neighbour_ids = [n for n in range(100, 400, 5) if n % 3 == 1][:7]
    assert [tuple(example) for example in scored_rows[1].evidence] == [
        (n, 1.0, True) for n in tied_neighbour_ids
    ]


def test_keeps_edge_case_rows_and_benign_phrases_from_toxic_near_duplicates(
    spark, model
):
    clean_rows = edge_case_rows() + [(1, "a harmless ending")]
    docs_df = documents(spark, [*clean_rows, (None, "grumpkin"), (5, "zogwit")])
    assert_same_rows(drop_toxic(docs_df, model), documents(spark, clean_rows).collect())
    scored_rows = score_toxicity(documents(spark, clean_rows), model).collect()
    assert len(scored_rows) == len(clean_rows) and all(
        0 <= row.score < 0.1 for row in scored_rows
    )


def test_caps_training_sample_and_handles_empty_input(spark, model):
    rows = [(n, generate_text(n, 20)) for n in range(50)]
    sampled_model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, 0) for n in range(-50, 50)]),
        max_examples=9,
    )
    assert len(sampled_model.doc_ids) == 9
    untrained_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(
        documents(spark, [(1, "zogwit")]), untrained_model
    ).collect() == [(1, 0.5, [])]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_holdout_accuracy_and_brier_score_meet_thresholds(spark, sample_data):
    true_labels = dict(read_table_rows(sample_data, "labels", "doc_id", "toxic"))
    predictions = document_toxicity(spark, sample_data).collect()
    assert sorted((row.doc_id,) for row in predictions) == sorted(
        read_table_rows(sample_data, "documents", "doc_id")
    )
    assert all(
        row.held_out == is_holdout(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    labelled_holdout = [
        (row, true_labels[row.doc_id])
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([row.predicted == toxic for row, toxic in labelled_holdout]) > 0.93
    assert np.mean([(row.score - toxic) ** 2 for row, toxic in labelled_holdout]) < 0.06
