"""N-gram language identification works even when the filters have high false positive rates."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from itemflow.frames import create_local_df
from itemflow.llm.language import (
    document_languages,
    identify_languages,
    fit_language_filters,
)
from itemflow.schemas import STRING, record
from tests.llm.corpora import (
    documents,
    is_holdout,
    edge_case_rows,
    generate_text,
    read_table_rows,
)

# Synthetic languages, enough that the bitmask needs more than one byte.
SYLLABLES = {
    f"l{letter}": [letter + vowel for vowel in "aeiou"] for letter in "bcdfghjkm"
}
SYLLABLES |= {"greek": ["κα", "λο", "μι"], "kana": ["か", "ろ", "み"]}


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, record(lang=STRING, text=STRING))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 80, syllables=syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(12)
    ]
    mislabelled_row = ("lb", generate_text(1, 80, syllables=SYLLABLES["lc"]))
    return fit_language_filters(
        make_labelled_df(
            spark, [*rows, mislabelled_row, (None, "unlabelled"), ("lb", None)]
        )
    )


def test_identifies_each_language_despite_label_noise(spark, filters):
    rows = [
        (doc_id, generate_text(77, 5, syllables=syllables).capitalize())
        for doc_id, syllables in enumerate(SYLLABLES.values())
    ]
    predictions = sorted(identify_languages(documents(spark, rows), filters).collect())
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert all(0.7 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = edge_case_rows() + [(1, "12 + 3 = 15"), (2, "😀 € ²"), (3, "ж")]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )


def test_false_positive_correction_removes_bias_toward_saturated_filter(spark):
    rng = random.Random(1)
    noise = "".join(rng.choices(ascii_lowercase[:13], k=900))
    undersized_filters = fit_language_filters(
        make_labelled_df(
            spark,
            [("crowded", noise), ("sparse", generate_text(1, 300, syllables="x"))],
        ),
        10,
    )
    assert undersized_filters.false_positive_rates[0] > 0.5
    text = generate_text(2, 2000, syllables="x") + "".join(
        rng.choices(ascii_lowercase[13:], k=12_000)
    )
    texts = pa.array([text], pa.large_string())
    assert undersized_filters.corrected_hits(texts)[0, 1] == pytest.approx(
        8000, rel=0.05
    )
    unseen_texts = pa.array([text[-12_000:]], pa.large_string())
    assert undersized_filters.corrected_hits(unseen_texts)[0, 0] < 0.1 * 12_000


def test_empty_tables(spark, filters):
    assert identify_languages(documents(spark, []), filters).collect() == []
    untrained_filters = fit_language_filters(make_labelled_df(spark, []))
    assert identify_languages(
        documents(spark, [(1, "word")]), untrained_filters
    ).collect() == [(1, "und", 0.0)]


def test_holdout_accuracy_meets_threshold(spark, sample_data):
    true_labels = dict(read_table_rows(sample_data, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_data).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (doc_id, is_holdout(doc_id)) for doc_id in sorted(true_labels)
    ]
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
