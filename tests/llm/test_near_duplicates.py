"""MinHash finds the same connected components as a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from itemflow.frames import create_local_df
from itemflow.llm.near_duplicates import (
    MinHash,
    find_near_duplicate_components,
    near_duplicate_groups,
)
from itemflow.llm.shingles import (
    SHINGLES_PER_BATCH,
    compute_minhashes,
    build_shingle_sets,
)
from itemflow.llm.stars import find_star_components
from itemflow.schemas import LONG, record
from tests.llm.corpora import (
    brute_force_components,
    documents,
    min_reachable_ids,
    edge_case_rows,
    generate_text,
    shingle_set,
    read_table_rows,
    words,
)
from tests.support import assert_same_rows


def expected_rows(rows, shingle_size):
    components = brute_force_components(rows, shingle_size)
    return [
        (
            doc_id,
            len(shingle_set(text, shingle_size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]


def apply_random_edits(base_words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited_words[position] = f"edit{seed}"
    return " ".join(edited_words)


def test_minhash_estimates_jaccard_similarity_of_long_texts():
    base_words = [f"w{i}" for i in range(3 * SHINGLES_PER_BATCH)]
    texts = [
        "",
        " ".join(base_words),
        "few words",
        " ".join(base_words[SHINGLES_PER_BATCH:]),
    ]
    signatures = compute_minhashes(
        *build_shingle_sets(pa.array(texts, pa.large_string()), 5), 1000
    )
    assert np.mean(signatures[1] == signatures[3]) == pytest.approx(2 / 3, abs=0.05)
    assert not np.any(signatures[1] == signatures[2])


def test_finds_connected_components_of_chains_and_hubs(spark, no_broadcasts):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(300, 700)),
        (900, 901),
        (901, 900),
    ]
    components_df = find_star_components(
        create_local_df(spark, edges, record(one=LONG, other=LONG))
    )
    assert_same_rows(
        components_df,
        [pair for pair in min_reachable_ids(edges).items() if pair[0] != pair[1]],
    )


def test_edited_copies_shared_passages_and_edge_cases_match_brute_force(
    spark, no_broadcasts
):
    base_words = words(11, 100)
    shared_passage = generate_text(12, 60)
    sliding_window_words = words(13, 200)
    texts = [
        # The first documents in these LSH buckets are not near duplicates of any other member.
        *(apply_random_edits(base_words, seed, 4) for seed in range(25)),
        *(f"{shared_passage} {generate_text(seed, 16)}" for seed in range(100, 125)),
        *(apply_random_edits(base_words, seed, 1 + seed % 3) for seed in range(25, 70)),
        *(
            f"{shared_passage} {generate_text(seed, 3 + seed % 12)}"
            for seed in range(125, 170)
        ),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 60, 9)
        ),
        *[" ".join(base_words).upper()] * 30,
        # Sharing 4 of 5 shingles just meets the similarity threshold; sharing 3 of 4 does not.
        *["p q r s t u v w", "p q r s t u v", "h i j k l m n", "h i j k l m"],
        *[
            "two words",
            "Two\twords\n",
            "two words more",
            "É",
            "é",
            generate_text(1, 5900),
        ],
    ]
    rows = [*enumerate(texts, start=100), *edge_case_rows()]
    components_df = find_near_duplicate_components(
        documents(spark, rows), MinHash(shingle_words=4, block_documents=12)
    )
    assert_same_rows(components_df, expected_rows(rows, 4))


def test_sample_documents_match_brute_force(spark, sample_data):
    rows = read_table_rows(sample_data, "documents", "doc_id", "text")
    assert_same_rows(near_duplicate_groups(spark, sample_data), expected_rows(rows, 4))


def test_empty_table_has_no_components(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []
