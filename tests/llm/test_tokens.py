"""Token IDs and prefix token counts match those from the tokenizers library."""

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from itemflow.llm import tokens
from itemflow.llm.prefix_bpe import MergeTable
from itemflow.llm.prefix_counts import (
    PrefixCounter,
    document_token_counts,
    longest_prefix_within,
    count_prefix_tokens,
    tokens_in_prefix,
)
from itemflow.llm.token_store import TokenStore, stored_token_manifest
from itemflow.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_noisy_texts,
    edge_case_rows,
    serialize_token_ids,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, physical_plan

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def to_arrow_strings(texts):
    return pa.array([text or "" for text in texts], pa.large_string())


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(to_arrow_strings(texts), end_id=7)
    return [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]


def expected_manifest(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    token_ids_per_doc = [
        [*reference_token_ids(BYTE_LEVEL, text), 2] for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_ids_per_doc), initial=0)
    entries = zip(sorted_rows, offsets, token_ids_per_doc, strict=False)
    return [
        (row[0], offset, len(token_ids), zlib.crc32(serialize_token_ids(token_ids)))
        for row, offset, token_ids in entries
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@pytest.mark.parametrize("memo_bytes", [0, tokens.MEMO_BYTES])
def test_chunked_encoding_matches_full_text_encoding(name, memo_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", memo_bytes)
    encoder = Encoder(get_tokenizer_path(name))
    for texts in (
        EDGE_CASE_TEXTS,
        generate_noisy_texts(1, 2000),
        generate_noisy_texts(2, 2000),
        [""],
    ):
        assert encode_texts(encoder, texts) == [
            [*reference_token_ids(name, text), 7] for text in texts
        ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    assert encode_texts(Encoder(path), EDGE_CASE_TEXTS) == [
        [*reference_token_ids(str(path), text), 7] for text in EDGE_CASE_TEXTS
    ]
    with pytest.raises(ValueError, match="no plain byte-level"):
        PrefixCounter(path)


def test_prefix_counts_match_encoding_each_prefix():
    counter = PrefixCounter(get_tokenizer_path(BYTE_LEVEL))
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [generate_text(1, 60)],
        generate_noisy_texts(3, 1500),
        [""],
    ):
        for text, counts in zip(
            texts, counter.count(to_arrow_strings(texts)).to_pylist(), strict=True
        ):
            assert counts == [
                len(reference_token_ids(BYTE_LEVEL, text[: end + 1]))
                for end in range(len(text))
            ], text


@pytest.mark.parametrize("seed", range(10))
def test_prefix_counts_match_reference_for_random_bpe_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = (rng.choice(vocab), rng.choice(vocab))
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            merges.append(pair)
            vocab.append("".join(pair))
    reference_tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    merge_table = MergeTable(merges)
    for text in ("".join(rng.choices("ab", k=30)) for _ in range(20)):
        assert merge_table.prefix_counts(text.encode()) == [
            len(reference_tokenizer.encode(text[:end])) for end in range(31)
        ]


def test_counts_very_long_word_without_truncation():
    text = "a" * 100_000 + "日本語" * 10_000
    (counts,) = (
        PrefixCounter(get_tokenizer_path(BYTE_LEVEL))
        .count(to_arrow_strings([text]))
        .to_pylist()
    )
    assert len(counts) == len(text) and counts[-1] == len(
        reference_token_ids(BYTE_LEVEL, text)
    )


def test_token_budget_queries_reuse_precomputed_counts(spark):
    rows = edge_case_rows()
    counts_df = count_prefix_tokens(
        documents(spark, rows), get_tokenizer_path(BYTE_LEVEL)
    )
    counts_col = F.col("prefix_tokens")
    prefix_lengths = (0, 9, 10**6)
    result_df = counts_df.select(
        "doc_id",
        "n_bytes",
        *(tokens_in_prefix(counts_col, F.lit(length)) for length in prefix_lengths),
        longest_prefix_within(counts_col, 3),
    )

    def build_expected_row(doc_id, text):
        lengths_within_budget = [
            end
            for end in range(min(len(text), 200) + 1)
            if len(reference_token_ids(BYTE_LEVEL, text[:end])) <= 3
        ]
        return (
            doc_id,
            len(text.encode()),
            *(
                len(reference_token_ids(BYTE_LEVEL, text[:length]))
                for length in prefix_lengths
            ),
            lengths_within_budget[-1],
        )

    assert_same_rows(
        result_df, [build_expected_row(doc_id, text or "") for doc_id, text in rows]
    )
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_sample_manifest_and_token_counts_match_reference(spark, sample_data):
    rows = read_table_rows(sample_data, "documents", "doc_id", "text")
    manifest = expected_manifest(rows)
    assert_same_rows(stored_token_manifest(spark, sample_data), manifest)
    byte_sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            byte_sizes[doc_id],
            num_stored_tokens - 1,
            num_stored_tokens - 1 > 1024,
        )
        for doc_id, _, num_stored_tokens, _ in manifest
    ]
    assert_same_rows(
        document_token_counts(spark, sample_data).drop("chars_within_limit"), expected
    )


def test_token_store_round_trips_edge_case_rows(spark, tmp_path):
    rows = edge_case_rows()
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, rows), get_tokenizer_path(BYTE_LEVEL), end_id=2)
    assert_same_rows(
        store.read(),
        [
            (doc_id, [*reference_token_ids(BYTE_LEVEL, text), 2])
            for doc_id, text in rows
        ],
    )
    assert_same_rows(store.manifest(), expected_manifest(rows))


def test_orc_files_are_sorted_and_striped_and_support_predicate_pushdown(
    spark, tmp_path
):
    doc_ids = list(range(0, 40_000, 2))
    rows = [
        (doc_id, generate_text(doc_id, 8))
        for doc_id in random.Random(1).sample(doc_ids, len(doc_ids))
    ]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        documents(spark, rows),
        get_tokenizer_path(BYTE_LEVEL),
        end_id=2,
        stripe_bytes=2**16,
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("store/*.orc"))]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == doc_ids
    assert sum(file.nstripes for file in files) > len(files)

    def count_scanned_rows(doc_id):
        matched_df = store.read().filter(F.col("doc_id") == doc_id)
        assert len(matched_df.collect()) == (doc_id % 2 == 0)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(12_344) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only a Bloom filter can rule it out.
    assert count_scanned_rows(12_345) == 0


def test_empty_table_has_no_counts_and_no_stored_rows(spark, tmp_path):
    assert (
        count_prefix_tokens(
            documents(spark, []), get_tokenizer_path(BYTE_LEVEL)
        ).collect()
        == []
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), get_tokenizer_path(BYTE_LEVEL), end_id=2)
    assert store.manifest().collect() == []
