"""Sequence packing preserves every token and matches sequential best-fit decreasing bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from itemflow.llm.best_fit import plan_best_fit
from itemflow.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packed_documents,
    build_packing_layout,
)
from itemflow.llm.tokens import get_tokenizer_path
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    edge_case_rows,
    serialize_token_ids,
    read_table_rows,
)
from tests.support import assert_same_rows

TOKENIZER = "word_bpe_49k.json"


def sequential_best_fit_lengths(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def contiguous_sequence_lengths(placements):
    """Assert that the (sequence_id, offset, length) rows are contiguous and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(TOKENIZER, text), 1]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), serialize_token_ids(
                chunk
            )


def assert_best_fit(packed_rows, capacity):
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert contiguous_sequence_lengths(placements) == sequential_best_fit_lengths(
        [row.length for row in packed_rows], capacity
    )


@pytest.mark.parametrize("capacity", [1, 2, 7, 16, 100])
def test_plan_matches_sequential_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=9), k=rng.randint(0, 120)
        )
        placements = [
            (
                run.first_bin + rank // run.per_bin,
                run.first_offset + rank % run.per_bin * run.length,
                run.length,
            )
            for run in plan_best_fit(Counter(lengths), capacity)
            for rank in range(run.end_rank - run.first_rank)
        ]
        assert contiguous_sequence_lengths(placements) == sequential_best_fit_lengths(
            lengths, capacity
        )


def test_plan_stays_small_for_a_trillion_chunks():
    counts = {length: 10**12 // (length + 100) for length in range(1, 4097)}
    assert len(list(plan_best_fit(counts, 4096))) < 10 * 4096


def test_edge_case_rows_round_trip_through_packed_sequences(spark, no_broadcasts):
    rows = edge_case_rows(long_words=900) + [
        (1000 + i, "the same text") for i in range(200)
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), get_tokenizer_path(TOKENIZER), 1, 64
        ),
        64,
    )
    chunks = packed_df.collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected_chunks(rows, 64))
    assert_best_fit(chunks, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_all_documents_are_packed(spark, sample_data):
    packed_rows = packed_documents(spark, sample_data).collect()
    chunks = expected_chunks(
        read_table_rows(sample_data, "documents", "doc_id", "text"), 4096
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert_best_fit(packed_rows, 4096)


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert build_packing_layout(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, 9 AS length, 0 AS turn, 0 AS row"
            ),
            8,
        )
