"""Find all word spans that a text shares with benchmark items, using winnowing.

Only the minimum-hash k-grams in each window of words are selected as fingerprints (Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", SIGMOD 2003).
Selection depends only on the window's contents, so two texts that share a window also share a
fingerprint. Matching fingerprints are joined, and each hit is verified and extended word by word.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from itemflow.llm.texts import (
    LETTER_OR_DIGIT,
    to_list_array,
    to_struct_array,
    split_by_weight,
    hash_windows,
    split_words,
    spread,
)
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

HITS_PER_BATCH = 2**18

# Word ids index the benchmark vocabulary. These sentinels never match between a text and an item.
_NO_ITEM_WORD, _BETWEEN_ITEMS = -1, -2


def winnow(
    word_ids: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with the minimum hash in any ``window`` of words."""
    hashes = hash_windows(word_ids.astype(np.uint64), gram)
    grams_per_window = window - gram + 1
    num_windows = max(len(hashes) - grams_per_window + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    for offset in range(1, grams_per_window):
        np.minimum(min_hashes, hashes[offset : offset + num_windows], out=min_hashes)
    is_fingerprint = np.zeros(len(hashes), bool)
    for offset in range(grams_per_window):
        is_fingerprint[offset : offset + num_windows] |= (
            hashes[offset : offset + num_windows] == min_hashes
        )
    return np.flatnonzero(is_fingerprint), hashes[is_fingerprint]


class _Fingerprints:
    """Fingerprints and their context words for benchmark items with the same window size."""

    def __init__(
        self,
        word_ids: np.ndarray,
        item_indices: np.ndarray,
        item_mask: np.ndarray,
        gram: int,
        window: int,
    ):
        self._gram = gram
        self._window = window
        self._reach = window - gram
        positions, hashes = winnow(word_ids, gram, window)
        is_selected = item_mask[item_indices[positions]] & (word_ids[positions] >= 0)
        positions = positions[is_selected]
        hashes = hashes[is_selected]
        # Deduplicate within each item: a repeated fingerprint needs only one entry per distinct context.
        rows = np.column_stack(
            [item_indices[positions], self._around(word_ids, positions)]
        )
        unique_indices = np.flatnonzero(~pd.DataFrame(rows).duplicated().to_numpy())
        order = unique_indices[np.argsort(hashes[unique_indices])]
        self._hashes = hashes[order]
        self._items = rows[order, 0]
        self._contexts = rows[order, 1:]

    def shared_spans(self, word_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (item, start, end) spans covering every matching window in ``word_ids``."""
        positions, hashes = winnow(word_ids, self._gram, self._window)
        first_hits = np.searchsorted(self._hashes, hashes, "left")
        hit_counts = np.searchsorted(self._hashes, hashes, "right") - first_hits
        for start, end in split_by_weight(hit_counts, HITS_PER_BATCH):
            hit_positions = np.repeat(positions[start:end], hit_counts[start:end])
            entries = spread(first_hits[start:end], hit_counts[start:end])
            is_match = self._around(word_ids, hit_positions) == self._contexts[entries]
            left_len = np.logical_and.accumulate(
                is_match[:, : self._reach][:, ::-1], axis=1
            ).sum(axis=1)
            right_len = np.logical_and.accumulate(
                is_match[:, self._reach :], axis=1
            ).sum(axis=1)
            spans = np.column_stack(
                [
                    self._items[entries],
                    hit_positions - left_len,
                    hit_positions + right_len,
                ]
            )
            yield _merged(spans[left_len + right_len >= self._window], len(word_ids))

    def _around(self, word_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the context of the k-gram at each position: the words of all windows containing it."""
        return word_ids.take(
            positions[:, None] + np.arange(-self._reach, self._window), mode="clip"
        )


class BenchmarkIndex:
    """Fingerprint index of benchmark items. An item shorter than ``window`` is treated as one window."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, gram: int, window: int):
        self._item_ids = item_ids
        words = split_words(texts, LETTER_OR_DIGIT)
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = np.insert(encoded.indices.to_numpy(), words.offsets, _BETWEEN_ITEMS)
        lengths = np.append(np.diff(words.offsets), 0)
        item_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
        window_sizes = np.minimum(lengths, window)
        self._by_window = [
            _Fingerprints(
                word_ids, item_indices, window_sizes == size, min(gram, size), size
            )
            for size in np.unique(window_sizes[window_sizes > 0]).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and the word spans it shares with each benchmark item."""
        words = split_words(texts, LETTER_OR_DIGIT)
        encoded = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(_NO_ITEM_WORD)
            .to_numpy()
        )
        word_ids = np.insert(encoded, words.offsets, _NO_ITEM_WORD)
        text_starts = words.offsets + np.arange(1, len(words.offsets) + 1)

        span_batches = [
            batch
            for fingerprints in self._by_window
            for batch in fingerprints.shared_spans(word_ids)
        ]
        spans = _merged(
            np.concatenate([np.empty((0, 3), np.int64), *span_batches]), len(word_ids)
        )
        item_indices, starts, ends = spans[np.argsort(spans[:, 1], kind="stable")].T
        base = text_starts[np.searchsorted(text_starts, starts, "right") - 1]
        matches = to_struct_array(
            start=starts - base,
            end=ends - base,
            item_id=self._item_ids.take(item_indices),
        )
        return to_struct_array(
            n_words=np.diff(words.offsets),
            spans=to_list_array(np.searchsorted(starts, text_starts), matches),
        )


def _merged(spans: np.ndarray, max_end: int) -> np.ndarray:
    """Merge overlapping (item, start, end) spans within each item. No end may exceed ``max_end``."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    item_offsets = spans[:, 0] * (max_end + 1)
    running_end = np.maximum.accumulate(spans[:, 2] + item_offsets)
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = (spans[:, 1] + item_offsets)[1:] > running_end[:-1]
    return np.column_stack(
        [spans[is_new_span, :2], (running_end - item_offsets)[np.roll(is_new_span, -1)]]
    )
