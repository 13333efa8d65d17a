"""Single-scan prefilter that rules out texts sharing no word window with any benchmark item.

The winnowed fingerprints of all items go into one fixed-size Bloom filter. A text that shares a
window with an item has one of these fingerprints, so there are no false negatives. A larger
benchmark only raises the false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.frames import collect_small, materialize
from itemflow.llm.texts import (
    BATCH_BYTES,
    LETTER_OR_DIGIT,
    split_by_weight,
    hash_strings,
    split_words,
    to_utf8_buffers,
)
from itemflow.llm.winnowing import winnow
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

# Number of 64-bit cells in the filter (32 MB in total). Each fingerprint sets a few bits in one cell.
NUM_CELLS = 2**22
BITS_PER_FINGERPRINT = 6


@dataclass(frozen=True)
class FingerprintFilter:
    """Bloom filter of fingerprints, with the window sizes (``windows``) used to select them."""

    cells: np.ndarray
    gram: int
    windows: list[int]

    def passes(self, texts: pa.Array) -> pa.Array:
        """Return a boolean mask of the texts that may share a window with a benchmark item."""
        words = split_words(texts, LETTER_OR_DIGIT)
        hashes = hash_strings(words.values)
        is_candidate = np.zeros(len(texts), bool)
        for window in self.windows:
            text_idx, cell_idx, masks = _compute_filter_bits(
                hashes, words.offsets, self.gram, window, len(self.cells)
            )
            is_candidate[text_idx[self.cells[cell_idx] & masks == masks]] = True
        return pa.array(is_candidate)


def build_fingerprint_filter(
    items: DataFrame, ngram_size: int, window: int, num_cells: int = NUM_CELLS
) -> FingerprintFilter:
    """Build a Bloom filter from the non-null ``text`` of ``items``, collecting only the final filter to the driver."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            for start, end in split_by_weight(
                np.diff(to_utf8_buffers(texts)[1]), BATCH_BYTES
            ):
                yield from _compute_item_filter_bits(
                    texts[start:end], ngram_size, window, num_cells
                )

    bits_df = materialize(
        items.select("text").mapInArrow(
            fingerprint_batches, "window BIGINT, cell BIGINT, bits BIGINT"
        )
    )
    nonzero_cells = (
        bits_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    windows = collect_small(
        bits_df.select("window").distinct(), window, "window lengths"
    )
    return FingerprintFilter(cells, ngram_size, [length for (length,) in windows])


def _compute_item_filter_bits(
    texts: pa.Array, ngram_size: int, window: int, num_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield the filter bits of each item, using its word count as the window size if that is below ``window``."""
    words = split_words(texts, LETTER_OR_DIGIT)
    hashes = hash_strings(words.values)
    lengths = np.minimum(np.diff(words.offsets), window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        text_idx, cell_idx, masks = _compute_filter_bits(
            hashes, words.offsets, ngram_size, length, num_cells
        )
        keep = lengths[text_idx] == length
        yield pa.record_batch(
            {
                "window": np.full(keep.sum(), length),
                "cell": cell_idx[keep],
                "bits": masks[keep],
            }
        )


def _compute_filter_bits(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    ngram_size: int,
    window: int,
    num_cells: int,
) -> tuple[np.ndarray, ...]:
    """Return the text index, cell index and bit mask of each fingerprint."""
    positions, hash_bits = winnow(word_hashes, min(ngram_size, window), window)
    masks = np.zeros(len(hash_bits), np.uint64)
    for _ in range(BITS_PER_FINGERPRINT):
        masks |= np.uint64(1) << (hash_bits & np.uint64(63))
        hash_bits >>= np.uint64(6)
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    return text_idx, hash_bits.view(np.int64) % num_cells, masks.view(np.int64)
