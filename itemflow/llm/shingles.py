"""Word shingle sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa

from itemflow.llm.texts import (
    SPACE,
    hash_windows,
    hash_strings,
    lengths_to_offsets,
    split_words,
    spread,
)
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

# Small enough that a batch stays in the CPU cache while all hash functions are applied to it.
SHINGLES_PER_BATCH = 2**15


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``shingle_size`` consecutive words, with per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts, ~SPACE)
    word_counts = np.diff(words.offsets)
    padded = np.insert(
        hash_strings(words.values), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    return hash_windows(padded, shingle_size)[
        spread(starts, shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but sort and deduplicate each text's hashes."""
    hashes, offsets = hash_shingles(texts, shingle_size)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int, seed: int = 0
) -> np.ndarray:
    """Compute each set's MinHash signature using ``num_perm`` universal multiply-add-shift hash functions."""
    multipliers, addends = np.random.PCG64(seed).random_raw((2, num_perm))
    multipliers |= np.uint64(1)
    minima = np.full((num_perm, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        batch = hashes[start : start + SHINGLES_PER_BATCH]
        batch_offsets = np.clip(offsets - start, 0, len(batch))
        set_indices = np.flatnonzero(np.diff(batch_offsets))
        starts = batch_offsets[set_indices]
        permuted = np.empty_like(batch)
        batch_minima = np.empty((num_perm, len(set_indices)), np.uint64)
        for multiplier, addend, row in zip(
            multipliers, addends, batch_minima, strict=True
        ):
            np.multiply(batch, multiplier, out=permuted)
            permuted += addend
            np.minimum.reduceat(permuted, starts, out=row)
        minima[:, set_indices] = np.minimum(minima[:, set_indices], batch_minima)
    return (minima.T >> np.uint64(32)).astype(np.uint32, order="C")
