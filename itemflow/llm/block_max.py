"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

The indexed vectors are divided into blocks, and each term's posting list stores its maximum weight
per block (Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR
2011). These maxima give an upper bound on each block's scores. Blocks are scored in descending bound
order until no remaining block can reach the current top k, so pruning never changes the result.
"""

from typing import NamedTuple

import numpy as np

from itemflow.llm.texts import offsets_to_segment_ids, spread
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_SIZE = 32
INITIAL_BLOCKS = 8

# Round scores so that floating-point summation order does not affect tie-breaking.
SCORE_DIGITS = 12


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: concatenated terms and non-negative weights, with per-vector offsets."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


class BlockMaxIndex:
    """Inverted index over ``vectors``, with one posting list segment per (term, block) pair."""

    def __init__(
        self, vectors: SparseVectors, term_count: int, block_size: int = BLOCK_SIZE
    ):
        self._block_size = block_size
        order = np.argsort(vectors.terms, kind="stable")
        terms = vectors.terms[order]
        self._weights = vectors.weights[order]
        blocks, self._places = np.divmod(
            offsets_to_segment_ids(vectors.offsets)[order], block_size
        )
        self._starts = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
        )
        self._sizes = np.diff(self._starts, append=len(terms))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_segment = np.searchsorted(
            terms[self._starts], np.arange(term_count + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product with the query.

        Results are sorted by descending score, with ties broken by lowest id.
        """
        segment_counts = self._first_segment[terms + 1] - self._first_segment[terms]
        segments = spread(self._first_segment[terms], segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        upper_bounds = np.bincount(
            self._blocks[segments], query_weights * self._maxima[segments]
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[self._blocks[segments]]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        start = 0
        while start < len(block_order) and upper_bounds[block_order[start]] > 0:
            if (
                len(top_ids) == k
                and upper_bounds[block_order[start]] < scores[-1] - 10.0**-SCORE_DIGITS
            ):
                break
            end = max(INITIAL_BLOCKS, 4 * start)
            batch = np.flatnonzero((block_ranks >= start) & (block_ranks < end))
            sizes = self._sizes[segments[batch]]
            postings = spread(self._starts[segments[batch]], sizes)
            slots = (
                np.repeat(block_ranks[batch] - start, sizes) * self._block_size
                + self._places[postings]
            )
            dot_products = np.bincount(
                slots, np.repeat(query_weights[batch], sizes) * self._weights[postings]
            )
            nonzero_slots = np.flatnonzero(dot_products)
            relative_ranks, offsets_in_block = np.divmod(
                nonzero_slots, self._block_size
            )
            top_ids = np.append(
                top_ids,
                block_order[start + relative_ranks] * self._block_size
                + offsets_in_block,
            )
            scores = np.append(scores, dot_products[nonzero_slots].round(SCORE_DIGITS))
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            start = end
        return top_ids, scores
