"""Exact nearest-neighbour search over sparse, non-negative unit vectors."""

import numpy as np

from closebook.llm.batches import offsets_to_segment_ids

BLOCK_SIZE = 64
_INITIAL_BLOCKS = 4
# Upper bounds and scores sum the same products in different orders, so rounding can differ.
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """An inverted index that stores each term's maximum weight per block of vectors.

    The maxima give an upper bound on cosine similarity for each block. A search scans blocks in
    descending order of upper bound and stops once the next bound is below the k-th best score.
    Vectors are sorted by their highest-weighted term, which clusters similar vectors in the same
    block and keeps the bounds tight.
    """

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        """Index CSR vectors: vector i spans ``offsets[i]:offsets[i + 1]`` of terms and weights."""
        vector_ids = offsets_to_segment_ids(offsets)
        nonempty_ids = np.flatnonzero(np.diff(offsets))
        top_terms = terms[np.lexsort((terms, -weights, vector_ids))][
            offsets[nonempty_ids]
        ]
        self._vectors = nonempty_ids[np.argsort(top_terms, kind="stable")]
        slot_by_vector = np.zeros(len(offsets) - 1, np.int64)
        slot_by_vector[self._vectors] = np.arange(len(nonempty_ids))

        order = np.lexsort((slot_by_vector[vector_ids], terms))
        slots = slot_by_vector[vector_ids][order]
        self._weights = weights[order]
        self._places = (slots % BLOCK_SIZE).astype(np.uint8)
        self._n_blocks = len(nonempty_ids) // BLOCK_SIZE + 1
        # A run contains the postings for one (term, block) pair.
        keys = terms[order].astype(np.int64) * self._n_blocks + slots // BLOCK_SIZE
        run_keys, run_starts = np.unique(keys, return_index=True)
        self._run_bounds = np.append(run_starts, len(keys))
        self._run_blocks = run_keys % self._n_blocks
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_runs = np.searchsorted(
            run_keys, np.arange(n_terms + 1) * self._n_blocks
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and scores of up to k vectors with the highest positive cosine similarity.

        Ties are broken by lowest vector ID.
        """
        runs, query_weights = _expand_segments(self._term_runs, terms, weights)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._n_blocks
        )
        block_order = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rank_by_block = np.zeros(self._n_blocks, np.int64)
        rank_by_block[block_order] = np.arange(len(block_order))
        run_ranks = rank_by_block[blocks]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        n_scanned, threshold = 0, _ROUNDING_TOLERANCE
        while (
            n_scanned < len(block_order)
            and upper_bounds[block_order[n_scanned]] + _ROUNDING_TOLERANCE >= threshold
        ):
            stop = max(4 * n_scanned, _INITIAL_BLOCKS)
            active_indices = np.flatnonzero(
                (run_ranks >= n_scanned) & (run_ranks < stop)
            )
            postings, run_indices = _expand_segments(
                self._run_bounds, runs[active_indices], active_indices
            )
            score_indices = (
                run_ranks[run_indices] - n_scanned
            ) * BLOCK_SIZE + self._places[postings]
            scores = np.bincount(
                score_indices, query_weights[run_indices] * self._weights[postings]
            )
            candidates = np.flatnonzero(scores >= threshold)
            slots = (
                block_order[n_scanned + candidates // BLOCK_SIZE] * BLOCK_SIZE
                + candidates % BLOCK_SIZE
            )
            top_ids = np.append(top_ids, self._vectors[slots])
            top_scores = np.append(top_scores, scores[candidates])
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            n_scanned = stop
            if len(top_ids) == k:
                threshold = top_scores[-1]
        return top_ids, top_scores


def _expand_segments(
    offsets: np.ndarray, segment_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given segments' element indices, and each segment's value repeated per element."""
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    shifts = np.repeat(offsets[segment_ids + 1] - lengths.cumsum(), lengths)
    return shifts + np.arange(len(shifts)), np.repeat(values, lengths)
