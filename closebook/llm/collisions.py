"""Similarity search within one task, using collision counting on sorted random projections.

Each unit vector is projected onto many random directions, and each projection is sorted. A vector
collides with those that fall in a window centred on it. Similar pairs collide on most projections
and other pairs on few, so cosine similarity is only checked for candidate pairs that reach a
collision threshold calibrated to the target recall.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from closebook.llm.components import find_local_roots

NO_BALL = -1

_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, target recall and locality-sensitive hashing (LSH) parameters.

    A pair exactly at ``min_cosine`` is found with probability at least ``recall`` at any input
    size, and more similar pairs with higher probability. The allowed miss rate is split evenly
    between bucketing and collision counting.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    lines: int = 32
    cell_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        if not (0 < self.lines < 256 and 0 < self.cell_rows <= 8192):
            raise ValueError("There can be up to 255 lines and 8192 rows in a cell")

    @property
    def half_window(self) -> float:
        """Twice the standard deviation of the projected difference of a pair at ``min_cosine``."""
        return 2 * math.sqrt(2 - 2 * self.min_cosine)

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold that meets the recall target at ``min_cosine``."""
        hit_prob = math.erf(math.sqrt(2))
        n_projections = self.lines
        miss_rate = 0.0
        for count in range(n_projections):
            miss_rate += (
                math.comb(n_projections, count)
                * hit_prob**count
                * (1 - hit_prob) ** (n_projections - count)
            )
            if miss_rate > (1 - self.recall) / 2:
                return count
        return n_projections

    def deals(self, n_bits: int) -> int:
        """Return how many hash tables of ``n_bits`` sign bits the recall target requires."""
        same_bucket_prob = (1 - math.acos(self.min_cosine) / math.pi) ** n_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - same_bucket_prob))
            if n_bits
            else 1
        )

    def directions(self, dimension: int, count: int, purpose: int) -> np.ndarray:
        """Generate Gaussian directions that are deterministic across tasks and retries."""
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimension, count)
        )


def link_tile(tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Return the local root and matching row count of each vector with matches in a tile.

    Pairs that share a ``ball``, or a bucket in ``earlier_cells``, are counted elsewhere.
    """
    nodes, copies, balls = (
        tile[name].to_numpy() for name in ("node", "copies", "ball")
    )
    is_query = tile["is_query"].to_numpy()
    is_target = tile["is_target"].to_numpy()
    prior_buckets = _lists_to_matrix(tile["earlier_cells"].combine_chunks())
    vectors = to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    projections = (
        vectors @ search.directions(vectors.shape[1], search.lines, 0) / norms[:, None]
    ).T

    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(is_target)
    windows = _ProjectionWindows(
        projections[:, queries], projections[:, targets], search.half_window
    )
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        pair_mask = windows.collisions(batch) >= search.min_collisions
        # Deduplicate pairs: a vector that is both a query and a target sees each pair twice.
        pair_mask &= (queries[batch, None] < targets) | ~is_query[targets]
        query_mask = pair_mask.any(axis=1)
        target_mask = pair_mask.any(axis=0)
        a = queries[batch][query_mask]
        b = targets[target_mask]
        pair_mask = pair_mask[query_mask][:, target_mask]
        pair_mask &= (balls[a, None] != balls[b]) | (balls[b] == NO_BALL)
        for buckets in prior_buckets.T:
            pair_mask &= buckets[a, None] != buckets[b]
        if not pair_mask.any():
            continue
        pair_mask &= (
            vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
            >= search.min_cosine
        )
        match_counts[a] += pair_mask @ copies[b]
        match_counts[b] += copies[a] @ pair_mask
        a_indices, b_indices = np.nonzero(pair_mask)
        root_mapping = np.arange(len(nodes))
        old_roots, new_roots = find_local_roots(
            roots[a[a_indices]], roots[b[b_indices]]
        )
        root_mapping[old_roots] = new_roots
        roots = root_mapping[roots]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


class _ProjectionWindows:
    """Target ranks along each projection, with each query's window stored as a rank range."""

    def __init__(self, queries: np.ndarray, targets: np.ndarray, half_width: float):
        order = np.argsort(targets, axis=1)
        projections = list(zip(np.take_along_axis(targets, order, axis=1), queries))
        starts = [
            np.searchsorted(values, centres - half_width, "left")
            for values, centres in projections
        ]
        ends = [
            np.searchsorted(values, centres + half_width, "right")
            for values, centres in projections
        ]
        self._ranks = np.argsort(order, axis=1).astype(np.uint16)
        self._first = np.array(starts, np.uint16)
        self._length = np.array(ends, np.uint16) - self._first

    def collisions(self, batch: slice) -> np.ndarray:
        """Count the projections on which each query in the batch collides with each target."""
        starts = self._first[:, batch, None]
        lengths = self._length[:, batch, None]
        counts = np.zeros((starts.shape[1], self._ranks.shape[1]), np.uint8)
        for ranks, start, length in zip(self._ranks, starts, lengths):
            # A rank before the window wraps around to a large unsigned number.
            counts += (ranks - start < length).view(np.uint8)
        return counts


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each by a power of two to avoid overflow."""
    values = _lists_to_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)
