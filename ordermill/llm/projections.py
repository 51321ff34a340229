"""Find similar unit vectors by counting collisions along sorted one-dimensional projections.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). On each projection, a vector
collides with those inside a window centred on it. Similar pairs collide on most projections and
dissimilar pairs on few, so cosine similarity is needed only for pairs with enough collisions.

A window holds a fixed fraction of the vectors regardless of dataset size. To stay subquadratic,
collisions are counted within cells: additional projections are thresholded at zero, and vectors
share a cell if all their signs match. Multiple hash tables of cells improve recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, comb, erf, log, pi, sqrt

import numpy as np

# Window half-width, as a multiple of the distance between a pair at the threshold. This value best
# separates such pairs from unrelated ones.
WINDOW_DISTANCES = 1.5

_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class RandomProjections:
    """Finds pairs at cosine ``threshold`` with probability ``recall``, and closer pairs more often.

    The false-negative budget is split evenly between cell assignment and collision counting.
    """

    threshold: float
    recall: float
    cuts: int
    count: int = 48
    seed: int = 0

    @property
    def tables(self) -> int:
        same_cell_prob = (1 - acos(self.threshold) / pi) ** self.cuts
        return (
            1
            if same_cell_prob == 1
            else ceil(log((1 - self.recall) / 2) / log(1 - same_cell_prob))
        )

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff within the false-negative budget, under a binomial model."""
        hit_prob = erf(WINDOW_DISTANCES / sqrt(2))
        miss_prob = 0.0
        for hits in range(self.count):
            miss_prob += (
                comb(self.count, hits)
                * hit_prob**hits
                * (1 - hit_prob) ** (self.count - hits)
            )
            if miss_prob > (1 - self.recall) / 2:
                return hits
        return self.count

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        sign_bits = self._project(vectors, self.tables * self.cuts, 0).T > 0
        return sign_bits.reshape(len(vectors), self.tables, self.cuts) @ (
            1 << np.arange(self.cuts)
        )

    def candidates(
        self, vectors: np.ndarray, split: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row index pairs with enough collisions, one query batch at a time, lower index first.

        If ``split`` is nonzero, rows before it are paired only with rows at or after it.
        """
        projections = self._project(vectors, self.count, 1)
        radius = WINDOW_DISTANCES * sqrt(2 - 2 * self.threshold) + 1e-9
        ranks, lows, widths = np.empty(
            (3, *projections.shape), np.min_scalar_type(2 * len(vectors))
        )
        for index, order in enumerate(np.argsort(projections, axis=1)):
            sorted_values = projections[index, order]
            low = np.searchsorted(sorted_values, sorted_values - radius)
            ranks[index, order], lows[index, order] = np.arange(len(order)), low
            widths[index, order] = (
                np.searchsorted(sorted_values, sorted_values + radius, "right") - low
            )

        n_queries = split or len(vectors)
        for start in range(0, n_queries, _QUERY_BATCH_SIZE):
            stop = min(start + _QUERY_BATCH_SIZE, n_queries)
            right_start = split or start
            collisions = np.zeros((stop - start, len(vectors) - right_start), np.uint8)
            windows = lows[:, start:stop, None], widths[:, start:stop, None]
            for rank, low, width in zip(ranks[:, right_start:], *windows):
                # Unsigned subtraction wraps, so one comparison tests both ends of the window.
                collisions += (rank - low < width).view(np.uint8)
            left, right = np.nonzero(collisions >= self.min_collisions)
            is_ordered = left + start < right + right_start
            yield left[is_ordered] + start, right[is_ordered] + right_start

    def _project(self, vectors: np.ndarray, count: int, stream_id: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream_id])
        return rng.standard_normal((count, vectors.shape[1])) @ vectors.T
