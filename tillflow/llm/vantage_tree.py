"""A vantage-point tree over 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CANDIDATES = 8
_SAMPLE_POINTS = 512


class _Split(NamedTuple):
    """An internal node whose `inner` child holds the points within `radius` of `vantage`.

    Each child is either another split or a leaf index.
    """

    vantage: np.uint64
    radius: int
    inner: "_Split | int"
    outer: "_Split | int"


class VantageTree:
    """Partitions the fingerprint space into leaves holding at most `leaf_size` of the `points`."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.unique(points), leaf_size)

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of queries that may be within `max_distance` of it.

        By the triangle inequality, a query and any point within `max_distance` of it differ by at
        most `max_distance` in their distance to a vantage point. With a `max_distance` of 0, each
        query maps to exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            distances = np.bitwise_count(queries[query_indices] ^ node.vantage)
            stack.append(
                (node.inner, query_indices[distances <= node.radius + max_distance])
            )
            stack.append(
                (node.outer, query_indices[distances > node.radius - max_distance])
            )

    def _grow(self, points: np.ndarray, leaf_size: int) -> _Split | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        # Maximize distance variance so fewer queries fall near the radius and search both subtrees.
        candidates, sample = (
            points[:: len(points) // n + 1] for n in (_CANDIDATES, _SAMPLE_POINTS)
        )
        vantage = candidates[
            np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
        ]
        distances = np.bitwise_count(points ^ vantage)
        cumulative_counts = np.bincount(distances).cumsum()[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        inner = self._grow(points[distances <= radius], leaf_size)
        return _Split(
            vantage, radius, inner, self._grow(points[distances > radius], leaf_size)
        )
