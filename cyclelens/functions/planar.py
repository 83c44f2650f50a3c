"""Nearest-neighbour search by Chebyshev distance over the 2D points within a single task."""

from __future__ import annotations

import numpy as np

from cyclelens.session import register_module_by_value

# Sentinel distance for a missing neighbour. Coordinates must stay below a quarter of this value.
MAX_DISTANCE = 1 << 62
_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 2048


class KDTree2D:
    """A balanced k-d tree with vectorized queries, built from integer points of shape ``(2, n)``."""

    def __init__(self, points: np.ndarray, k: int):
        self.k = k
        self.boxes = []
        n_points = points.shape[1]
        while True:
            self.bounds = np.arange(2 ** len(self.boxes) + 1) * n_points >> len(
                self.boxes
            )
            low, high = (
                ufunc.reduceat(points, self.bounds[:-1], axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            self.boxes.append((low, high))
            if self.bounds[1] < max(_LEAF_SIZE, 2 * k):
                break
            nodes = np.repeat(np.arange(low.shape[1]), np.diff(self.bounds))
            split_coords = points[
                (high - low).argmax(axis=0)[nodes], np.arange(n_points)
            ]
            points = points.take(np.lexsort((split_coords, nodes)), axis=1)
        self.points = points

    def distances(self, queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return each query's distances to its ``k`` nearest points in ascending order, capped at its limit."""
        blocks = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(limits), _QUERY_BATCH_SIZE)
        )
        return np.concatenate(
            [self._search(queries[:, block], limits[block]) for block in blocks]
        )

    def ceilings(self) -> np.ndarray:
        """Return an upper bound on the k-th neighbour distance for each of ``self.points``: its leaf's extent."""
        (low, high), leaf_sizes = self.boxes[-1], np.diff(self.bounds)
        return np.where(
            leaf_sizes < self.k, MAX_DISTANCE, (high - low).max(axis=0)
        ).repeat(leaf_sizes)

    def _search(self, queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
        query_ids = np.arange(len(limits))
        nodes = closest = np.zeros_like(query_ids)
        for box in self.boxes[1:]:
            closest = 2 * closest + (
                _gaps(queries, box, 2 * closest + 1) < _gaps(queries, box, 2 * closest)
            )
        if self.points.shape[1] >= self.k:
            limits = np.minimum(
                limits, np.sort(self._in_leaves(queries, closest))[:, self.k - 1]
            )

        for box in self.boxes[1:]:
            query_ids = query_ids.repeat(2)
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            candidates = np.flatnonzero(
                _gaps(queries.take(query_ids, axis=1), box, nodes) < limits[query_ids]
            )
            query_ids = query_ids[candidates]
            nodes = nodes[candidates]
        distances = self._in_leaves(queries.take(query_ids, axis=1), nodes)
        within_limit = distances < limits[query_ids, None]
        query_ids = query_ids.repeat(within_limit.sum(axis=1))
        distances = distances[within_limit]
        ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
        result = limits[:, None].repeat(self.k, axis=1)
        in_top_k = ranks < self.k
        result[query_ids[in_top_k], ranks[in_top_k]] = distances[
            np.lexsort((distances, query_ids))
        ][in_top_k]
        return result

    def _in_leaves(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        point_ids = self.bounds[leaves, None] + np.arange(np.diff(self.bounds).max())
        deltas = np.abs(
            self.points.take(point_ids, axis=1, mode="clip") - queries[:, :, None]
        )
        return np.where(
            point_ids < self.bounds[leaves + 1, None], np.maximum(*deltas), MAX_DISTANCE
        )


def _gaps(
    queries: np.ndarray, box: tuple[np.ndarray, np.ndarray], nodes: np.ndarray
) -> np.ndarray:
    low, high = (corner.take(nodes, axis=1) for corner in box)
    return np.maximum(*np.maximum(low - queries, queries - high)).clip(min=0)


register_module_by_value(__name__)
