"""A kd-tree for incremental nearest-neighbour search, yielding batches in order of distance."""

from collections.abc import Iterator

import numpy as np

# Batch sizes are approximate, so a strided sample of distances is enough to choose the cutoff.
_STRIDE = 16


class KdTree:
    """A kd-tree with median splits on the widest dimension and up to ``leaf_size`` points per leaf.

    Points are identified by their position in leaf order, and ``rows`` maps positions to input
    rows. Callers that store their data in this order get mostly sequential memory access.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 32) -> None:
        leaves = list(self._split(points, np.arange(len(points)), leaf_size))
        self._lows = np.array([points[rows].min(axis=0) for rows in leaves])
        self._highs = np.array([points[rows].max(axis=0) for rows in leaves])
        # Pad leaves to a uniform size with points at infinity, which are never returned.
        padded = np.zeros((len(leaves), max(map(len, leaves))), np.int64)
        self._squares = np.full(padded.shape, np.inf, points.dtype)
        for leaf, rows in enumerate(leaves):
            padded[leaf, : len(rows)] = rows
            self._squares[leaf, : len(rows)] = np.square(points[rows]).sum(axis=1)
        self._points = points[padded]
        self.rows = padded.ravel()
        self._places = np.arange(padded.size).reshape(padded.shape)

    @classmethod
    def _split(
        cls, points: np.ndarray, rows: np.ndarray, leaf_size: int
    ) -> Iterator[np.ndarray]:
        if len(rows) <= leaf_size:
            yield rows
            return
        coords = points[rows, np.ptp(points[rows], axis=0).argmax()]
        for half in np.split(
            rows[np.argpartition(coords, len(rows) // 2)], [len(rows) // 2]
        ):
            yield from cls._split(points, half, leaf_size)

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (positions, squared distances) batches, nearest first but unsorted within a batch.

        Leaves are visited in order of bounding-box distance. A point is yielded once no unvisited
        leaf can contain a closer one. Batch sizes grow, so stopping early saves work.
        """
        axis_distances = np.maximum(
            np.maximum(self._lows - query, query - self._highs), 0
        )
        box_distances = np.einsum("ij,ij->i", axis_distances, axis_distances)
        order = np.argsort(box_distances)
        lower_bounds = np.append(
            box_distances[order], np.finfo(box_distances.dtype).max
        )

        positions = np.empty(0, np.int64)
        distances = np.empty(0, box_distances.dtype)
        num_visited, batch_size = 0, 256
        while True:
            cutoff = lower_bounds[num_visited]
            num_ready = np.count_nonzero(distances <= cutoff)
            if num_ready < batch_size and num_visited < len(order):
                leaves = order[num_visited : 4 * num_visited + 64]
                num_visited += len(leaves)
                dot_products = (
                    self._points.take(leaves, axis=0).reshape(-1, len(query)) @ query
                )
                squared_norms = (
                    self._squares.take(leaves, axis=0).ravel() + query @ query
                )
                positions = np.append(positions, self._places.take(leaves, axis=0))
                distances = np.append(distances, squared_norms - 2 * dot_products)
            elif num_ready:
                if num_ready > batch_size:
                    rank = batch_size // _STRIDE
                    cutoff = min(cutoff, np.partition(distances[::_STRIDE], rank)[rank])
                selected = np.flatnonzero(distances <= cutoff)
                yield positions.take(selected), distances.take(selected)
                distances[selected] = np.inf
                batch_size *= 4
            else:
                return
