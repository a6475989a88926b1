"""Voronoi cells around k-means centroids, used to partition a nearest-neighbour search across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohortloom.operators.kdtree import KdTree
from cohortloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

KMEANS_ITERATIONS = 8
MAX_DISTANCES_PER_CHUNK = 1 << 22


class CentroidCells:
    """A partitioner that assigns each point to its nearest centroid, so cell boundaries fall between clusters.

    Centroids are fitted by k-means on a sample, with about ``cell_size`` sample points each. A cluster several times
    that size, such as one of duplicate points, is split into multiple cells, selected by a per-point salt.
    """

    def __init__(self, points: np.ndarray, salts: np.ndarray, cell_size: int):
        order = np.argsort(salts)
        points, salts = points[order], salts[order]
        labels = KdTree(points, salts, cell_size).locate(points, salts)
        for _ in range(KMEANS_ITERATIONS):
            counts = np.bincount(labels)
            sums = np.column_stack([np.bincount(labels, coords) for coords in points.T])
            self._centroids = sums[counts > 0] / counts[counts > 0, None]
            labels = self._nearest(points)
        cluster_sizes = np.bincount(labels, minlength=len(self._centroids))
        self._shares = np.maximum(cluster_sizes // (2 * cell_size), 1)
        self._owners = np.repeat(np.arange(len(self._shares)), self._shares)
        self._sizes = (np.maximum(cluster_sizes, 1) / self._shares)[self._owners]
        self.count = len(self._owners)

    def regions(self, max_regions: int) -> np.ndarray:
        """Return each cell's region ID, grouping nearby cells into up to ``max_regions`` with similar point counts."""
        centres = self._centroids[self._owners]
        region_ids = np.zeros(self.count, np.int64)
        stack = [(np.arange(self.count), 0, max_regions)]
        while stack:
            cells, first_region, n_regions = stack.pop()
            region_ids[cells] = first_region
            if min(n_regions, len(cells)) > 1:
                cells = cells[
                    np.argsort(centres[cells, centres[cells].var(axis=0).argmax()])
                ]
                n_left = n_regions // 2
                cumulative_fractions = (
                    self._sizes[cells].cumsum() / self._sizes[cells].sum()
                )
                split_idx = (
                    np.abs(cumulative_fractions[:-1] - n_left / n_regions).argmin() + 1
                )
                stack += [
                    (cells[:split_idx], first_region, n_left),
                    (cells[split_idx:], first_region + n_left, n_regions - n_left),
                ]
        return np.unique(region_ids, return_inverse=True)[1]

    def locate(self, points: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the cell ID of each point."""
        centroid_ids = self._nearest(points)
        return (
            np.searchsorted(self._owners, centroid_ids)
            + salts % self._shares[centroid_ids]
        )

    def reach(
        self, points: np.ndarray, radii: np.ndarray, source_cell: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, cell IDs) pairing points in ``source_cell`` with other cells strictly within radius.

        The distance to another cell is bounded below by the distance to the hyperplane bisecting the two centroids.
        """
        origin = self._centroids[self._owners[source_cell]]
        centroid_offsets = self._centroids[self._owners] - origin
        distances = np.linalg.norm(centroid_offsets, axis=1)
        pairs = []
        directions = centroid_offsets / np.where(distances > 0, distances, 1)[:, None]
        for chunk in _chunk_slices(len(points), self.count):
            within_radius = (
                np.maximum(distances / 2 - (points[chunk] - origin) @ directions.T, 0)
                < radii[chunk, None]
            )
            within_radius[:, source_cell] = False
            pairs.append(np.argwhere(within_radius) + [chunk.start, 0])
        return tuple(np.concatenate(pairs).T)

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        half_sq_norms = (self._centroids**2).sum(axis=1) / 2
        centroid_ids = np.empty(len(points), np.int64)
        for chunk in _chunk_slices(len(points), len(half_sq_norms)):
            centroid_ids[chunk] = (
                half_sq_norms - points[chunk] @ self._centroids.T
            ).argmin(axis=1)
        return centroid_ids


def _chunk_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    chunk_size = max(1, MAX_DISTANCES_PER_CHUNK // n_cols)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
