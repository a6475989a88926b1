"""A balanced k-d tree in NumPy for spatial partitioning across and within tasks."""

from __future__ import annotations

import numpy as np

from cohortloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


class KdTree:
    """Splits points at the median of the highest-variance axis until leaves have fewer than ``2 * leaf_size``.

    A per-point ``salt`` breaks ties between equal coordinates, so even duplicate points are split evenly.
    Nodes use 1-based binary heap indexing, and leaves are numbered from 0.
    """

    def __init__(self, points: np.ndarray, salts: np.ndarray, leaf_size: int):
        self.depth = max(len(points) // leaf_size, 1).bit_length() - 1
        self.leaves = 1 << self.depth
        self._axis = np.zeros(self.leaves, dtype=np.intp)
        self._cut = np.zeros(self.leaves)
        self._cut_salt = np.zeros(self.leaves, dtype=np.int64)
        self._low = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        self._high = -self._low
        rows_by_node = {1: np.argsort(salts)}
        for node in range(1, self.leaves):
            rows = rows_by_node.pop(node)
            axis = int(points[rows].var(axis=0).argmax())
            rows = rows[np.lexsort((salts[rows], points[rows, axis]))]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.array_split(rows, 2)
            split_row = rows_by_node[2 * node + 1][0]
            self._axis[node] = axis
            self._cut[node], self._cut_salt[node] = (
                points[split_row, axis],
                salts[split_row],
            )
            self._low[2 * node : 2 * node + 2], self._high[2 * node : 2 * node + 2] = (
                self._low[node],
                self._high[node],
            )
            self._high[2 * node, axis] = self._low[2 * node + 1, axis] = self._cut[node]

    def shrink_to(self, leaf_points: list[np.ndarray]) -> None:
        """Tighten bounding boxes to improve pruning. ``leaf_points`` must cover all points each leaf will ever hold."""
        self._low[self.leaves :] = [points.min(axis=0) for points in leaf_points]
        self._high[self.leaves :] = [points.max(axis=0) for points in leaf_points]
        for node in reversed(range(1, self.leaves)):
            self._low[node] = np.minimum(self._low[2 * node], self._low[2 * node + 1])
            self._high[node] = np.maximum(
                self._high[2 * node], self._high[2 * node + 1]
            )

    def locate(self, points: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            values = points[np.arange(len(points)), self._axis[nodes]]
            split_values = self._cut[nodes]
            nodes = 2 * nodes + (
                (values > split_values)
                | ((values == split_values) & (salts >= self._cut_salt[nodes]))
            )
        return nodes - self.leaves

    def reach(
        self, points: np.ndarray, radii: np.ndarray, own_leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with the leaves, except its own, whose bounding box is closer than its radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            offsets = points[rows]
            offsets -= np.clip(offsets, self._low[nodes], self._high[nodes])
            in_range = _squared_norms(offsets) < radii[rows] ** 2
            rows, nodes = rows[in_range], nodes[in_range]
        is_other_leaf = nodes - self.leaves != own_leaves[rows]
        return rows[is_other_leaf], nodes[is_other_leaf] - self.leaves


class PointIndex:
    """Index for ``k``-nearest-neighbour search over the points of one task.

    Leaves other than the query's own are searched only if they could contain a neighbour ``1 + slack`` times closer.
    """

    LEAF_SIZE = 192
    QUERY_CHUNK = 4096

    def __init__(self, points: np.ndarray, salts: np.ndarray, k: int, slack: float):
        self._points = points
        self._k = k
        self._slack = slack
        self._tree = KdTree(points, salts, max(self.LEAF_SIZE, k + 1))
        self._members = dict(
            _group_by_leaf(np.arange(len(points)), self._tree.locate(points, salts))
        )
        self._tree.shrink_to(
            [points[leaf_rows] for leaf_rows in self._members.values()]
        )

    def search(
        self,
        queries: np.ndarray,
        salts: np.ndarray,
        self_indices: np.ndarray,
        max_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest-neighbour indices and distances within ``max_distances``. Empty slots have infinite distance.

        ``self_indices`` holds each query's own point index, used to exclude self-matches, or -1 if it has none.
        """
        indices = np.zeros((len(queries), self._k), dtype=np.int64)
        distances = np.full(indices.shape, np.inf)

        def get_search_radii(rows: np.ndarray) -> np.ndarray:
            return np.minimum(max_distances[rows], distances[rows, -1])

        def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
            for leaf, query_rows in _group_by_leaf(rows, leaves):
                matched, candidates, candidate_dists = self._offers(
                    leaf, queries[query_rows], get_search_radii(query_rows)
                )
                query_rows = query_rows[matched]
                candidate_dists[
                    (candidates == self_indices[query_rows, None])
                    | (candidate_dists >= max_distances[query_rows, None])
                ] = np.inf
                candidates = np.hstack([indices[query_rows], candidates])
                candidate_dists = np.hstack([distances[query_rows], candidate_dists])
                top_k = np.argsort(candidate_dists, axis=1, kind="stable")[:, : self._k]
                indices[query_rows] = np.take_along_axis(candidates, top_k, 1)
                distances[query_rows] = np.take_along_axis(candidate_dists, top_k, 1)

        own_leaves = self._tree.locate(queries, salts)
        for chunk in np.array_split(
            np.argsort(own_leaves), len(queries) // self.QUERY_CHUNK + 1
        ):
            search_leaves(chunk, own_leaves[chunk])
            rows, leaves = self._tree.reach(
                queries[chunk],
                get_search_radii(chunk) / (1 + self._slack),
                own_leaves[chunk],
            )
            search_leaves(chunk[rows], leaves)
        return indices, distances

    def _offers(
        self, leaf: int, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the queries with a point of ``leaf`` within their radius, plus candidate indices and distances."""
        leaf_rows = self._members[leaf]
        origin = self._points[leaf_rows[0]]
        points = self._points[leaf_rows] - origin
        queries = queries - origin
        # Rank the leaf's points with one matrix product, then compute exact distances for the top candidates only.
        scores = queries @ (-2 * points.T)
        scores += _squared_norms(points)
        matched = np.flatnonzero(
            scores.min(axis=1) + _squared_norms(queries) <= radii**2
        )
        num_candidates = min(self._k + 1, len(leaf_rows))
        nearest = np.argpartition(scores[matched], num_candidates - 1, axis=1)[
            :, :num_candidates
        ]
        return (
            matched,
            leaf_rows[nearest],
            np.sqrt(_squared_norms(points[nearest] - queries[matched, None])),
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return list(zip(unique_leaves.tolist(), np.split(rows[order], starts[1:])))
