"""Single-block nearest neighbour search (Sun et al., 2014, "SRS: Solving c-Approximate Nearest Neighbor Queries").

Under `m` Gaussian projections, a pair's squared distance is multiplied by a chi-square variable with `m`
degrees of freedom. Candidates are therefore retrieved from a kd-tree over the projections in shells of
increasing radius and scored on their full vectors. A query terminates once a point as close as its k-th best
would, with the requested confidence, have been projected inside the radius already searched.
"""

import math
from collections.abc import Iterator
from typing import Self

import numpy as np

LEAF_SIZE = 256
SHELL_GROWTH = 4
# Padding added to squared radii. It far exceeds their rounding error, so identical vectors are not missed.
TOLERANCE = 1e-9


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    def cdf(value: float) -> float:
        shape, x = degrees_of_freedom / 2, value / 2
        terms = range(int(value) + 100)
        return sum(
            math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
            for n in terms
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = (-2 * left) @ right.T
    squared += (left**2).sum(axis=1)[:, None]
    squared += (right**2).sum(axis=1)
    return squared


class KdNode:
    """A kd-tree node that splits at the median of its widest axis and supports batched query traversal."""

    def __init__(self, points: np.ndarray, members: np.ndarray, leaf_size: int):
        node_points = points[members]
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.children = ()
        if len(members) <= leaf_size:
            self.members, self.points = members, node_points
        else:
            self.axis = int((self.high - self.low).argmax())
            order = np.argsort(node_points[:, self.axis], kind="stable")
            self.border = node_points[order[len(order) // 2], self.axis]
            self.children = [
                KdNode(points, members[half], leaf_size)
                for half in np.split(order, [len(order) // 2])
            ]

    def homes(
        self, queries: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple[Self, np.ndarray]]:
        """Yield each leaf with the indices of the queries that fall into it."""
        if not self.children:
            yield self, query_ids
        else:
            is_right = queries[query_ids, self.axis] >= self.border
            for child, child_query_ids in zip(
                self.children, (query_ids[~is_right], query_ids[is_right]), strict=True
            ):
                yield from child.homes(queries, child_query_ids)

    def reach(
        self, queries: np.ndarray, radii: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple[Self, np.ndarray]]:
        """Yield each leaf with the indices of the queries in range of its bounding box. `radii` are squared."""
        deltas = queries[query_ids] - np.clip(queries[query_ids], self.low, self.high)
        if len(query_ids := query_ids[(deltas**2).sum(axis=1) <= radii[query_ids]]):
            if not self.children:
                yield self, query_ids
            for child in self.children:
                yield from child.reach(queries, radii, query_ids)


class _TopK:
    """Tracks the top k scored points per query, ordered by descending score and then ascending point index."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.points = np.full((n_queries, k), -1)
        self._offered, self._waiting = [], 0

    def offer(
        self, query_ids: np.ndarray, point_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self._offered.append((query_ids, point_ids, scores))
        self._waiting += len(query_ids)
        if self._waiting > self.scores.size:
            self.settle()

    def settle(self) -> None:
        n_queries, k = self.scores.shape
        current = (
            np.repeat(np.arange(n_queries), k),
            self.points.ravel(),
            self.scores.ravel(),
        )
        query_ids, point_ids, scores = map(
            np.concatenate, zip(current, *self._offered, strict=True)
        )
        order = np.lexsort((point_ids, -scores, query_ids))
        top_indices = order[
            np.searchsorted(query_ids[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.scores, self.points = scores[top_indices], point_ids[top_indices]
        self._offered, self._waiting = [], 0


class ProjectedIndex:
    """An index for approximate maximum inner product search over non-zero vectors.

    Vectors are scaled into the unit ball, then augmented with an extra coordinate that gives them unit norm.
    Queries are normalized and are 0 in that coordinate. The squared distance is then 2 - 2 * the inner
    product, so the nearest neighbour has the largest inner product.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        k: int,
        n_projections: int,
        confidence: float,
        seed: int,
    ):
        vectors = vectors / np.abs(vectors).max()
        self._vectors = vectors / np.linalg.norm(vectors, axis=1).max()
        extra_coordinate = np.sqrt(np.maximum(1 - (self._vectors**2).sum(axis=1), 0))
        directions = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, n_projections)
        )
        points = np.column_stack([self._vectors, extra_coordinate]) @ directions
        self._directions = directions[:-1]
        self._k = min(k, len(vectors))
        self._tree = KdNode(points, np.arange(len(points)), max(LEAF_SIZE, 2 * k))
        self._stretch = chi_square_quantile(n_projections, confidence)

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the row indices of the top k vectors found for each query."""
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        projected = queries @ self._directions
        active_ids = np.arange(len(queries))
        top_k = _TopK(len(queries), self._k)

        # Size the first shell to contain at least k points: the k nearest in the query's own leaf.
        inner = np.full(len(queries), -1.0)
        outer = np.zeros(len(queries))
        for leaf, query_ids in self._tree.homes(projected, active_ids):
            outer[query_ids] = (
                np.sort(_squared_distances(projected[query_ids], leaf.points))[
                    :, self._k - 1
                ]
                + TOLERANCE
            )

        while len(active_ids):
            for leaf, nearby_ids in self._tree.reach(projected, outer, active_ids):
                distances = _squared_distances(projected[nearby_ids], leaf.points)
                in_shell = (distances > inner[nearby_ids, None]) & (
                    distances <= outer[nearby_ids, None]
                )
                has_candidates = in_shell.any(axis=1)
                nearby_ids = nearby_ids[has_candidates]
                in_shell = in_shell[has_candidates]
                scores = queries[nearby_ids] @ self._vectors[leaf.members].T
                rows, columns = np.nonzero(
                    in_shell & (scores >= top_k.scores[nearby_ids, -1:])
                )
                top_k.offer(
                    nearby_ids[rows], leaf.members[columns], scores[rows, columns]
                )
            top_k.settle()
            stop_radii = self._stretch * (2 - 2 * top_k.scores[:, -1])
            active_ids = active_ids[outer[active_ids] < stop_radii[active_ids]]
            inner = outer
            outer = np.minimum(outer * SHELL_GROWTH, stop_radii) + TOLERANCE
        return top_k.points
