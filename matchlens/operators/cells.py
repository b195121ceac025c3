"""k-d tree (Bentley, 1975) utilities for nearest-neighbour search within a task."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

LEAF_POINTS = 128
_ROUNDING_TOLERANCE = 1 + 1e-9


class Cells:
    """A k-d tree partitioning of space. ``splits`` maps a node to (axis, threshold, left child, right child)."""

    def __init__(self, splits: dict[int, tuple[int, float, int, int]]):
        self.splits = splits

    @classmethod
    def around(cls, points: np.ndarray, min_points: int, max_points: int) -> "Cells":
        """Build a tree whose cells each contain from ``min_points`` to about ``max_points`` points."""
        splits = {}
        node_ids = count(1)
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > max_points and (
                split := _find_balanced_split(node_points, min_points)
            ):
                axis, threshold = split
                left, right = next(node_ids), next(node_ids)
                splits[node] = (axis, threshold, left, right)
                stack += [
                    (left, node_points[node_points[:, axis] < threshold]),
                    (right, node_points[node_points[:, axis] >= threshold]),
                ]
        return cls(splits)

    def __len__(self) -> int:
        return len(self.splits) + 1

    def holding(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty cell with the indices of the points it contains."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self.splits:
                yield node, indices
                continue
            axis, threshold, left, right = self.splits[node]
            is_left = points[indices, axis] < threshold
            stack += [
                (child, indices[mask])
                for child, mask in ((left, is_left), (right, ~is_left))
                if mask.any()
            ]

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell that lies within any point's ``radius``, with the indices of those points."""
        stack = [(0, np.arange(len(points)), np.zeros(points.shape))]
        while stack:
            node, indices, axis_distances = stack.pop()
            if node not in self.splits:
                yield node, indices
                continue
            axis, threshold, left, right = self.splits[node]
            delta = points[indices, axis] - threshold
            for child, signed_distance in ((left, delta), (right, -delta)):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(
                    axis_distances[:, axis], signed_distance
                )
                in_radius = (
                    np.linalg.norm(child_distances, axis=1)
                    <= radius[indices] * _ROUNDING_TOLERANCE
                )
                if in_radius.any():
                    stack.append(
                        (child, indices[in_radius], child_distances[in_radius])
                    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per point."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten().to_numpy().reshape(len(vectors), -1)
        if len(vectors)
        else np.empty((0, 0))
    )


def _find_balanced_split(
    points: np.ndarray, min_points: int
) -> tuple[int, float] | None:
    """Find the most balanced split on the highest-variance axis that leaves at least ``min_points`` on each side."""
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values, starts = np.unique(np.sort(points[:, axis]), return_index=True)
        split_idx = np.abs(starts - len(points) / 2).argmin()
        if min_points <= starts[split_idx] <= len(points) - min_points:
            return int(axis), float(values[split_idx])
    return None


def _distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances, summing axis by axis so results are bitwise identical across tasks."""
    squared_distances = np.zeros((len(queries), len(candidates)))
    for query_coords, candidate_coords in zip(
        queries.T, np.ascontiguousarray(candidates.T)
    ):
        squared_distances += np.square(query_coords[:, None] - candidate_coords)
    return np.sqrt(squared_distances)


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray | float:
    return (
        np.partition(distances, k - 1, axis=1)[:, k - 1]
        if distances.shape[1] >= k
        else np.inf
    )


def enclosing_radius(points: np.ndarray, k: int) -> np.ndarray:
    """Return a radius for each point that encloses at least ``k`` points, including itself."""
    radius = np.empty(len(points))
    for _, indices in Cells.around(points, k, LEAF_POINTS).holding(points):
        radius[indices] = _kth_smallest(_distances(points[indices], points[indices]), k)
    return radius


def find_nearest_within_radius(
    queries: np.ndarray,
    radius: np.ndarray,
    candidates: np.ndarray,
    k: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, candidate, distance) for each query's ``k`` nearest neighbours within its radius, breaking ties by lowest index."""
    if not len(queries):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    tree = Cells.around(candidates, k, LEAF_POINTS)
    indices_by_leaf = dict(tree.holding(candidates))
    upper_bound = radius.copy()
    neighbours = []
    for leaf, indices in tree.within(queries, radius * reach):
        distances = _distances(queries[indices], candidates[indices_by_leaf[leaf]])
        upper_bound[indices] = np.minimum(
            upper_bound[indices], _kth_smallest(distances, k)
        )
        query_idx, candidate_idx = np.nonzero(distances <= upper_bound[indices, None])
        neighbours.append(
            (
                indices[query_idx],
                indices_by_leaf[leaf][candidate_idx],
                distances[query_idx, candidate_idx],
            )
        )
    query_idx, candidate_idx, distance = map(np.concatenate, zip(*neighbours))
    order = np.lexsort((candidate_idx, distance, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return query_idx[top_k], candidate_idx[top_k], distance[top_k]
