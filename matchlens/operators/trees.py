"""Array-based decision tree representation."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A binary decision tree stored as parallel arrays, with the root at index 0.

    A row goes to node ``left`` if its ``feature`` value is below ``threshold``, otherwise to ``left + 1``.
    A leaf's ``left`` points to itself and its threshold is NaN, so ``>=`` is always false and traversal stays there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of a feature matrix."""
        offsets = np.arange(len(rows)) * rows.shape[1]
        node = self.left[0] + (
            rows.take(offsets + self.feature[0]) >= self.threshold[0]
        )
        for _ in range(self.depth() - 1):
            node = self.left.take(node) + (
                rows.take(offsets + self.feature.take(node))
                >= self.threshold.take(node)
            )
        return node

    def depth(self) -> int:
        """Return the number of splits on the longest root-to-leaf path."""
        nodes, depth = np.zeros(1, np.intp), 0
        while len(left_children := self.left[nodes][self.left[nodes] != nodes]):
            nodes = np.concatenate([left_children, left_children + 1])
            depth = depth + 1
        return depth

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value.take(self.leaves(rows))

    def sql(self, feature_exprs: Sequence[str], node: int = 0) -> str:
        """Build a SQL expression over ``feature_exprs`` that is equivalent to ``predict``."""
        left = int(self.left[node])
        if left == node:
            return f"{float(self.value[node])!r}D"
        condition = (
            f"{feature_exprs[self.feature[node]]} < {float(self.threshold[node])!r}D"
        )
        return f"if({condition}, {self.sql(feature_exprs, left)}, {self.sql(feature_exprs, left + 1)})"

    def splits(self) -> Iterator[tuple[int, int]]:
        """Iterate over (split node, left child) pairs, visiting parents before their children."""
        return (
            (node, left) for node, left in enumerate(self.left.tolist()) if left != node
        )


def pairwise_sum[T, R](
    items: Sequence[T], map_fn: Callable[[T], R], add_fn: Callable[[R, R], R]
) -> R:
    """Sum the mapped items with a balanced tree reduction, keeping the nesting depth logarithmic."""
    if len(items) == 1:
        return map_fn(items[0])
    middle = len(items) // 2
    return add_fn(
        pairwise_sum(items[:middle], map_fn, add_fn),
        pairwise_sum(items[middle:], map_fn, add_fn),
    )
