"""Decompose boosted-tree scores into per-feature contributions along the decision paths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.values import is_complete
from matchlens.operators.cells import as_matrix
from matchlens.operators.grouping import with_feature_names
from matchlens.operators.learning import Detector, feature_vector


def compute_node_expectations(
    detector: Detector, population: DataFrame
) -> list[np.ndarray]:
    """Compute each tree node's expected value: the mean leaf value of the complete population rows that reach it.

    Leaves keep their own value. An internal node that no row reaches inherits its parent's value, or 0 at the root.
    """
    trees = detector.trees
    tree_offsets = np.cumsum([0, *(len(tree.left) for tree in trees)])

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tree_offsets[-1], np.int64)
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            for offset, tree in zip(tree_offsets, trees):
                np.add.at(counts, offset + tree.leaves(matrix), 1)
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    vectors = population.filter(is_complete(detector.features.names)).select(
        feature_vector(detector.features.names)
    )
    node_counts = np.zeros(tree_offsets[-1])
    for node, n_rows in (
        vectors.mapInArrow(count_leaf_rows, "node long, rows long")
        .groupBy("node")
        .sum("rows")
        .collect()
    ):
        node_counts[node] = n_rows

    expectations = []
    for tree, n_rows in zip(trees, np.split(node_counts, tree_offsets[1:])):
        totals = n_rows * tree.value
        node_values = tree.value.copy()
        parent_values = np.zeros(len(n_rows))
        for node, left in reversed(list(tree.splits())):
            n_rows[node], totals[node] = (
                n_rows[left : left + 2].sum(),
                totals[left : left + 2].sum(),
            )
        for node, left in tree.splits():
            node_values[node] = parent_values[left : left + 2] = (
                totals[node] / n_rows[node] if n_rows[node] else parent_values[node]
            )
        expectations.append(node_values)
    return expectations


def explain(df: DataFrame, detector: Detector, population: DataFrame) -> DataFrame:
    """Return one row per input row and ``feature``, with ``feature_value``, ``base_value`` and ``contribution``.

    The change in expected value at each split is attributed to the split feature, so the population's ``base_value``
    and a row's contributions sum to its log-odds. ``df`` must have no missing features and is not shuffled.
    """
    trees = detector.trees
    feature_names = detector.features.names
    expectations = compute_node_expectations(detector, population)
    attributions = [
        np.zeros((len(node_values), len(feature_names))) for node_values in expectations
    ]
    for tree, node_values, attribution in zip(trees, expectations, attributions):
        for node, left in tree.splits():
            attribution[left : left + 2] = attribution[node]
            attribution[left : left + 2, tree.feature[node]] += (
                node_values[left : left + 2] - node_values[node]
            )

    @F.arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        total = sum(
            attribution[tree.leaves(matrix)]
            for tree, attribution in zip(trees, attributions)
        )
        return pa.FixedSizeListArray.from_arrays(
            total.ravel(), len(feature_names)
        ).cast(pa.list_(pa.float64()))

    contributions = F.posexplode(
        compute_contributions(feature_vector(feature_names))
    ).alias("feature_no", "contribution")
    explanations = df.select("*", contributions).select(
        *df.drop(*feature_names).columns,
        "feature_no",
        feature_vector(feature_names)[F.col("feature_no")].alias("feature_value"),
        F.lit(
            detector.base + float(sum(node_values[0] for node_values in expectations))
        ).alias("base_value"),
        "contribution",
    )
    return with_feature_names(explanations, feature_names)
