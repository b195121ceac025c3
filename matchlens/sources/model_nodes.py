"""Convert tree ensembles to and from a node table.

Node 0 is the root of each tree. At split node n, a row goes to node 2n+1 if its feature value is below the
threshold, and to 2n+2 otherwise.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchlens.errors import ModelError
from matchlens.operators.learning import SERVING_FEATURE_SET, Detector
from matchlens.operators.trees import Tree
from matchlens.schema import MODELS, SERVE_FEATURES
from matchlens.sources.tables import SCHEMAS

MAX_NODES = 500_000


def load_ensembles(
    nodes: DataFrame, model_names: Sequence[str] = MODELS, max_nodes: int = MAX_NODES
) -> dict[str, Detector]:
    """Load the given models, raising :class:`ModelError` if any is missing or malformed."""
    rows = (
        nodes.filter(F.col("model").isin(*model_names)).limit(max_nodes + 1).collect()
    )
    if len(rows) > max_nodes:
        raise ModelError(
            f"The models have over {max_nodes} nodes; serve them as saved detectors instead."
        )
    return {
        name: _build_ensemble(name, [row for row in rows if row.model == name])
        for name in model_names
    }


def build_node_table(spark: SparkSession, detectors: Sequence[Detector]) -> DataFrame:
    """Serialize the detectors to a node table that produces the same probabilities."""
    if any(detector.features != SERVING_FEATURE_SET for detector in detectors):
        raise ModelError("A model in a node table must take the raw served features.")
    return spark.createDataFrame(
        [node for detector in detectors for node in _iter_node_rows(detector)],
        SCHEMAS["model_nodes"],
    )


def _iter_node_rows(detector: Detector) -> Iterator[tuple]:
    for tree_no, tree in enumerate(detector.trees):
        node_numbers = {0: 0}
        base_score = 0.0 if tree_no else detector.base
        for node, left_child in tree.splits():
            node_no = node_numbers.pop(node)
            node_numbers |= {
                left_child: 2 * node_no + 1,
                left_child + 1: 2 * node_no + 2,
            }
            yield detector.kind, tree_no, node_no, SERVE_FEATURES[
                tree.feature[node]
            ], float(tree.threshold[node]), 0.0
        for leaf, node_no in node_numbers.items():
            yield detector.kind, tree_no, node_no, "leaf", 0.0, base_score + float(
                tree.value[leaf]
            )


def _build_ensemble(name: str, nodes: list[Row]) -> Detector:
    if not nodes:
        raise ModelError(f"Cannot load model '{name}': it has no nodes.")
    trees = defaultdict(dict)
    for node in nodes:
        if trees[node.tree_no].setdefault(node.node_no, node) != node:
            raise ModelError(
                f"Cannot load model '{name}': tree {node.tree_no} has node {node.node_no} twice."
            )
    return Detector(
        name,
        SERVING_FEATURE_SET,
        [_build_tree(name, tree_no, trees[tree_no]) for tree_no in sorted(trees)],
    )


def _build_tree(name: str, tree_no: int, nodes: Mapping[int, Row]) -> Tree:
    bfs_order, entries = [0], []
    for index, node_no in enumerate(bfs_order):
        node = nodes.get(node_no)
        if error := _find_node_error(node):
            raise ModelError(
                f"Cannot load model '{name}': node {node_no} of tree {tree_no} {error}."
            )
        if node.feature == "leaf":
            entries.append((0, math.nan, index, node.leaf_value))
        else:
            entries.append(
                (
                    SERVE_FEATURES.index(node.feature),
                    node.threshold,
                    len(bfs_order),
                    0.0,
                )
            )
            bfs_order += [2 * node_no + 1, 2 * node_no + 2]
    return Tree(*map(np.array, zip(*entries)))


def _find_node_error(node: Row | None) -> str | None:
    if node is None:
        return "is missing"
    if node.feature != "leaf" and node.feature not in SERVE_FEATURES:
        return f"tests the unknown feature {node.feature!r}"
    value = node.leaf_value if node.feature == "leaf" else node.threshold
    return "has no finite value" if value is None or not math.isfinite(value) else None
