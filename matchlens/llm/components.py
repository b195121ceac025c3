"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.tables import aggregate_for_skew_join
from matchlens.workspace import materialize

EDGE_SCHEMA = "doc_id bigint, component_id bigint"
BATCHES_PER_MERGE = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for each non-root node of a two-column edge list.

    The component ID is its root, the smallest ID in the component. Two steps alternate, as in Kiveris et al. (2014):
    each task merges its local edges into stars, then pointer jumping redirects each edge to its target's parent.
    The edge count never increases.
    """
    edges_df = _merge_locally(edges_df.toDF("doc_id", "component_id"))
    while not _is_star_forest(edges_df):
        parents_df = aggregate_for_skew_join(
            edges_df, ["doc_id"], F.min("component_id").alias("next")
        ).toDF("component_id", "next")
        joined_df = edges_df.join(parents_df, "component_id", "left")
        edges_df = _merge_locally(
            joined_df.select(
                "doc_id", F.coalesce("next", "component_id").alias("component_id")
            )
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return true if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "doc_id", F.lit(True), "component_id", F.lit(False)).alias(
            "id", "points"
        )
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("ends")
    )
    return degrees_df.filter(F.col("points") & (F.col("ends") > 1)).isEmpty()


def _merge_locally(edges_df: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_MERGE):
            endpoints = np.stack(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(batch_group).columns
                ]
            )
            ids, node_indices = np.unique(endpoints, return_inverse=True)
            roots = ids[_find_component_roots(node_indices.reshape(2, -1), len(ids))]
            yield pa.record_batch(
                {"doc_id": ids[ids != roots], "component_id": roots[ids != roots]}
            )

    return materialize(
        edges_df.hint("rebalance", "doc_id").mapInArrow(merge_partition, EDGE_SCHEMA),
        "links",
    )


def _find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
