"""Cluster duplicates by finding the connected components of an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.llm.frames import materialize, materialize_and_count
from revtally.operators.components import connected_components
from revtally.operators.joins import lookup_join

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def update_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the labels after adding edges. Nodes 0..n-1 are labelled by their component's minimum."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge per non-root id, pointing to its component's smallest id."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[update_component_labels(np.arange(len(ids)), *np.split(endpoints, 2))]
    return pa.record_batch({"node": ids, "root": roots}).filter(ids != roots)


def find_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` of an edge list to `root`, the smallest id in its component.

    Each bounded-size partition first contracts its own edges into star graphs. Components that span
    partitions are then merged by the distributed algorithm, which needs only a few iterations.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield build_spanning_edges(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                )
            )

    edges_df, n_edges = materialize_and_count(edges_df.toDF("node", "root"))
    n_partitions = -(-n_edges // links_per_task)
    if n_partitions <= 1:
        return (
            materialize(
                edges_df.coalesce(1).mapInArrow(contract_partition, EDGE_SCHEMA)
            )
            if n_edges
            else edges_df
        )
    star_edges_df = edges_df.repartitionByRange(
        n_partitions, "root", "node"
    ).mapInArrow(contract_partition, EDGE_SCHEMA)
    return connected_components(star_edges_df)


def with_component_id(
    df: DataFrame, roots_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the root of each row's `node_col` as `output_col`. An unmatched node is its own root."""
    joined_df = lookup_join(df, roots_df.toDF(node_col, output_col), [node_col])
    return joined_df.withColumn(output_col, F.coalesce(output_col, node_col))
