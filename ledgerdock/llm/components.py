"""Compute connected components over the edges confirmed by near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.rows import store
from ledgerdock.operators.graph import contract_to_stars

EDGE_SCHEMA = "high bigint, low bigint"

# Number of edges a task buffers at a time, using about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    `edges_df` has two columns of node IDs. Each task first contracts its own partition locally,
    so the distributed loop that merges the partitions needs only a few iterations.
    """
    edges_df = store(edges_df, "confirmed_links")
    num_partitions = max(math.ceil(edges_df.count() / links_per_task), 1)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            edge_count += len(batch)
            if edge_count >= links_per_task:
                yield build_star_edges(*np.hstack(buffer))
                buffer, edge_count = [], 0
        if buffer:
            yield build_star_edges(*np.hstack(buffer))

    return contract_to_stars(
        edges_df.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
    ).toDF("node", "root")


def with_component_root(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Set the root column from `connected_components` output, defaulting to the node itself."""
    joined_df = nodes_df.drop("root").join(roots_df, "node", "left")
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one EDGE_SCHEMA edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parent[is_non_root]]}
    )
