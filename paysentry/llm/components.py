"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.relations import join_lookup
from paysentry.session import truncate_lineage

_LABELS_SCHEMA = "node long, component long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest reachable id.

    Each task contracts up to roughly `edges_per_task` edges to one root per local component. Roots
    that share a node form a smaller graph, which is labelled recursively. The edges of a
    high-degree node are split across tasks. Self-loops and edges with a null endpoint are ignored,
    and nodes with no other edges are omitted from the result.
    """
    edges_df = truncate_lineage(
        edges_df.toDF("a", "b").filter(F.col("a") != F.col("b"))
    )
    edge_count = edges_df.count()
    if edge_count <= edges_per_task:
        return edges_df.repartition(1).mapInArrow(_contract_edges, _LABELS_SCHEMA)

    # Partition by the lower endpoint hash. Salting with the edge count varies the endpoint per level.
    partition_key = F.least(
        *(F.xxhash64(endpoint, F.lit(edge_count)) for endpoint in "ab")
    )
    partitioned_df = edges_df.repartitionByRange(
        ceil(edge_count / edges_per_task), partition_key, "a", "b"
    )
    min_component = F.min("component").over(Window.partitionBy("node"))
    roots_df = truncate_lineage(
        partitioned_df.mapInArrow(_contract_edges, _LABELS_SCHEMA).withColumn(
            "root", min_component
        )
    )
    root_labels_df = connected_components(
        roots_df.select("component", "root").distinct(), edges_per_task
    )
    nodes_df = roots_df.select("node", "root").distinct()
    labelled_df = join_lookup(
        nodes_df,
        truncate_lineage(root_labels_df.toDF("root", "component")),
        "root",
        "node",
    )
    return labelled_df.select(
        "node", F.coalesce("component", "root").alias("component")
    )


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Update `labels` (each node's lowest connected node) in place for new `src`-`dst` edges."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [edges["a"].to_numpy(), edges["b"].to_numpy()]
        ).astype(np.int64)
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        labels = np.arange(len(nodes))
        merge_labels(labels, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
