"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from spreadwatch.llm.arrays import mix64
from spreadwatch.llm.tasks import map_groups, required_partitions, staged


def connected_components(edges: DataFrame, task_links: int = 2_000_000) -> DataFrame:
    """Return ``node, component`` for every node in the edge list ``a, b``.

    Each component is identified by its smallest node ID. ``edges`` is read twice, so it should be
    cheap to evaluate. ``task_links`` is the approximate maximum number of edges per task.
    """
    labels = _label_components(edges, task_links, 0)
    component_ids = staged(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return labels.join(component_ids, "label").select("node", "component")


def _label_components(edges: DataFrame, task_links: int, depth: int) -> DataFrame:
    """Contract each edge partition independently, then recurse on the smaller graph of labels.

    Labels are chosen pseudorandomly, so even a long path shrinks by a constant factor per round.
    """
    num_partitions = required_partitions(edges.count(), task_links)

    def contract_partition(partition: pa.Table) -> pa.Table:
        nodes, endpoint_indices = np.unique(
            [partition["a"], partition["b"]], return_inverse=True
        )
        order = np.argsort(mix64(mix64(nodes.view(np.uint64)) + np.uint64(depth)))
        roots = _find_roots(
            len(nodes), *np.argsort(order)[endpoint_indices.reshape(2, -1)]
        )
        return pa.table({"node": nodes[order], "label": nodes[order][roots]})

    partitioned = edges.withColumn(
        "part", pmod(xxhash64("a", "b", lit(depth)), lit(num_partitions))
    )
    local_labels = staged(
        map_groups(partitioned, "part", contract_partition, "node long, label long")
    )
    if num_partitions == 1:
        return local_labels
    representative = min_by("label", xxhash64("label", lit(depth))).alias("a")
    node_labels = staged(local_labels.groupBy("node").agg(representative))
    label_edges = (
        local_labels.join(node_labels, "node")
        .select("a", col("label").alias("b"))
        .filter("a != b")
    )
    merged_labels = _label_components(
        staged(label_edges.distinct()), task_links, depth + 1
    ).toDF("a", "label")
    label = coalesce("label", "a").alias("label")
    return staged(node_labels.join(merged_labels, "a", "left").select("node", label))


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
