"""Distributed connected components for graphs of any size.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The small-star step is extended to contract all edges within a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.frames import skew_aware_left_join
from ebbtide.storage import materialize
from ebbtide.tasks import map_batches


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge per node, pointing to the smallest node in its component.

    Input edges must point from ``node`` to a smaller ``root``. The smallest node of a component has
    no output row. The number of iterations is logarithmic in the component size, and each iteration
    is checkpointed.
    """
    edges = materialize(edges)
    while True:
        parents_df = edges.groupBy("node").agg(F.min("root").alias("parent"))
        compressed_df = skew_aware_left_join(
            edges.select("node", "root"),
            parents_df.withColumnRenamed("node", "root"),
            "root",
        ).select(
            "node", F.coalesce("parent", "root").alias("root"), F.isnotnull("parent")
        )
        sorted_df = compressed_df.repartition("node").sortWithinPartitions(
            "node", "root"
        )
        edges = materialize(
            map_batches(
                sorted_df, _contract_edges, "node long, root long, moved boolean"
            )
        )
        if not edges.filter("moved").count():
            return edges.drop("moved")


def propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges, labeling each index with its component's smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        propagate_min_labels(
            np.arange(len(nodes)), indices[: len(left)], indices[len(left) :]
        )
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Contract each batch of sorted edges into stars, setting ``moved`` if anything has changed."""
    last_node = last_root = np.empty(0, np.int64)
    changed = False
    for batch in batches:
        # Carry over the previous batch's last edge to connect a node whose edges span both batches.
        node = np.concatenate([last_node, batch[0].to_numpy()])
        root = np.concatenate([last_root, batch[1].to_numpy()])
        changed |= batch[2].true_count > 0 or bool((node[1:] == node[:-1]).any())
        node, root = build_star_edges(node, root)
        yield {
            "node": node[:-1],
            "root": root[:-1],
            "moved": np.full(len(node) - 1, changed),
        }
        last_node, last_root = node[-1:], root[-1:]
    if len(last_node):
        yield {"node": last_node, "root": last_root, "moved": [changed]}
