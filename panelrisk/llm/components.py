"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from panelrisk.llm.frames import join_aggregate, checkpoint_and_release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component. Roots are omitted.

    Neighbours are aggregated to their minimum rather than collected, so there is no limit on node degree.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    edges = edges.toDF("node", "root").where(node != root)
    edges = checkpoint_and_release(
        edges.select(greatest(node, root), least(node, root))
        .toDF("node", "root")
        .distinct()
    )
    while True:
        symmetric_edges = edges.union(edges.select(root, node))
        neighbour_stats = checkpoint_and_release(
            symmetric_edges.groupBy("node").agg(
                F.min(root).alias("least"), count("*").alias("degree")
            )
        )
        if not neighbour_stats.where(
            (min_neighbour < node) & (col("degree") > 1)
        ).count():
            return edges
        neighbourhood_min = neighbour_stats.select(
            node.alias("root"), least(node, min_neighbour).alias("least")
        )
        large_star = checkpoint_and_release(
            edges.join(neighbourhood_min, "root").select(
                node, min_neighbour.alias("root")
            )
        )
        small_star = join_aggregate(
            large_star,
            large_star.groupBy("node").agg(F.min(root).alias("least")),
            "node",
        )
        edges = checkpoint_and_release(
            small_star.select(
                when(root == min_neighbour, node).otherwise(root), min_neighbour
            )
            .toDF("node", "root")
            .distinct()
        )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, computed within one task from the ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
