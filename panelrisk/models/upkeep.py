"""Maintenance of a saved forest: count node visits and refit leaf values on current customer data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, try_divide

from panelrisk.models.forest import Forest, probability
from panelrisk.models.shards import (
    DRAW,
    Report,
    Shards,
    shard_count,
    stored_margins,
    stored_rows,
    with_draw,
)
from panelrisk.models.vectors import as_matrix, as_vectors
from panelrisk.operators.feature_table import FEATURES, FeatureTable
from panelrisk.sources.tables import create_local_dataframe
from panelrisk.spec import LABEL

REFIT_RATE = 0.1
REFIT_L2 = 1.0

_MIN_SHARD_ROWS = 5000
_LEAVES_PER_BLOCK = 400
_CONVERGENCE_TOLERANCE = 1e-8


def count_node_visits(table: FeatureTable, forest: Forest) -> DataFrame:
    """Return each node's customer and default counts, and the customer count expected from its training cover.

    Each task emits one pre-aggregated row per node, so the shuffle size does not grow with the row count.
    """
    feature_indices = table.positions(forest.features)
    num_nodes = len(forest.nodes)

    def count_partition_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_nodes, 2), np.int64)
        for batch in batches:
            leaves = forest.leaves(
                as_matrix(batch[FEATURES]).take(feature_indices, axis=1)
            )
            counts[:, 0] += np.bincount(leaves.ravel(), minlength=num_nodes)
            counts[:, 1] += np.bincount(
                leaves[np.asarray(batch["defaulted"])].ravel(), minlength=num_nodes
            )
        customers, defaults = forest.sum_upward(counts).T
        yield pa.record_batch(
            {
                "node_id": forest.nodes["node_id"].copy(),
                "customers": customers,
                "defaults": defaults,
            }
        )

    visits_df = (
        table.rows.selectExpr(FEATURES, f"{LABEL} <=> 1 AS defaulted")
        .mapInArrow(
            count_partition_visits, "node_id bigint, customers bigint, defaults bigint"
        )
        .groupBy("node_id")
        .agg(F.sum("customers").alias("customers"), F.sum("defaults").alias("defaults"))
    )
    node_metadata = zip(
        forest.nodes[["node_id", "tree_no", "depth", "cover"]].tolist(),
        forest.is_leaf.tolist(),
    )
    nodes_df = create_local_dataframe(
        table.rows.sparkSession,
        [(*node, is_leaf) for node, is_leaf in node_metadata],
        "node_id bigint, tree_no int, depth int, cover double, is_leaf boolean",
    )
    cover_scale = F.first(try_divide("customers", "cover")).over(
        Window.partitionBy("tree_no").orderBy("depth")
    )
    node_counts_df = nodes_df.join(visits_df, "node_id", "left").fillna(
        0, ["customers", "defaults"]
    )
    return node_counts_df.withColumn(
        "expected_customers", cover_scale * col("cover")
    ).drop("cover")


def refit_leaves(table: FeatureTable, forest: Forest) -> tuple[Forest, DataFrame]:
    """Refit the leaf values on the labelled training rows, keeping every split unchanged.

    In boosting order, each leaf takes a damped Newton step on the loss given the preceding trees. Returns the
    new forest and a DataFrame of its leaves with ``old_value``, ``customers`` and ``new_value``.
    """
    train = table.training_rows()
    feature_indices = table.positions(forest.features)
    leaf_indices = np.flatnonzero(forest.is_leaf)
    leaf_numbers = (forest.is_leaf.cumsum() - 1).astype(np.int32)
    leaf_offsets = np.searchsorted(leaf_indices, [*forest.roots, len(forest.nodes)])

    @arrow_udf("array<int>")
    def predict_leaves(vectors: pa.Array) -> pa.Array:
        return as_vectors(
            leaf_numbers[
                forest.leaves(as_matrix(vectors).take(feature_indices, axis=1))
            ]
        )

    train_df = stored_rows(
        with_draw(train.rows).select(
            DRAW, LABEL, predict_leaves(FEATURES).alias("leaves")
        )
    )
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    block_by_tree = leaf_offsets[:-1] // _LEAVES_PER_BLOCK
    block_results = []
    with Shards(
        train_df,
        shard_count(train_df.count(), 4 * len(forest.roots), _MIN_SHARD_ROWS, cores),
    ) as shards:
        for block in np.unique(block_by_tree):
            first, last = np.flatnonzero(block_by_tree == block)[[0, -1]]
            block_results.append(
                _refit_block(
                    shards, slice(first, last + 1), leaf_offsets[first : last + 2]
                )
            )
    new_values, customer_counts = np.hstack(block_results)

    node_values = np.zeros(len(forest.nodes))
    node_values[leaf_indices] = new_values
    old_leaves = forest.nodes[leaf_indices][["node_id", "tree_no", "value"]].tolist()
    report_df = create_local_dataframe(
        train_df.sparkSession,
        [
            (*leaf, int(count), value)
            for leaf, count, value in zip(old_leaves, customer_counts, new_values)
        ],
        "node_id bigint, tree_no int, old_value double, customers bigint, new_value double",
    )
    return forest.with_values(node_values), report_df


def _refit_block(
    shards: Shards, tree_slice: slice, leaf_offsets: np.ndarray
) -> np.ndarray:
    """Return new leaf values and row counts for consecutive trees, and add the trees' output to the shard margins.

    One pass per tree would be slow, so the trees' equations are solved jointly by Newton's method. A tree
    depends only on the preceding trees, so tree ``k`` is exact after at most ``k`` passes. In practice the whole
    block converges to near machine precision in about five passes.
    """
    offset = leaf_offsets[0]
    bounds = leaf_offsets - leaf_offsets[0]
    values, counts = np.zeros(bounds[-1]), np.zeros(bounds[-1])

    def get_block_leaves(shard: pa.Table) -> np.ndarray:
        return (
            np.ascontiguousarray(as_matrix(shard["leaves"])[:, tree_slice].T) - offset
        )

    def compute_leaf_stats(shard: pa.Table) -> Report:
        """Yield each leaf's row count, residual and Hessian sums, and Jacobian terms for earlier trees' leaves."""
        leaves = get_block_leaves(shard)
        labels = shard[LABEL].to_numpy()
        margins = stored_margins(shard)
        for tree, (start, end) in enumerate(zip(bounds, bounds[1:])):
            p, tree_leaves, step = (
                probability(margins),
                leaves[tree] - start,
                values[leaves[tree]],
            )
            hessian = p * (1 - p)
            sensitivity = hessian * (REFIT_RATE + step * (1 - 2 * p))
            jacobian = np.zeros((end - start, start))
            for earlier_leaves in leaves[:tree]:
                np.add.at(
                    jacobian.ravel(), tree_leaves * start + earlier_leaves, sensitivity
                )
            sums = [
                np.bincount(tree_leaves, weights, end - start)
                for weights in (None, labels - p, hessian)
            ]
            yield (tree,), np.column_stack([*sums, jacobian])
            margins = margins + step

    for _ in bounds[1:]:
        delta = np.zeros(len(values))
        for (tree,), total in sorted(shards.total(compute_leaf_stats).items()):
            start, end = bounds[tree : tree + 2]
            sums = total.reshape(end - start, -1)
            adjusted_residual = REFIT_RATE * sums[:, 1] - sums[:, 3:] @ delta[:start]
            delta[start:end] = (
                adjusted_residual / (sums[:, 2] + REFIT_L2) - values[start:end]
            )
            counts[start:end] = sums[:, 0]
        values += delta
        if np.abs(delta).max() < _CONVERGENCE_TOLERANCE:
            break

    shards.store_margins(
        lambda shard: stored_margins(shard) + values[get_block_leaves(shard)].sum(0)
    )
    return np.array([values, counts])
