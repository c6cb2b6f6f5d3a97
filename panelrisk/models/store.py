"""Model persistence. A model directory holds the same tables as the lender's saved models, plus a manifest.

Model size depends on the hyperparameters, never on the training data. It is still checked on load,
because a loaded model is sent to every task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrisk.models.forest import LEAF, NODE, Forest
from panelrisk.models.network import ACTIVATIONS, Network
from panelrisk.session import MODEL_DIR_SETTING
from panelrisk.sources.artifacts import manifest_path, read_manifest, write_manifest
from panelrisk.sources.tables import (
    SCHEMAS,
    collect_at_most,
    create_local_dataframe,
    read_table,
    table_path,
)
from panelrisk.sources.workspace import is_write_complete, create_overwrite_writer

SCORING_MODEL = "final"


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the model directory from the session config, falling back to ``data_dir``."""
    return spark.conf.get(MODEL_DIR_SETTING, None) or data_dir


def load_scoring_model(spark: SparkSession, data_dir: str) -> Forest:
    """Load the tree model used by the scoring and explanation jobs."""
    return load_forest(spark, model_folder(spark, data_dir))


def _load_manifest(spark: SparkSession, model_dir: str) -> dict:
    return (
        read_manifest(spark, model_dir)
        if is_write_complete(spark, manifest_path(model_dir))
        else {}
    )


def load_forest(
    spark: SparkSession, model_dir: str, name: str = SCORING_MODEL
) -> Forest:
    """Load a tree model. Without a manifest, the feature list is inferred from its splits."""
    node_dfs = [
        read_table(spark, model_dir, table_name)
        for table_name in ("tree_splits", "tree_leaves")
    ]
    nodes_df = (
        node_dfs[0]
        .unionByName(node_dfs[1], allowMissingColumns=True)
        .where(col("model_name") == name)
    )
    rows_by_id = {
        row[0]: row.asDict()
        for row in collect_at_most(nodes_df, "maxNodes", f"nodes in the model {name!r}")
    }
    if not rows_by_id:
        raise ValueError(f"there is no tree model {name!r} in {model_dir}")

    splits = [row for row in rows_by_id.values() if row["feature"] is not None]
    features = _load_manifest(spark, model_dir).get("features") or sorted(
        {row["feature"] for row in splits}
    )
    index_by_feature = {feature: i for i, feature in enumerate(features)}
    child_ids = {row[side] for row in splits for side in ("left_id", "right_id")}

    nodes = []
    for root_id in sorted(
        rows_by_id.keys() - child_ids,
        key=lambda node_id: rows_by_id[node_id]["tree_no"],
    ):
        tree_offset, queue = len(nodes), [(root_id, 0)]
        for node_id, depth in queue:
            row = rows_by_id[node_id]
            if row["feature"] is None:
                node_fields = (
                    LEAF,
                    0.0,
                    False,
                    0,
                    row["leaf_value"],
                    row["cover"],
                    0.0,
                )
            else:
                split_condition = (
                    index_by_feature[row["feature"]],
                    row["threshold"],
                    row["missing_left"],
                )
                node_fields = (
                    *split_condition,
                    tree_offset + len(queue),
                    0.0,
                    row["cover"],
                    row["gain"],
                )
                queue += [(row["left_id"], depth + 1), (row["right_id"], depth + 1)]
            nodes.append((node_id, row["tree_no"], depth, *node_fields))
    return Forest(tuple(features), np.array(nodes, NODE))


def split_table(spark: SparkSession, forest: Forest, name: str) -> DataFrame:
    """Return a forest's internal nodes as a DataFrame with the ``tree_splits`` schema."""
    ids = forest.nodes["node_id"].tolist()
    fields = [
        "node_id",
        "tree_no",
        "feature",
        "threshold",
        "missing_left",
        "left",
        "cover",
        "gain",
    ]
    rows = [
        (
            node_id,
            name,
            tree_no,
            forest.features[feature],
            threshold,
            missing_left,
            *ids[left : left + 2],
            *stats,
        )
        for node_id, tree_no, feature, threshold, missing_left, left, *stats in (
            forest.nodes[~forest.is_leaf][fields].tolist()
        )
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["tree_splits"])


def leaf_table(spark: SparkSession, forest: Forest, name: str) -> DataFrame:
    """Return a forest's leaves as a DataFrame with the ``tree_leaves`` schema."""
    leaves = forest.nodes[forest.is_leaf][
        ["node_id", "tree_no", "value", "cover"]
    ].tolist()
    return create_local_dataframe(
        spark,
        [(node_id, name, *rest) for node_id, *rest in leaves],
        SCHEMAS["tree_leaves"],
    )


def _write_model_table(df: DataFrame, model_dir: str, table_name: str) -> None:
    path = table_path(model_dir, table_name)
    create_overwrite_writer(df.coalesce(1), path).parquet(path)


def save_forest(
    spark: SparkSession,
    forest: Forest,
    model_dir: str,
    name: str = SCORING_MODEL,
    **metadata,
) -> None:
    """Save a tree model with its feature list and any extra metadata, such as its hyperparameters."""
    _write_model_table(split_table(spark, forest, name), model_dir, "tree_splits")
    _write_model_table(leaf_table(spark, forest, name), model_dir, "tree_leaves")
    write_manifest(spark, model_dir, {"features": forest.features, **metadata})


def load_networks(
    spark: SparkSession, model_dir: str, features: Sequence[str] = ()
) -> dict[str, Network]:
    """Load all networks in a directory, keyed by name. ``features`` is the input order if no manifest defines one."""
    features = tuple(_load_manifest(spark, model_dir).get("features", features))
    units = collect_at_most(
        read_table(spark, model_dir, "network_units"), "maxUnits", "network units"
    )
    units.sort(key=lambda unit: (unit.model_name, unit.layer_no, unit.unit_no))

    networks = {}
    for name, model_units in groupby(units, lambda unit: unit.model_name):
        layers = [
            list(layer) for _, layer in groupby(model_units, lambda unit: unit.layer_no)
        ]
        for layer, inputs in zip(layers, [features, *layers]):
            if any(
                len(unit.weights) != len(inputs) or unit.activation not in ACTIVATIONS
                for unit in layer
            ):
                raise ValueError(
                    f"layer {layer[0].layer_no} of {name!r} does not fit its {len(inputs)} inputs"
                )
        parameters = [
            np.array([[*unit.weights, unit.bias] for unit in layer]).T.ravel()
            for layer in layers
        ]
        activations = tuple(
            tuple(unit.activation for unit in layer) for layer in layers
        )
        networks[name] = Network(features, activations, np.concatenate(parameters))
    return networks


def save_networks(
    spark: SparkSession, networks: Mapping[str, Network], model_dir: str, **metadata
) -> None:
    """Save networks to ``network_units`` and record their feature order, which must be the same for all."""
    feature_orders = {network.features for network in networks.values()}
    if len(feature_orders) > 1:
        raise ValueError("networks that are saved together must take the same features")
    units = [
        (name, layer_no, unit_no, activation, unit_params[-1], unit_params[:-1])
        for name, network in networks.items()
        for layer_no, (layer, activations) in enumerate(
            zip(network.layers(), network.activations), 1
        )
        for unit_no, (unit_params, activation) in enumerate(
            zip(layer.T.tolist(), activations), 1
        )
    ]
    rows = [(unit_id, *unit) for unit_id, unit in enumerate(units, 1)]
    _write_model_table(
        create_local_dataframe(spark, rows, SCHEMAS["network_units"]),
        model_dir,
        "network_units",
    )
    write_manifest(
        spark, model_dir, {"features": next(iter(feature_orders), ()), **metadata}
    )
