"""Score a feature table with fitted models. Scoring needs no shuffle and supports streaming DataFrames.

Only the feature array is sent to Python workers, in Arrow batches. The UDFs are marked as nondeterministic
so that Catalyst never inlines one into a filter and evaluates the model twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from panelrisk.functions.columns import constant_array
from panelrisk.functions.rowwise import sigmoid
from panelrisk.models.forest import Forest
from panelrisk.models.network import Network
from panelrisk.models.vectors import as_matrix, as_vectors
from panelrisk.operators.feature_table import FEATURES, FeatureTable
from panelrisk.spec import SCORE

Model = Forest | Network


def log_odds(table: FeatureTable, models: Sequence[Model]) -> Column:
    """Return an array column of each model's log-odds of default. Fails fast if a feature is missing."""
    feature_indices = [table.positions(model.features) for model in models]

    @arrow_udf("array<double>")
    def predict_log_odds(vectors: pa.Array) -> pa.Array:
        x = as_matrix(vectors)
        scores = np.empty((len(x), len(models)))
        for i, (model, indices) in enumerate(zip(models, feature_indices)):
            scores[:, i] = model.log_odds(x.take(indices, axis=1))
        return as_vectors(scores)

    return predict_log_odds.asNondeterministic()(FEATURES)


def score(table: FeatureTable, model: Model) -> FeatureTable:
    """Add the log-odds ``margin`` and the probability of default ``y_hat``."""
    margins_df = table.rows.withColumn("margin", log_odds(table, [model])[0])
    return FeatureTable(
        margins_df.withColumn(SCORE, sigmoid(col("margin"))), table.names
    )


def score_with_models(
    table: FeatureTable,
    models: Mapping[str, Model] | Mapping[int, Model],
    model_col: str,
) -> DataFrame:
    """Return one row per input row and model, with the model's name or number in ``model_col`` and its ``y_hat``."""
    model_ids = constant_array(
        models, "int" if any(isinstance(name, int) for name in models) else "string"
    )
    margins = posexplode(log_odds(table, list(models.values()))).alias(
        "place", "margin"
    )
    return table.rows.select(*table.other_columns, margins).select(
        model_ids[col("place")].alias(model_col),
        *table.other_columns,
        sigmoid(col("margin")).alias(SCORE),
    )


def staged_margins(
    table: FeatureTable, forest: Forest, tree_counts: Sequence[int]
) -> DataFrame:
    """Return one row per input row and ``tree_count``, with the cumulative ``margin`` up to that tree number."""
    feature_indices = table.positions(forest.features)

    @arrow_udf("array<double>")
    def predict_staged_margins(vectors: pa.Array) -> pa.Array:
        return as_vectors(
            forest.staged_log_odds(
                as_matrix(vectors).take(feature_indices, axis=1), tree_counts
            )
        )

    stages = posexplode(predict_staged_margins.asNondeterministic()(FEATURES)).alias(
        "stage", "margin"
    )
    tree_count = constant_array(tree_counts, "int")[col("stage")].alias("tree_count")
    return table.rows.select(*table.other_columns, stages).select(
        tree_count, *table.other_columns, "margin"
    )
