"""Input readers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.feature_table import FeatureTable
from panelrisk.operators.panel import exposure
from panelrisk.operators.policy import current_scores, with_exposure
from panelrisk.operators.trials import BOOSTED_GRID, NETWORK_GRID, Grid
from panelrisk.sources.tables import read_panel, read_table


def read_saved_splits(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Read the saved train and test splits, with each customer's split name, label and features."""
    return FeatureTable.from_columns(read_table(spark, data_dir, "split_features"))


def read_scored_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest score per scorecard and customer, joined with the customer's balance and spend."""
    scores = current_scores(read_table(spark, data_dir, "score_log"))
    return with_exposure(scores, exposure(*read_panel(spark, data_dir)))


def read_trial_logs(spark: SparkSession, data_dir: str) -> list[tuple[Grid, DataFrame]]:
    """Read the hyperparameter search logs, each paired with its model family's grid."""
    return [
        (BOOSTED_GRID, read_table(spark, data_dir, "boost_trials")),
        (NETWORK_GRID, read_table(spark, data_dir, "network_trials")),
    ]
