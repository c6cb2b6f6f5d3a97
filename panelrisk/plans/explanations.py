"""Jobs that explain the saved tree model's scores with exact Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrisk.functions.dates import month_ends
from panelrisk.models import explain
from panelrisk.models.store import load_scoring_model
from panelrisk.operators.feature_table import FeatureTable
from panelrisk.operators.features import feature_history
from panelrisk.operators.skew import spread
from panelrisk.plans.inputs import read_saved_splits
from panelrisk.plans.saved_models import HISTORY_MONTHS
from panelrisk.sources.artifacts import materialize_csv
from panelrisk.sources.tables import read_panel
from panelrisk.sources.workspace import materialize, resolve_output_dir
from panelrisk.spec import KEY, SPLIT, STANDARD_FEATURES, TEST2, TRAIN


def _compute_attributions(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> FeatureTable:
    table = read_saved_splits(spark, data_dir)
    return explain.explain(
        (table.split(split) if split else table).apply(spread),
        load_scoring_model(spark, data_dir),
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values, in log-odds, for every customer in the saved splits."""
    return explain.attribution_rows(_compute_attributions(spark, data_dir))


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features in each split by mean absolute Shapley value."""
    return explain.attribution_ranking(_compute_attributions(spark, data_dir), [SPLIT])


def approx_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Shapley feature importance over all customers from a sample sized for a 5% error tolerance."""
    return explain.sampled_ranking(
        read_saved_splits(spark, data_dir), load_scoring_model(spark, data_dir)
    )


def top_feature_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV profile of the raw values of the five most important features in the train split."""
    output_dir = resolve_output_dir(spark, "top_feature_report", out_dir)
    report = explain.top_feature_profile(
        read_saved_splits(spark, data_dir).split(TRAIN),
        load_scoring_model(spark, data_dir),
    )
    return materialize_csv(report, f"{output_dir}/top_features")


def holdout_beeswarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beeswarm plot data for test2: attributions and values of the top features."""
    return explain.beeswarm(
        _compute_attributions(spark, data_dir, TEST2).apply(materialize)
    )


def holdout_waterfall(
    spark: SparkSession, data_dir: str, customer: str | None = None
) -> DataFrame:
    """Return the ten waterfall plot bars for every test2 customer, or for one ``customer`` from any split."""
    if customer is None:
        return explain.waterfall(_compute_attributions(spark, data_dir, TEST2))
    customer_features = read_saved_splits(spark, data_dir).where(col(KEY) == customer)
    return explain.waterfall(
        explain.explain(customer_features, load_scoring_model(spark, data_dir))
    )


def attribution_drift(
    spark: SparkSession, data_dir: str, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Compare each feature's mean attribution between month ends to explain portfolio score drift.

    If the model uses a subset of ``STANDARD_FEATURES``, all of them are reported, with 0 for unused features.
    """
    statements, spec = read_panel(spark, data_dir)
    forest = load_scoring_model(spark, data_dir)
    features = (
        STANDARD_FEATURES
        if set(forest.features) <= set(STANDARD_FEATURES)
        else forest.features
    )
    history = feature_history(
        statements, spec, features, month_ends(spec.as_of, months)
    )
    return explain.monthly_attributions(explain.explain(history, forest))


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five features with the largest positive attributions for each declined customer."""
    return explain.decline_reasons(
        read_saved_splits(spark, data_dir).apply(spread),
        load_scoring_model(spark, data_dir),
    )
