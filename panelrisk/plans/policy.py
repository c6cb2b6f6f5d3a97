"""Jobs that turn probabilities of default into acceptance decisions, default rates and revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from panelrisk.models.scoring import score
from panelrisk.models.store import load_scoring_model
from panelrisk.operators import policy
from panelrisk.operators.features import named_features
from panelrisk.operators.panel import exposure
from panelrisk.plans.inputs import read_scored_portfolio, read_saved_splits
from panelrisk.plans.saved_models import monthly_pd_history
from panelrisk.session import get_panel_settings
from panelrisk.sources.artifacts import materialize_table
from panelrisk.sources.tables import read_panel, read_table
from panelrisk.sources.workspace import resolve_output_dir
from panelrisk.spec import KEY, LABEL, SCORE, SPLIT, THRESHOLDS


def acceptance_strategy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Score active customers from their statements and compute the default rate and revenue per threshold.

    Features, label and exposure are computed in a single aggregation, so the statements are shuffled once.
    """
    output_dir = resolve_output_dir(spark, "acceptance_strategy", out_dir)
    statements, spec = read_panel(spark, data_dir)
    forest = load_scoring_model(spark, data_dir)
    customer_features = named_features(
        statements, spec, forest.features, policy.exposure_aggregates(spec)
    )
    portfolio = score(customer_features, forest).rows.select(
        KEY, LABEL, SCORE, "b_avg", "s_avg"
    )
    return policy.threshold_outcomes(
        materialize_table(portfolio, f"{output_dir}/portfolio"), [], thresholds
    )


def expected_value_strategy(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Evaluate the thresholds without labels, weighting revenue by each customer's probability of repayment."""
    statements, spec = read_panel(spark, data_dir)
    forest = load_scoring_model(spark, data_dir)
    unlabelled = statements.withColumn(LABEL, lit(None).cast("int"))
    customer_features = named_features(
        unlabelled, spec, forest.features, policy.exposure_aggregates(spec)
    )
    return policy.expected_outcomes(score(customer_features, forest).rows, thresholds)


def saved_split_strategy(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Evaluate the thresholds on the saved splits, deriving balance and spend from the saved features."""
    scored = score(
        read_saved_splits(spark, data_dir), load_scoring_model(spark, data_dir)
    )
    settings = get_panel_settings(spark)
    portfolio = policy.with_feature_exposure(
        scored, settings["balance"], settings["spend"]
    )
    return policy.threshold_outcomes(portfolio, [SPLIT], thresholds)


def scored_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored customer's label, score, exposure, standard policy decision and annual revenue."""
    portfolio = read_scored_portfolio(spark, data_dir).select(
        "scorecard", KEY, SPLIT, LABEL, SCORE, "b_avg", "s_avg"
    )
    is_accepted = policy.is_accepted()
    revenue = when(is_accepted, policy.annual_revenue()).otherwise(0.0)
    return portfolio.withColumns({"accepted": is_accepted, "revenue": revenue})


def threshold_strategy(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the default rate and annual revenue per scorecard, split and threshold."""
    return policy.threshold_outcomes(
        read_scored_portfolio(spark, data_dir), ["scorecard", SPLIT], thresholds
    )


def acceptance_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's cumulative default rate and revenue, accepting customers in ascending risk order."""
    return policy.frontier(read_scored_portfolio(spark, data_dir), ["scorecard"])


def threshold_under_default_cap(
    spark: SparkSession, data_dir: str, cap_percents: Sequence[int] = (5, 10, 15)
) -> DataFrame:
    """Select the highest threshold within each default rate cap on train, and evaluate it on the holdouts."""
    return policy.select_thresholds_under_caps(
        read_scored_portfolio(spark, data_dir), ["scorecard"], cap_percents
    )


def approx_acceptance_cutoffs(
    spark: SparkSession,
    data_dir: str,
    share_percents: Sequence[int] = (50, 60, 70, 80, 90),
) -> DataFrame:
    """Estimate the score cutoffs for the target acceptance rates, with the exact default rate at each cutoff."""
    return policy.cutoffs_for_shares(
        read_table(spark, data_dir, "score_log"), ["scorecard"], share_percents
    )


def policy_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers, defaults and revenue swapped in or out if a challenger replaced the champion."""
    scores = policy.current_scores(read_table(spark, data_dir, "score_log"))
    return policy.swap_sets(scores, exposure(*read_panel(spark, data_dir)))


def policy_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between policy bands across consecutive month ends.

    ``share`` is relative to the customers who were in ``from_policy`` the previous month and are still scored.
    """
    transitions = (
        monthly_pd_history(spark, data_dir)
        .dropna(subset=f"previous_{SCORE}")
        .groupBy(
            "as_of",
            policy.strictest_policy(f"previous_{SCORE}").alias("from_policy"),
            policy.strictest_policy().alias("to_policy"),
        )
        .agg(count("*").alias("customers"))
    )
    from_policy_window = Window.partitionBy("as_of", "from_policy")
    return transitions.withColumn(
        "share", col("customers") / F.sum("customers").over(from_policy_window)
    )
