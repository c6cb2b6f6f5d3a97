"""Scoring, comparison and inspection jobs for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year

from panelrisk.functions.columns import constant_array
from panelrisk.functions.dates import month_ends
from panelrisk.models.params import SELECTION_MODELS
from panelrisk.models.scoring import score, score_with_models, staged_margins
from panelrisk.models.store import (
    SCORING_MODEL,
    load_networks,
    model_folder,
    load_scoring_model,
)
from panelrisk.models.upkeep import count_node_visits
from panelrisk.operators.features import feature_history
from panelrisk.operators.importance import mean_gains, rank_features, select_features
from panelrisk.operators.metrics import labelled_auc, log_loss, roc_auc
from panelrisk.operators.policy import is_accepted
from panelrisk.operators.statistics import name_slots
from panelrisk.plans.inputs import read_saved_splits
from panelrisk.sources.artifacts import write_csv
from panelrisk.sources.tables import read_panel, read_table
from panelrisk.sources.workspace import materialize, resolve_output_dir
from panelrisk.spec import KEY, LABEL, SCORE, SPLIT

HISTORY_MONTHS = 6
TREES_PER_STAGE = 10


def pd_batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the saved splits with the saved tree model and write the features and scores to CSV."""
    output_dir = resolve_output_dir(spark, "pd_batch_scoring", out_dir)
    scored = score(
        read_saved_splits(spark, data_dir), load_scoring_model(spark, data_dir)
    ).apply(materialize)
    write_csv(
        scored.to_columns().drop(SPLIT, LABEL, "margin"),
        f"{output_dir}/scored_features",
    )
    return scored.rows.select(KEY, SPLIT, LABEL, "margin", SCORE)


def network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the saved splits with each saved neural network."""
    splits = read_saved_splits(spark, data_dir)
    return score_with_models(
        splits,
        load_networks(spark, model_folder(spark, data_dir), splits.names),
        "model_name",
    ).drop(LABEL)


def monthly_pd_history(
    spark: SparkSession, data_dir: str, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Score the portfolio as of each recent month end, including each customer's previous-month score."""
    statements, spec = read_panel(spark, data_dir)
    forest = load_scoring_model(spark, data_dir)
    history = score(
        feature_history(
            statements, spec, forest.features, month_ends(spec.as_of, months)
        ),
        forest,
    )
    prev_month_window = (
        Window.partitionBy(KEY)
        .orderBy(year("as_of") * 12 + month("as_of"))
        .rangeBetween(-1, -1)
    )
    prev_score = F.max(SCORE).over(prev_month_window).alias(f"previous_{SCORE}")
    return history.rows.select(
        KEY, "as_of", SCORE, prev_score, is_accepted().alias("accepted")
    )


def tree_vs_network_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved tree model with the saved networks by AUC and log loss on each split."""
    labelled_splits = read_saved_splits(spark, data_dir).labelled()
    models = {("boosted", SCORING_MODEL): load_scoring_model(spark, data_dir)}
    networks = load_networks(
        spark, model_folder(spark, data_dir), labelled_splits.names
    )
    models |= {("network", name): network for name, network in networks.items()}
    scored = materialize(
        score_with_models(
            labelled_splits, dict(enumerate(models.values())), "model"
        ).drop(KEY)
    )

    group_cols = ["model", SPLIT]
    metrics = labelled_auc(scored, group_cols).join(
        scored.groupBy(*group_cols).agg(log_loss().alias("log_loss")), group_cols
    )
    model_key = constant_array(models, "array<string>")[col("model")]
    return metrics.select(
        model_key[0].alias("family"),
        model_key[1].alias("model_name"),
        *metrics.columns[1:],
    )


def auc_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's staged AUC in increments of ten trees."""
    forest = load_scoring_model(spark, data_dir)
    num_trees = int(forest.nodes["tree_no"].max())
    tree_counts = [*range(TREES_PER_STAGE, num_trees, TREES_PER_STAGE), num_trees]
    margins = staged_margins(
        read_saved_splits(spark, data_dir).labelled(), forest, tree_counts
    )
    return labelled_auc(margins, ["tree_count", SPLIT], "margin")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved feature's univariate AUC. Below 0.5, higher feature values mean lower default risk."""
    splits = read_saved_splits(spark, data_dir)
    return name_slots(
        roc_auc(splits.stacked(), [SPLIT, "slot"], "value"), splits.names, "feature"
    )


def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and defaults at each node of the saved model, for comparison with its training cover."""
    return count_node_visits(
        read_saved_splits(spark, data_dir), load_scoring_model(spark, data_dir)
    )


def gain_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the features of every saved tree model by mean gain per split, and write one CSV per model."""
    output_dir = resolve_output_dir(spark, "gain_importance", out_dir)
    ranking = rank_features(
        mean_gains(read_table(spark, data_dir, "tree_splits")),
        "importance",
        ["model_name"],
    )
    write_csv(
        ranking.sortWithinPartitions("model_name", "feature_rank"),
        f"{output_dir}/importance",
        ["model_name"],
    )
    return ranking


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare importances from the two saved selection models and flag features above the threshold in either."""
    gains = mean_gains(read_table(spark, data_dir, "tree_splits"))
    return select_features(
        *[gains.where(col("model_name") == name) for name in SELECTION_MODELS]
    )
