"""Jobs that evaluate logged scores from external scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from panelrisk.operators.calibration import calibrated_score, fit_calibration
from panelrisk.operators.metrics import (
    auc_differences,
    bounded_auc,
    deciles,
    log_loss,
    roc_auc,
    roc_curve,
)
from panelrisk.operators.policy import current_scores
from panelrisk.operators.skew import broadcast_if_small
from panelrisk.sources.tables import read_table
from panelrisk.spec import LABEL, SCORE, SPLIT


def roc_auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorecard and split."""
    return roc_auc(read_table(spark, data_dir, "score_log"), ["scorecard", SPLIT])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tight AUC bounds for each scorecard and split without shuffling or sorting the scores."""
    return bounded_auc(read_table(spark, data_dir, "score_log"), ["scorecard", SPLIT])


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each challenger scorecard's AUC differs significantly from the champion's."""
    return auc_differences(current_scores(read_table(spark, data_dir, "score_log")))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points for each scorecard and split."""
    return roc_curve(read_table(spark, data_dir, "score_log"), ["scorecard", SPLIT])


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorecard's predicted and observed default rates by score decile."""
    return deciles(read_table(spark, data_dir, "score_log"), ["scorecard"])


def pd_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration for each scorecard that maps its scores to probabilities of default."""
    return fit_calibration(read_table(spark, data_dir, "score_log"), ["scorecard"])


def calibration_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the calibration fitted on the training split also improves each scorecard on the holdouts.

    Calibrated metrics are null for a scorecard whose calibration cannot be fitted.
    """
    scores = read_table(spark, data_dir, "score_log").dropna(subset=[SCORE, LABEL])
    coefficients = broadcast_if_small(
        fit_calibration(scores, ["scorecard"]).select("scorecard", "intercept", "slope")
    )
    return (
        scores.join(coefficients, "scorecard")
        .withColumn("corrected", calibrated_score())
        .groupBy("scorecard", SPLIT)
        .agg(
            count("*").alias("labelled"),
            avg(LABEL).alias("default_rate"),
            avg(SCORE).alias(f"mean_{SCORE}"),
            avg("corrected").alias("mean_corrected"),
            log_loss().alias("log_loss"),
            log_loss("corrected").alias("corrected_log_loss"),
        )
    )
