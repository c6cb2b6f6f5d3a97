"""Calibrate scores to probabilities of default using logistic regression (Platt scaling)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, expr, when

from panelrisk.functions.rowwise import clip, logit, sigmoid
from panelrisk.operators.skew import fits_broadcast
from panelrisk.sources.workspace import materialize
from panelrisk.spec import LABEL, SCORE, SPLIT, TRAIN

_SCORE_EPSILON = 0.000001
_MAX_ITERATIONS = 200

# Newton's method converges quadratically, so the error left after a step this small is negligible.
_CONVERGED_CONDITION = "greatest(abs(da), abs(db)) < 1e-6"


def _score_log_odds() -> Column:
    return logit(clip(col(SCORE), _SCORE_EPSILON, 1 - _SCORE_EPSILON))


def calibrated_score() -> Column:
    """Return the calibrated probability. Rows must already be joined with their ``intercept`` and ``slope``."""
    return sigmoid(col("intercept") + col("slope") * _score_log_odds())


def fit_calibration(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a logistic regression of the label on the score's log-odds for each group, using the training split.

    ``intercept`` and ``slope`` are null where the likelihood has no finite maximum, which is when a class is
    absent or the scores separate the classes. Each Newton iteration updates all groups in a single
    aggregation, and the coefficients stay in a DataFrame throughout.
    """
    is_eligible = expr(
        f"{SPLIT} = '{TRAIN}' AND {LABEL} IS NOT NULL AND {SCORE} IS NOT NULL"
    )
    counts_df = materialize(
        scored_df.groupBy(*keys, when(is_eligible, col(SCORE)).alias("score"))
        .agg(
            count_if(is_eligible).alias("n"),
            count_if(is_eligible & (col(LABEL) == 1)).alias("defaults"),
        )
        .withColumnRenamed("score", SCORE)
        .withColumn("x", _score_log_odds())
    )
    groups_df = materialize(_summarise_groups(counts_df, keys))

    # The linear predictor is a + b * z, where z is the standardised log-odds; (da, db) is the proposed step.
    initial_df = groups_df.where("overlap").select(
        *keys, "centre", "scale", logit(col("default_rate")).alias("a")
    )
    state_df = initial_df.selectExpr(
        "*", "0D AS b", "0D AS da", "0D AS db", "double('inf') AS loss"
    )
    can_broadcast = fits_broadcast(groups_df)
    for _ in range(_MAX_ITERATIONS):
        state_df = materialize(
            _newton_step(
                counts_df.where("n > 0"),
                broadcast(state_df) if can_broadcast else state_df,
                keys,
            )
        )
        if state_df.where(f"NOT ({_CONVERGED_CONDITION})").isEmpty():
            break
    else:
        raise RuntimeError(f"the calibration did not settle in {_MAX_ITERATIONS} steps")

    coef_df = state_df.selectExpr(
        *keys,
        "a + da - (b + db) * centre / scale AS intercept",
        "(b + db) / scale AS slope",
    )
    fitted_df = groups_df.join(coef_df, list(keys), "left")
    return fitted_df.select(
        *keys, "train_rows", "intercept", "slope", f"mean_{SCORE}", "default_rate"
    )


def _summarise_groups(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    positive_x = "IF(defaults > 0, x, NULL)"
    negative_x = "IF(defaults < n, x, NULL)"
    return counts_df.groupBy(*keys).agg(
        expr("sum(n) AS train_rows"),
        expr(f"try_divide(sum(n * {SCORE}), sum(n)) AS mean_{SCORE}"),
        expr("try_divide(sum(defaults), sum(n)) AS default_rate"),
        expr("try_divide(sum(n * x), sum(n)) AS centre"),
        expr("stddev_pop(x) AS scale"),
        expr(
            f"max({positive_x}) > min({negative_x}) AND max({negative_x}) > min({positive_x}) AS overlap"
        ),
    )


def _newton_step(
    counts_df: DataFrame, state_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run one Newton iteration per group, with step halving.

    If the loss does not increase and the Hessian determinant is positive, accept the step and propose the
    next. Otherwise halve the step.
    """
    terms_df = (
        counts_df.join(state_df, list(keys))
        .withColumn("z", expr("(x - centre) / scale"))
        .withColumn("t", expr("a + da + (b + db) * z"))
        .withColumn("p", sigmoid(col("t")))
        .selectExpr("*", "defaults - n * p AS residual", "n * p * (1 - p) AS curvature")
    )
    sums_df = terms_df.groupBy(*state_df.columns).agg(
        expr(
            "sum(n * (greatest(t, 0) + log1p(exp(-abs(t)))) - defaults * t) AS new_loss"
        ),
        expr("sum(residual) AS ga"),
        expr("sum(residual * z) AS gb"),
        expr("sum(curvature) AS haa"),
        expr("sum(curvature * z) AS hab"),
        expr("sum(curvature * z * z) AS hbb"),
    )
    return (
        sums_df.withColumn("det", expr("haa * hbb - hab * hab"))
        .withColumn("taken", expr("new_loss <= loss * (1 + 1e-10) AND det > 0"))
        .selectExpr(
            *keys,
            "centre",
            "scale",
            "IF(taken, a + da, a) AS a",
            "IF(taken, b + db, b) AS b",
            "IF(taken, (hbb * ga - hab * gb) / det, da / 2) AS da",
            "IF(taken, (haa * gb - hab * ga) / det, db / 2) AS db",
            "IF(taken, new_loss, loss) AS loss",
        )
    )
