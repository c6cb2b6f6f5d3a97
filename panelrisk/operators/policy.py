"""Acceptance policies: decisions, default rates and revenue by score threshold.

A *portfolio* has one row per scored customer with ``y_hat``, ``target`` and, for revenue calculations, the
average balance ``b_avg`` and spend ``s_avg``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    inline_outer,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    struct,
    transform,
    try_divide,
    when,
)

from panelrisk.functions.columns import constant_array, quoted
from panelrisk.functions.rowwise import row_mean
from panelrisk.operators.feature_table import FEATURES, FeatureTable
from panelrisk.operators.ordered import running_totals
from panelrisk.operators.profile import SKETCH_ACCURACY
from panelrisk.operators.skew import broadcast_if_small
from panelrisk.sources.tables import collect_at_most
from panelrisk.sources.workspace import materialize
from panelrisk.spec import (
    BALANCE_YIELD,
    DATE,
    KEY,
    LABEL,
    POLICIES,
    SCORE,
    SPEND_YIELD,
    SPLIT,
    STANDARD_THRESHOLD,
    THRESHOLDS,
    TRAIN,
    PanelSpec,
)

OUTCOMES = ("accepted", "defaults", "default_rate", "revenue")


def is_accepted(
    threshold: Column | float = STANDARD_THRESHOLD, score_col: str = SCORE
) -> Column:
    """Check whether the probability of default is strictly below the threshold. Null scores return false."""
    return coalesce(col(score_col) < threshold, lit(False))


def decision(score_col: str, threshold: float = STANDARD_THRESHOLD) -> Column:
    """Classify a score as ``accepted``, ``declined`` or, if null, ``unscored``."""
    return (
        when(isnull(score_col), "unscored")
        .when(is_accepted(threshold, score_col), "accepted")
        .otherwise("declined")
    )


def strictest_policy(
    score_col: str = SCORE, policies: Mapping[str, float] = POLICIES
) -> Column:
    """Return the name of the strictest policy that accepts the customer, or ``declined``."""
    policy_matches = [
        when(is_accepted(policies[name], score_col), name)
        for name in sorted(policies, key=policies.get)
    ]
    return coalesce(*policy_matches, lit("declined"))


def _revenue_if_paying() -> Column:
    return 12 * (BALANCE_YIELD * col("b_avg") + SPEND_YIELD * col("s_avg"))


def annual_revenue() -> Column:
    """Compute a customer's annual revenue, which is zero unless the label is 0 and both averages are non-null."""
    return coalesce(when(col(LABEL) == 0, _revenue_if_paying()), lit(0.0))


def default_rate(
    defaults: Column | str = "defaults", accepted: Column | str = "accepted"
) -> Column:
    """Compute the share of accepted customers who default, or 0 if none are accepted."""
    return coalesce(try_divide(defaults, accepted), lit(0.0))


def current_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest row per scorecard and customer, breaking ties by the greatest score, label and split."""
    latest = F.max(struct("scored_at", SCORE, LABEL, SPLIT)).alias("latest")
    return (
        score_log.groupBy("scorecard", KEY)
        .agg(latest)
        .select("scorecard", KEY, "latest.*")
    )


def score_block(score_log: DataFrame) -> FeatureTable:
    """Pivot each customer's latest logged scores into one ``score_<scorecard>`` feature per scorecard."""
    scorecard_rows = collect_at_most(
        score_log.select("scorecard").distinct(), "maxColumns", "scorecards"
    )
    scorecards = sorted(row.scorecard for row in scorecard_rows)
    score_map = map_from_entries(collect_list(struct("scorecard", SCORE))).alias(
        "scores"
    )
    vector = transform(
        constant_array(scorecards, "string"), lambda name: col("scores")[name]
    ).alias(FEATURES)
    features_df = (
        current_scores(score_log).groupBy(KEY).agg(score_map).select(KEY, vector)
    )
    return FeatureTable(features_df, tuple(f"score_{name}" for name in scorecards))


def with_exposure(scores: DataFrame, exposure: DataFrame) -> DataFrame:
    """Build a portfolio by left-joining exposure on the customer key, keeping customers without statements."""
    return scores.join(exposure.select(KEY, "b_avg", "s_avg"), KEY, "left")


def exposure_aggregates(spec: PanelSpec) -> list[Column]:
    """Build conditional ``b_avg`` and ``s_avg`` aggregates that ignore statements outside the exposure period."""
    in_period = col(DATE).between(spec.exposure_start, spec.exposure_end)
    return [
        avg(when(in_period, col(quoted(column)))).alias(name)
        for name, column in (("b_avg", spec.balance), ("s_avg", spec.spend))
    ]


def with_feature_exposure(table: FeatureTable, balance: str, spend: str) -> DataFrame:
    """Build a portfolio from features alone, averaging those whose names contain ``balance`` and ``spend`` in turn."""
    averages = {
        name: row_mean(
            [table.value(feature) for feature in table.names if substring in feature]
        )
        for name, substring in (("b_avg", balance), ("s_avg", spend))
    }
    return table.rows.withColumns(averages)


def threshold_outcomes(
    portfolio: DataFrame,
    group_cols: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute customer, accepted and default counts, default rate and revenue for each group and threshold.

    All thresholds share one conditional aggregation, so input rows are not duplicated and a threshold that accepts
    no customers still gets a row. Revenue is omitted if the portfolio has no exposure columns.
    ``extra_aggregates`` are computed over the whole group.
    """
    revenue = annual_revenue() if "b_avg" in portfolio.columns else None

    def build_outcome(threshold: float) -> Column:
        below_threshold = is_accepted(threshold)
        accepted = count_if(below_threshold)
        defaults = count_if(below_threshold & (col(LABEL) == 1))
        metrics = [accepted, defaults, default_rate(defaults, accepted)]
        if revenue is not None:
            metrics.append(coalesce(F.sum(when(below_threshold, revenue)), lit(0.0)))
        return struct(*[metric.alias(name) for name, metric in zip(OUTCOMES, metrics)])

    return _per_threshold(
        portfolio, group_cols, thresholds, build_outcome, extra_aggregates
    )


def expected_outcomes(
    portfolio: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute expected defaults and revenue per threshold, assuming calibrated scores. Labels are not used.

    Revenue covers only ``priced`` customers: those accepted with non-null balance and spend.
    """

    def build_outcome(threshold: float) -> Column:
        default_prob = when(is_accepted(threshold), col(SCORE))
        revenue = (1 - default_prob) * _revenue_if_paying()
        defaults = coalesce(F.sum(default_prob), lit(0.0))
        return struct(
            count(default_prob).alias("accepted"),
            count(revenue).alias("priced"),
            defaults.alias("expected_defaults"),
            default_rate(defaults, count(default_prob)).alias("expected_default_rate"),
            coalesce(F.sum(revenue), lit(0.0)).alias("expected_revenue"),
        )

    return _per_threshold(portfolio, [], thresholds, build_outcome)


def _per_threshold(
    portfolio: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float],
    build_outcome: Callable[[float], Column],
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    outcomes = map_from_arrays(
        constant_array(thresholds, "double"), array(*map(build_outcome, thresholds))
    )
    aggregated_df = portfolio.groupBy(*group_cols).agg(
        count("*").alias("customers"), *extra_aggregates, outcomes.alias("outcomes")
    )
    exploded_df = aggregated_df.select(
        "*", explode_outer("outcomes").alias("threshold", "outcome")
    )
    return exploded_df.select(
        *group_cols,
        "threshold",
        *aggregated_df.columns[len(group_cols) : -1],
        "outcome.*",
    )


def _totals() -> list[Column]:
    return [
        count("*").alias("customers"),
        count_if(col(LABEL) == 1).alias("defaults"),
        F.sum(annual_revenue()).alias("revenue"),
    ]


def frontier(portfolio: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's cumulative outcomes from accepting customers at or below each distinct score."""
    score_totals_df = (
        portfolio.dropna(subset=SCORE).groupBy(*group_cols, SCORE).agg(*_totals())
    )
    return running_totals(
        score_totals_df, group_cols, [SCORE], ["customers", "defaults", "revenue"]
    ).select(
        *group_cols,
        SCORE,
        col("running_customers").alias("accepted"),
        col("running_defaults").alias("defaults"),
        default_rate("running_defaults", "running_customers").alias("default_rate"),
        col("running_revenue").alias("revenue"),
    )


def select_thresholds_under_caps(
    portfolio: DataFrame, group_cols: Sequence[str], cap_percents: Sequence[int]
) -> DataFrame:
    """Select the highest whole-percent threshold that keeps the training default rate within each cap.

    Returns the selected threshold's outcomes for every split. Customers are pre-aggregated by the lowest
    step k whose threshold k/100 accepts them, which leaves at most 102 rows per group and split.
    """
    approx_step = f"floor({SCORE} * 100)"
    # Floating-point error can push the product across a step boundary, so test the adjacent steps directly.
    first_step = expr(
        f"{approx_step} + int({SCORE} >= {approx_step} / 100) + int({SCORE} >= ({approx_step} + 1) / 100)"
    )
    step_totals_df = (
        portfolio.groupBy(*group_cols, SPLIT, first_step.alias("first_step"))
        .agg(*_totals())
        .withColumn("step", expr("explode(sequence(0, 100))"))
        .groupBy(*group_cols, SPLIT, "step")
        .agg(
            expr("sum(IF(first_step <= step, customers, 0)) AS accepted"),
            expr("sum(IF(first_step <= step, defaults, 0)) AS defaults"),
            expr("sum(IF(first_step <= step, revenue, 0)) AS revenue"),
        )
        .withColumn("cap_pct", explode(constant_array(cap_percents, "int")))
    )
    eligible_step = expr(
        f"IF({SPLIT} = '{TRAIN}' AND 100 * defaults <= cap_pct * accepted, step, NULL)"
    )
    chosen_step = coalesce(
        F.max(eligible_step).over(Window.partitionBy(*group_cols, "cap_pct")), lit(100)
    )
    return (
        step_totals_df.withColumn("chosen", chosen_step)
        .where("step = chosen")
        .withColumns({"threshold": col("step") / 100, "default_rate": default_rate()})
        .select(*group_cols, "cap_pct", SPLIT, "threshold", *OUTCOMES)
    )


def cutoffs_for_shares(
    scores: DataFrame, group_cols: Sequence[str], share_percents: Sequence[int]
) -> DataFrame:
    """Approximate each group's score cutoffs for target acceptance rates, then compute exact outcomes at each."""
    scores = scores.dropna(subset=SCORE)
    shares = constant_array([percent / 100 for percent in share_percents], "double")
    cutoffs_df = scores.groupBy(*group_cols).agg(
        percentile_approx(SCORE, shares, SKETCH_ACCURACY).alias("cutoffs")
    )

    def build_outcome(i: int, percent: int) -> Column:
        cutoff = expr(f"cutoffs[{i}]")
        accepted = count_if(is_accepted(cutoff))
        defaults = count_if(is_accepted(cutoff) & (col(LABEL) == 1))
        return struct(
            lit(percent).alias("share_pct"),
            count("*").alias("scored"),
            F.max(cutoff).alias("cutoff"),
            accepted.alias("accepted"),
            default_rate(defaults, accepted).alias("default_rate"),
        )

    outcomes = array(
        *[build_outcome(i, percent) for i, percent in enumerate(share_percents)]
    )
    aggregated_df = (
        scores.join(broadcast_if_small(cutoffs_df), list(group_cols))
        .groupBy(*group_cols)
        .agg(outcomes.alias("outcomes"))
    )
    return aggregated_df.select(*group_cols, inline_outer("outcomes"))


def swap_sets(
    scores: DataFrame,
    exposure: DataFrame,
    champion: str = "champion",
    threshold: float = STANDARD_THRESHOLD,
) -> DataFrame:
    """Aggregate the customers scored by both the champion and a challenger by which scorecards accept them."""
    scores = materialize(scores)
    is_champion = col("scorecard") == champion
    champion_df = with_exposure(
        scores.where(is_champion).select(KEY, SCORE, LABEL), exposure
    )
    challengers_df = scores.where(~is_champion).selectExpr(
        KEY, "scorecard AS rival", f"{SCORE} AS rival_score"
    )
    champion_accepts = is_accepted(threshold)
    challenger_accepts = is_accepted(threshold, "rival_score")
    accepted_by = (
        when(champion_accepts & challenger_accepts, "both")
        .when(champion_accepts, "champion")
        .when(challenger_accepts, "rival")
    ).otherwise("neither")
    grouped = champion_df.join(challengers_df, KEY).groupBy(
        "rival", accepted_by.alias("accepted_by")
    )
    return grouped.agg(*_totals()).withColumnRenamed("revenue", "revenue_at_stake")
