"""Data profiling jobs that detect bad input feeds and split drift before model training."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, month, trunc, year

from panelrisk.operators.correlation import pairwise_correlations
from panelrisk.operators.encoding import Vocabulary, level_outcomes, response_rates
from panelrisk.operators.features import feature_matrix
from panelrisk.operators.profile import (
    describe,
    holdout_shift,
    sketch_cohorts,
    sketch_percentiles,
)
from panelrisk.operators.skew import sized_scans
from panelrisk.operators.statistics import name_slots, stacked, fill_missing_slots
from panelrisk.plans.inputs import read_saved_splits
from panelrisk.sources.tables import read_panel
from panelrisk.sources.workspace import materialize, resolve_output_dir
from panelrisk.spec import DATE, LABEL


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure across all statements, including exact percentiles and missing rate."""
    statements, spec = read_panel(spark, data_dir)
    profile = describe(
        stacked(statements, spec.measures), ["slot"], (1, 5, 25, 50, 75, 95, 99)
    )
    profile = fill_missing_slots(profile, len(spec.measures)).fillna(0, "value_count")
    return name_slots(profile, spec.measures, "measure").drop("row_count")


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each measure in a single scan, with at most 0.1% rank error."""
    statements, spec = read_panel(spark, data_dir)
    return sketch_percentiles(statements, spec.measures)


def monthly_measure_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly missing rate and summary statistics for each measure."""
    statements, spec = read_panel(spark, data_dir)
    dated_statements = statements.dropna(subset=DATE).withColumn(
        "month_start", trunc(DATE, "month")
    )
    monthly_stats = describe(
        stacked(dated_statements, spec.measures, ["month_start"]),
        ["month_start", "slot"],
        [50],
    )
    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy("measure").orderBy(month_index).rangeBetween(-1, -1)
    )
    return name_slots(monthly_stats, spec.measures, "measure").select(
        "month_start",
        "measure",
        col("row_count").alias("statement_count"),
        "pct_missing",
        "mean_value",
        col("p50").alias("median_value"),
        "std_value",
        F.max("mean_value").over(prev_month_window).alias("previous_mean"),
    )


def response_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dummy variable's response rate across active customers, using the longest window."""
    statements, spec = read_panel(spark, data_dir)
    max_horizon = max(spec.horizons)
    spec = replace(spec, horizons=tuple({spec.active_months, max_horizon}))
    rates = response_rates(statements, spec, Vocabulary.fit(statements, spec))
    values = materialize(rates.selectExpr("dummy", f"rate_{max_horizon}m AS value"))
    return describe(values, ["dummy"], (25, 50, 75)).drop("row_count", "pct_missing")


def level_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per category level, over active customers with that level in the last year."""
    return level_outcomes(*read_panel(spark, data_dir))


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each month and trailing window."""
    statements, spec = read_panel(spark, data_dir)
    return sketch_cohorts(statements, spec.horizons)


def split_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each saved feature's distribution shift between the training split and both holdouts."""
    return holdout_shift(read_saved_splits(spark, data_dir))


def feature_matrix_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the full feature matrix before training: missing rate, range and mean by label for each feature."""
    statements, spec = read_panel(spark, data_dir)
    matrix = feature_matrix(statements, spec, Vocabulary.fit(statements, spec))
    feature_stats = (
        matrix.stacked()
        .groupBy("slot")
        .agg(
            expr("100 * count_if(value IS NULL) / count(*) AS pct_missing"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr(f"avg(value) FILTER (WHERE {LABEL} = 0) AS paying_mean"),
            expr(f"avg(value) FILTER (WHERE {LABEL} = 1) AS defaulting_mean"),
        )
    )
    with sized_scans(statements):
        return name_slots(materialize(feature_stats), matrix.names, "feature")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations over the full feature matrix to identify redundant features."""
    statements, spec = read_panel(spark, data_dir)
    matrix = feature_matrix(statements, spec, Vocabulary.fit(statements, spec))
    with sized_scans(statements):
        stored_matrix = matrix.store(
            f"{resolve_output_dir(spark, 'feature_correlations')}/feature_matrix"
        )
    return pairwise_correlations(stored_matrix)
