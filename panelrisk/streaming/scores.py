"""Streaming jobs that process customer features and scores."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, expr, isnull, lit

from panelrisk.functions.columns import quoted
from panelrisk.models.scoring import score
from panelrisk.models.store import load_scoring_model
from panelrisk.operators.feature_table import FeatureTable
from panelrisk.operators.panel import exposure
from panelrisk.operators.policy import (
    current_scores,
    default_rate,
    is_accepted,
    strictest_policy,
    with_exposure,
)
from panelrisk.sources.artifacts import read_with_matching_schema
from panelrisk.sources.tables import SCHEMAS, read_panel
from panelrisk.sources.upserts import UpsertTable
from panelrisk.sources.workspace import materialize, resolve_output_dir
from panelrisk.spec import KEY, LABEL, SCORE, SPLIT
from panelrisk.streaming.runtime import run_available_now, read_stream, upsert_updates

_DAY = ["scorecard", "score_date"]
_DAILY_SUMS = ["scores", "unscored", "accepted", "defaults", "score_sum"]


def _read_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "score_log", SCHEMAS["score_log"])


def stream_pd_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming customers with the saved model and append each score with the strictest policy that accepts it."""
    path = f"{resolve_output_dir(spark, 'stream_pd_decisions', out_dir)}/decisions"
    model = load_scoring_model(spark, data_dir)
    schema = ", ".join(
        [f"{KEY} string", *[f"{quoted(name)} double" for name in model.features]]
    )
    features = FeatureTable.from_columns(
        read_stream(spark, data_dir, "split_features", schema)
    )
    decisions = score(features, model).rows.select(
        KEY, SCORE, strictest_policy().alias("strictest_policy")
    )
    run_available_now(
        decisions.writeStream.format("parquet").option("path", path), path
    )
    return read_with_matching_schema(decisions, path)


def _compute_daily_metrics(partial_sums: DataFrame) -> DataFrame:
    totals = partial_sums.groupBy(*_DAY).agg(
        *[F.sum(name).alias(name) for name in _DAILY_SUMS]
    )
    mean_score = expr("try_divide(score_sum, scores - unscored)")
    return totals.withColumns(
        {"default_rate": default_rate(), f"mean_{SCORE}": mean_score}
    )


def _build_daily_sums(scores: DataFrame) -> DataFrame:
    return scores.select(
        "scorecard",
        col("scored_at").cast("date").alias("score_date"),
        lit(1).cast("bigint").alias("scores"),
        isnull(SCORE).cast("bigint").alias("unscored"),
        is_accepted().cast("bigint").alias("accepted"),
        (is_accepted() & col(LABEL).eqNullSafe(1)).cast("bigint").alias("defaults"),
        coalesce(SCORE, lit(0.0)).alias("score_sum"),
    )


def stream_daily_acceptance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily acceptance counts and default rates per scorecard, deduplicating redelivered rows.

    Deduplication uses an aggregation because ``dropDuplicates`` would shuffle every copy of a row to a single
    task. A row is new if it was first and last seen in the same micro-batch.
    """
    path = f"{resolve_output_dir(spark, 'stream_daily_acceptance', out_dir)}/daily_acceptance"
    scores = _read_score_stream(spark, data_dir)
    deduplicated_scores = (
        scores.withColumn("batch_time", current_timestamp())
        .groupBy(*scores.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    table = UpsertTable(
        spark, path, _compute_daily_metrics(_build_daily_sums(scores)).schema, _DAY
    )

    def merge_daily_metrics(batch_df: DataFrame) -> DataFrame:
        return _compute_daily_metrics(
            _build_daily_sums(batch_df.where("is_new")).union(
                table.read().select(*_DAY, *_DAILY_SUMS)
            )
        )

    return upsert_updates(deduplicated_scores, table, merge_daily_metrics).drop(
        "score_sum"
    )


def stream_current_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest score per scorecard, enriched with their average balance and spend."""
    path = f"{resolve_output_dir(spark, 'stream_current_scores', out_dir)}/current_portfolio"
    latest_scores = current_scores(_read_score_stream(spark, data_dir))
    exposures = exposure(*read_panel(spark, data_dir))
    columns = ["scorecard", KEY, "scored_at", SPLIT, LABEL, SCORE, "b_avg", "s_avg"]
    table = UpsertTable(
        spark,
        path,
        with_exposure(latest_scores, exposures).select(*columns).schema,
        ["scorecard", KEY],
    )
    # Aggregate the statements lazily: once for all micro-batches, and not at all if there are no new scores.
    get_exposures = cache(lambda: materialize(exposures))
    return upsert_updates(
        latest_scores, table, lambda scores: with_exposure(scores, get_exposures())
    )
