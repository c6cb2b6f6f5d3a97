"""Streaming jobs that process statements. There is no watermark, so late data is never dropped.

State is one set of mergeable aggregates per customer, so it does not grow with the number of statements per
customer. The batch jobs use the same aggregates. State is only valid for one as-of date and cutoff, so changing
either requires a new output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit, trunc
from pyspark.sql.types import StructType

from panelrisk.functions.columns import quoted
from panelrisk.models.scoring import score
from panelrisk.models.store import load_scoring_model
from panelrisk.operators.deliveries import (
    accepted_lines,
    check_lines,
    data_lines,
    rejected_lines,
)
from panelrisk.operators.features import named_features
from panelrisk.operators.panel import customer_status
from panelrisk.operators.policy import is_accepted
from panelrisk.operators.statistics import running_statistics
from panelrisk.session import get_panel_spec
from panelrisk.sources.artifacts import read_with_matching_schema, overwrite_partitions
from panelrisk.sources.tables import SCHEMAS, get_declared_schema, table_path
from panelrisk.sources.workspace import has_files, resolve_output_dir
from panelrisk.spec import DATE, KEY, SCORE, PanelSpec
from panelrisk.streaming.runtime import (
    run_available_now,
    sync_aggregate_table,
    read_stream,
)


def _read_statement_stream(
    spark: SparkSession, data_dir: str, schema: StructType | None
) -> tuple[DataFrame, PanelSpec]:
    """Return the stream and its spec. By default, infer the schema, or use the declared one if no files exist."""
    if schema is None:
        path = table_path(data_dir, "statements")
        schema = (
            spark.read.parquet(path).schema
            if has_files(spark, path)
            else get_declared_schema(spark)
        )
    return read_stream(spark, data_dir, "statements", schema), get_panel_spec(
        spark, schema
    )


def stream_statement_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Append valid lines to a table partitioned by month, quarantine the rest, and return a monthly summary.

    Writes are idempotent: each micro-batch has its own partition within a month, which a replay overwrites.
    """
    job_dir = resolve_output_dir(spark, "stream_statement_ingest", out_dir)
    path = f"{job_dir}/ingested_statements"
    lines = read_stream(spark, data_dir, "statement_lines", SCHEMAS["statement_lines"])
    schema = schema or get_declared_schema(spark)
    checked_lines = check_lines(data_lines(lines), schema)
    spec = get_panel_spec(spark, schema)

    def select_valid_with_month(df: DataFrame) -> DataFrame:
        return accepted_lines(df).withColumn("month_start", trunc(DATE, "month"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            valid_df = select_valid_with_month(batch_df).withColumn(
                "batch_id", lit(batch_id)
            )
            overwrite_partitions(valid_df, path, ["month_start", "batch_id"])
            rejected_df = rejected_lines(batch_df).withColumn("batch_id", lit(batch_id))
            overwrite_partitions(
                rejected_df, f"{job_dir}/ingest_quarantine", ["batch_id"]
            )
        finally:
            batch_df.unpersist()

    run_available_now(checked_lines.writeStream.foreachBatch(write_batch), path)
    return (
        read_with_matching_schema(select_valid_with_month(checked_lines), path)
        .groupBy("month_start")
        .agg(
            count("*").alias("statement_count"),
            count_distinct(KEY).alias("customers"),
            expr(f"coalesce(sum({quoted(spec.balance)}), 0) AS balance_sum"),
            expr(f"coalesce(sum({quoted(spec.spend)}), 0) AS spend_sum"),
        )
    )


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Incrementally update each customer's lifetime statistics and trailing means."""
    job_dir = resolve_output_dir(spark, "stream_customer_features", out_dir)
    features = running_statistics(*_read_statement_stream(spark, data_dir, schema))
    return sync_aggregate_table(features, f"{job_dir}/customer_features", [KEY])


def stream_customer_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Incrementally update each customer's label, recency and cohort. Statements may arrive out of order."""
    job_dir = resolve_output_dir(spark, "stream_customer_status", out_dir)
    status = customer_status(*_read_statement_stream(spark, data_dir, schema)).drop(
        "disputed"
    )
    return sync_aggregate_table(status, f"{job_dir}/customer_status", [KEY])


def stream_statement_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Incrementally update each active customer's probability of default and acceptance decision."""
    job_dir = resolve_output_dir(spark, "stream_statement_scoring", out_dir)
    model = load_scoring_model(spark, data_dir)
    statements, spec = _read_statement_stream(spark, data_dir, schema)
    features = named_features(
        statements, spec, model.features, [count("*").alias("statement_count")]
    )
    scores = score(features, model).rows.select(
        KEY, "statement_count", SCORE, is_accepted().alias("accepted")
    )
    return sync_aggregate_table(scores, f"{job_dir}/customer_scores", [KEY])
