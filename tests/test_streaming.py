"""Tests that streaming output matches the single-batch result across micro-batches, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelrisk.plans.deliveries_sql import ACCEPTED
from panelrisk.streaming import scores, scores_sql, statements, statements_sql
from tests.helpers import assert_same_table, run_sql
from tests.odd_tables import make_edge_case_tables, write_tables

STREAM_CASES = [
    (
        statements.stream_statement_ingest,
        "statement_lines",
        statements_sql.STREAM_STATEMENT_INGEST,
    ),
    (
        statements.stream_customer_features,
        "statements",
        statements_sql.STREAM_CUSTOMER_FEATURES,
    ),
    (
        statements.stream_customer_status,
        "statements",
        statements_sql.STREAM_CUSTOMER_STATUS,
    ),
    (
        statements.stream_statement_scoring,
        "statements",
        statements_sql.STREAM_STATEMENT_SCORING,
    ),
    (scores.stream_pd_decisions, "split_features", scores_sql.STREAM_PD_DECISIONS),
    (scores.stream_daily_acceptance, "score_log", scores_sql.STREAM_DAILY_ACCEPTANCE),
    (scores.stream_current_scores, "score_log", scores_sql.STREAM_CURRENT_SCORES),
]


def delete_checkpoint_commit(out_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash after the write but before the commit."""
    (commits_dir,) = out_dir.glob("*_checkpoint/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, odd, tmp_path, job, source, sql
):
    tables = make_edge_case_tables()
    records = tables.pop(source)
    data_dir = write_tables(tmp_path / "data", tables)
    out_dir = tmp_path / "out"
    source_dir = Path(data_dir, f"{source}.parquet")
    source_dir.mkdir()

    mid = len(records) // 2
    for batch_id, batch in enumerate(
        [records.slice(mid + 1), records.slice(0, mid), records.slice(mid, 1)]
    ):
        pq.write_table(batch, source_dir / f"{batch_id}.parquet")
        result_df = job(spark, data_dir, out_dir)
        if batch_id == 1:
            delete_checkpoint_commit(out_dir, batch_id)
    assert_same_table(result_df, run_sql(sql, odd))


def test_ingest_partitions_by_month_and_quarantines_invalid_rows(spark, odd, tmp_path):
    for _ in range(2):
        months = {
            f"month_start={row[0]}"
            for row in statements.stream_statement_ingest(
                spark, odd, tmp_path
            ).collect()
        }
        assert {
            path.name for path in tmp_path.glob("ingested_statements/month*")
        } == months
        quarantine_df = spark.read.parquet(f"{tmp_path}/ingest_quarantine").select(
            "file_name", "fault"
        )
        expected_sql = f"WITH {ACCEPTED} SELECT file_name, fault FROM checked WHERE fault IS NOT NULL"
        assert_same_table(quarantine_df, run_sql(expected_sql, odd))


def test_batch_writes_only_changed_customers(spark, tmp_path):
    panel = make_edge_case_tables()["statements"]
    source_dir = tmp_path / "statements.parquet"
    source_dir.mkdir()
    single_customer = panel.filter(
        [customer_id == "pooled" for customer_id in panel["customer_id"].to_pylist()]
    )
    for batch_id, batch in enumerate([panel, single_customer]):
        pq.write_table(batch, source_dir / f"{batch_id}.parquet")
        statements.stream_customer_status(spark, str(tmp_path), tmp_path / "out")
    changes_df = spark.read.parquet(str(max(tmp_path.glob("out/customer_status/*"))))
    assert [row.customer_id for row in changes_df.collect()] == ["pooled"]


def test_stream_aggregates_every_measure_in_source_files(spark, tmp_path):
    panel = make_edge_case_tables()["statements"]
    data_dir = write_tables(
        tmp_path, {"statements": panel.append_column("x_1", panel["b_15"])}
    )
    features_df = statements.stream_customer_features(spark, data_dir)
    assert_same_table(
        *[
            features_df.where(features_df.measure == name).drop("measure")
            for name in ("x_1", "b_15")
        ]
    )
