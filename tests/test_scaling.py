"""Tests for per-task memory, data transfer and disk usage as tables grow."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from panelrisk.operators import skew
from panelrisk.operators.correlation import pairwise_correlations
from panelrisk.operators.encoding import Vocabulary
from panelrisk.operators.feature_table import FeatureTable
from panelrisk.operators.features import (
    block_partitions,
    feature_matrix,
    measure_blocks,
    measure_matrix,
)
from panelrisk.operators.statistics import trailing_statistics, window_snapshots
from panelrisk.spec import PanelSpec
from tests.helpers import (
    assert_same_table,
    make_feature_table,
    make_training_data,
    get_physical_plan,
)
from tests.settings import NO_BROADCAST, session_settings


@pytest.fixture(scope="module")
def panel(spark):
    """Return six synthetic statements for each of 300 customers, along with their panel spec."""
    statements_df = spark.range(1800, numPartitions=2).selectExpr(
        "string(id % 300) AS customer_id",
        "add_months(DATE '2018-03-15', -int(id DIV 300 + id % 5)) AS s_2",
        "double(id % 17) AS b_15",
        "double(nullif(id % 7, 0)) AS s_18",
        "double(id % 11 % 3) AS d_68",
        "int(id % 2) AS target",
    )
    return statements_df, PanelSpec.of(statements_df.schema)


def assert_tasks_scale_with_state(
    build_df, groups_per_customer: int, monkeypatch
) -> None:
    """Assert that a task memory budget for 20 customers yields at most 35 per partition and the same rows."""
    expected = build_df().toArrow()
    monkeypatch.setattr(skew, "TASK_BYTES", 20 * groups_per_customer * skew.GROUP_BYTES)
    actual = build_df().withColumn("task", spark_partition_id()).toArrow()
    assert actual.to_pandas().groupby("task").customer_id.nunique().max() <= 35
    assert_same_table(actual.drop_columns("task"), expected)


def test_feature_matrix_limits_customers_per_task(panel, monkeypatch):
    vocabulary = Vocabulary.fit(*panel)
    assert_tasks_scale_with_state(
        lambda: feature_matrix(*panel, vocabulary).to_rows(), 7, monkeypatch
    )


def test_stored_matrix_uses_zstd_compression(spark, tmp_path):
    table = make_feature_table(spark, *make_training_data(50))
    assert_same_table(table.store(str(tmp_path)).rows, table.rows)
    file_metadata = [pq.read_metadata(path) for path in tmp_path.glob("rows/*.parquet")]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}


def test_correlation_moments_use_two_partitions_per_core(spark):
    num_cores, (x, labels) = spark.sparkContext.defaultParallelism, make_training_data(
        200
    )
    table = make_feature_table(spark, x[:, :2], labels).apply(
        lambda df: df.repartition(5 * num_cores)
    )
    corr_df = pairwise_correlations(table)
    complete_rows = x[~np.isnan(x[:, 0]), :2]
    assert f"Coalesce {2 * num_cores}" in get_physical_plan(corr_df)
    assert tuple(corr_df.first()) == (
        "f0",
        "f1",
        len(complete_rows),
        pytest.approx(np.corrcoef(complete_rows.T)[0, 1]),
    )


def test_window_snapshots_limits_customers_per_task(panel, monkeypatch):
    dates = [date(2018, 1, 31), date(2018, 2, 28), date(2018, 3, 31)]
    assert_tasks_scale_with_state(
        lambda: window_snapshots(*panel, dates), len(dates), monkeypatch
    )


def test_wider_panel_has_fewer_customers_per_task(panel, monkeypatch):
    df = panel[0].selectExpr(
        "customer_id", "s_2", *[f"b_15 + {i} AS m{i}" for i in range(12)]
    )
    assert_tasks_scale_with_state(
        lambda: measure_matrix(df, PanelSpec.of(df.schema)).to_rows(), 12, monkeypatch
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_bucketed_blocks_join_without_shuffle(spark, panel, tmp_path, monkeypatch, how):
    monkeypatch.setattr(skew, "TASK_BYTES", 200 * skew.GROUP_BYTES)
    blocks = measure_blocks(*panel)
    num_buckets = block_partitions(*panel)
    tables_before = spark.catalog.listTables()
    base, recent = (
        blocks[months].store(f"{tmp_path}/{months}", num_buckets)
        for months in (None, 3)
    )
    with session_settings(spark, NO_BROADCAST):
        joined_df = base.join(recent, how).rows
        assert "Exchange" not in get_physical_plan(joined_df)
        assert_same_table(joined_df, blocks[None].join(blocks[3], how).rows)
    assert_same_table(FeatureTable.load(spark, f"{tmp_path}/3").rows, blocks[3].rows)
    assert len(list(tmp_path.glob("3/rows/*.parquet"))) <= num_buckets
    assert spark.catalog.listTables() == tables_before


def test_trailing_statistics_limits_customers_per_task(panel, monkeypatch):
    assert_tasks_scale_with_state(lambda: trailing_statistics(*panel), 2, monkeypatch)
