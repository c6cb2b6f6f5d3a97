"""Tests for the number of statements each scan task reads before the shuffle by customer."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from panelrisk.operators import skew
from tests.settings import session_settings

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@pytest.fixture
def statements(spark, tmp_path):
    """Yield six synthetic statements for each of 300 customers, from a file Spark would scan in one task."""
    df = spark.range(1800).selectExpr(
        "string(id % 300) AS customer_id",
        "add_months(DATE '2018-03-15', -int(id DIV 300)) AS s_2",
        "double(nullif(id % 17, 0)) AS d_1",
        "double(id % 7) AS r_1",
        "double(id % 11 % 3) AS d_68",
        "int(id % 2) AS target",
    )
    pq.write_table(df.toArrow(), tmp_path / "statements.parquet", row_group_size=20)
    with session_settings(
        spark, {MIN_PARTITIONS_SETTING: "1", "spark.sql.files.openCostInBytes": "1"}
    ):
        yield spark.read.parquet(f"{tmp_path}/statements.parquet")


def add_task_row_number(df: DataFrame) -> DataFrame:
    """Add a ``read`` measure column holding each statement's 1-based row number within its task."""
    return df.withColumn("read", monotonically_increasing_id() % 2**33 + 1)


@pytest.mark.parametrize("given", [None, "2", "100000"])
def test_min_partitions_setting_is_never_lowered_and_is_restored_on_error(
    spark, monkeypatch, given
):
    monkeypatch.setattr(skew, "TASK_BYTES", 100)
    with session_settings(spark, {MIN_PARTITIONS_SETTING: given} if given else {}):
        with pytest.raises(OSError), skew.sized_scans(spark.range(1000)):
            assert int(spark.conf.get(MIN_PARTITIONS_SETTING)) >= max(
                1000, int(given or 0)
            )
            raise OSError
        assert spark.conf.get(MIN_PARTITIONS_SETTING, None) == given
