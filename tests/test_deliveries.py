"""Statement ingestion tests. All statement lines, including the corrupted ones, are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import count, expr, spark_partition_id
from panelrisk.operators.skew import filter_statements
from tests.odd_tables import format_csv_line, make_edge_case_tables, write_tables
from tests.settings import session_settings

VALID_STATEMENT = {
    "customer_id": "k",
    "s_2": "2018-03-01",
    "b_15": "0.5",
    "target": "1",
}


def make_statement_line(**overrides) -> str:
    return format_csv_line(VALID_STATEMENT | overrides)


def write_partial_delivery(data_dir: Path, *file_names: str) -> str:
    """Write all edge-case statements to `data_dir`, along with the raw lines of only the given files."""
    tables = make_edge_case_tables()
    lines = tables["statement_lines"].filter(pc.field("file_name").isin(file_names))
    return write_tables(
        data_dir, {"statements": tables["statements"], "statement_lines": lines}
    )


def test_skewed_key_is_split_across_partitions_without_broadcast_or_aqe_skew_join(
    spark, at_scale
):
    statements = spark.range(0, 9000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 'pooled', string(id)) AS customer_id", "id"
    )
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        matched_df = filter_statements(
            statements, statements.where("id < 6000").select("customer_id"), "semi"
        )
        sizes = matched_df.groupBy(spark_partition_id()).agg(
            count("*"), expr("count_if(customer_id = 'pooled')")
        )
        _, row_counts, hot_key_counts = zip(*sizes.collect())
    assert (
        sum(row_counts) == 7000
        and sum(hot_key_counts) == 3000
        and max(hot_key_counts) < 1200
    )
