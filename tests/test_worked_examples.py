"""Tests for monitoring and policy jobs on a small synthetic dataset with hand-computed expected results."""

from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest

from panelrisk.cli import jobs
from panelrisk.session import AS_OF_SETTING
from panelrisk.sources.tables import SCHEMAS, create_local_dataframe

JANUARY = date(2018, 1, 10)
MARCH = date(2018, 3, 10)
JUNE = datetime(2018, 6, 1)
LOGGED_SCORES = {
    "champion": [("a", 0.1, 0), ("b", 0.7, 1), ("c", 0.7, 0), ("d", 0.9, 1)],
    "rival": [("a", 0.8, 0), ("b", 0.2, 1), ("c", 0.1, 0), ("d", 0.9, 1)],
}
# The model has a single split: it predicts 0.5 if the three-month mean balance is at most 1, and 0.88 if higher.
TABLES = {
    "statements": [
        ("a", JANUARY, 1.0, 10.0, "x", 0),
        ("b", JANUARY, 1.0, None, "x", 1),
        ("c", JANUARY, 0.0, 0.0, "x", 0),
        ("c", MARCH, 4.0, 0.0, "y", 0),
    ],
    "score_log": [
        (key, name, "train", *rest, JUNE)
        for name, rows in LOGGED_SCORES.items()
        for key, *rest in rows
    ],
    "split_features": [
        ("a", "train", 0, 0.0),
        ("b", "train", 1, 2.0),
        ("c", "test1", 1, 3.0),
        ("d", "test1", 0, None),
    ],
    "tree_splits": [(1, "final", 1, "b_15_mean_3m", 1.0, True, 2, 3, 4.0, 1.0)],
    "tree_leaves": [(2, "final", 1, 0.0, 3.0), (3, "final", 1, 2.0, 1.0)],
    "statement_lines": [
        ("f", i, text)
        for i, text in enumerate(["customer_id,p_1,d_66", "k,1,", "7,2,1.5", "k"], 1)
    ],
}
TABLE_SCHEMAS = SCHEMAS | {
    "statements": "customer_id string, s_2 date, b_15 double, s_18 double, d_63 string, target int",
    "split_features": "customer_id string, split_name string, target int, b_15_mean_3m double",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        create_local_dataframe(spark, rows, TABLE_SCHEMAS[name]).coalesce(
            1
        ).write.parquet(f"{tmp_dir}/{name}.parquet")
    return str(tmp_dir)


def test_feature_matrix_screen_statistics(spark, data_dir):
    stats_by_feature = {
        row[0]: row[1:]
        for row in jobs()["feature_matrix_screen"](spark, data_dir).collect()
    }
    assert stats_by_feature["b_15_max"] == (0, 1, 4, 2.5, 1)
    assert stats_by_feature["s_18_mean"] == pytest.approx((100 / 3, 0, 10, 5, None))


def test_holdout_waterfall_for_single_customer(spark, data_dir):
    waterfall_df = jobs()["holdout_waterfall"](spark, data_dir, customer="b")
    assert waterfall_df.collect() == [
        pytest.approx(("b", 1, "b_15_mean_3m", 2, 1.5, 0.5, 2))
    ]
