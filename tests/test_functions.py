from __future__ import annotations

import re
from datetime import date
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, NumericType

from panelrisk.functions.columns import column_names, to_sql_literal, select_columns
from panelrisk.functions.dates import month_ends, months_before
from panelrisk.functions.rowwise import clip, ratio, row_max, row_mean, row_variance
from panelrisk.sources.tables import STATEMENT_SCHEMA


def test_row_statistics_ignore_nulls(spark):
    rows = [
        (1.0, 2.0, 6.0),
        (None, 1.0, 3.0),
        (None, 5.0, None),
        (None, None, None),
        (0.1, 0.1, 0.1),
    ]
    columns = [col(name) for name in "abc"]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    actual = df.select(
        row_mean(columns), row_variance(columns), row_max(columns)
    ).collect()
    assert actual[:4] == [(3, 7, 6), (2, 2, 3), (5, None, 5), (None, None, None)]
    assert actual[4][1] == 0


def test_row_variance_is_independent_of_column_order(spark):
    df = spark.createDataFrame(
        list(permutations([0.91, 0.853, 0.7777])), "a double, b double, c double"
    )
    assert (
        df.select(row_variance([col(name) for name in "abc"])).distinct().count() == 1
    )


def test_undefined_results_are_null(spark):
    null_col = lit(None).cast("double")
    assert spark.range(1).select(
        ratio(lit(1.0), lit(0.0)), clip(null_col, 0.0, 1.0)
    ).first() == (None, None)


def test_month_arithmetic_preserves_day_of_month_when_possible(spark):
    date_cols = [
        months_before(lit(date(2018, 2, 28)), 3),
        months_before(lit(date(2018, 3, 31)), 6),
    ]
    assert spark.range(1).select(*date_cols).first() == (
        date(2017, 11, 28),
        date(2017, 9, 30),
    )
    assert month_ends(date(2020, 2, 3), 3) == [
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]


def test_columns_are_selected_by_name_and_type():
    assert select_columns(STATEMENT_SCHEMA, kind=DateType) == ["s_2"]
    assert select_columns(STATEMENT_SCHEMA, "^d_6", kind=NumericType) == [
        "d_66",
        "d_68",
    ]
    assert select_columns(STATEMENT_SCHEMA, contains="b_1", exclude=["b_1"]) == ["b_15"]


@pytest.mark.parametrize(
    "value", ["", "it's", "a\\b", "${env:HOME}", "😀\n", -1.0, 1e-7]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(to_sql_literal(value)).first()[0] == value


@settings(database=None, deadline=None)
@given(st.lists(st.text("aA_. é`", min_size=1, max_size=4), unique=True))
def test_column_names_are_sanitized_and_unique(features):
    names = column_names(features)
    assert all(re.fullmatch(r"\w+", name, re.ASCII) for name in names)
    assert len({name.lower() for name in names}) == len(features)
