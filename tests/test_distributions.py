"""Check running totals, percentiles and sketches against exact pandas/NumPy results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from panelrisk.operators.ordered import SLICE, running_totals, with_slice_id, top_k
from panelrisk.plans.profiles import approx_cohort_sizes, approx_measure_percentiles
from tests.helpers import get_physical_plan, read_pandas

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which one hot key has most of the rows and one group key is null."""
    return spark.range(3000).selectExpr(
        "IF(id % 5 > 0, 'hot', nullif(string(id % 7), '0')) AS g", "id", "id % 11 AS n"
    )


def test_running_totals_match_pandas_cumsum(lopsided):
    actual = (
        running_totals(lopsided, ["g"], [desc("id")], ["n"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    groups = actual.groupby("g", dropna=False).n
    assert len(actual) == 3000
    assert list(actual.running_n) == list(groups.cumsum())
    assert list(actual.total_n) == list(groups.transform("sum"))


def test_skewed_group_is_split_across_partitions(lopsided):
    assert (
        with_slice_id(lopsided, ["g"], ["id"])
        .groupBy(SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 600
    )


def test_top_k_applies_limit_before_shuffle(lopsided):
    plan = get_physical_plan(top_k(lopsided, ["g"], ["n", "id"], 5, "place"))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_approx_percentiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statements = read_pandas(data_dir, "statements")
    estimates = approx_measure_percentiles(spark, data_dir).collect()
    assert len(estimates) == 20 * 5
    for measure, pct, count, estimate in estimates:
        values = statements[measure].dropna()
        assert count == len(values) and (estimate is None) == (count == 0)
        if count:
            assert (values < estimate).sum() <= (pct / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (pct / 100 - 0.001) * count - 1


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_approx_cohort_sizes_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statements = read_pandas(data_dir, "statements")[["customer_id", "s_2"]].dropna()
    month_index = statements.s_2.map(lambda day: day.year * 12 + day.month)
    cohorts = approx_cohort_sizes(spark, data_dir).collect()
    assert len(cohorts) == month_index.nunique() * 4
    for month_start, window_months, count, estimate in cohorts:
        end_month = month_start.year * 12 + month_start.month
        customer_ids = statements.customer_id[
            month_index.between(end_month - window_months + 1, end_month)
        ]
        assert count == len(customer_ids)
        assert abs(estimate - customer_ids.nunique()) <= max(
            2, 0.05 * customer_ids.nunique()
        )
