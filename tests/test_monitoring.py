from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from panelrisk.operators import correlation
from panelrisk.plans.explanations import attribution_drift
from panelrisk.plans.features_sql import CUSTOMER_FEATURE_MATRIX
from panelrisk.plans.profiles import feature_correlations
from panelrisk.plans.saved_models_sql import MONTHLY_PD_HISTORY
from tests.helpers import make_feature_table, run_sql


def assert_correlations(actual, features_pdf: pd.DataFrame, every: int = 1) -> None:
    pairs = list(combinations(sorted(features_pdf), 2))
    actual = {(row[0], row[1]): row[2:] for row in actual.collect()}
    assert sorted(actual) == pairs
    for pair in pairs[::every]:
        xy = features_pdf[list(pair)].dropna().to_numpy()
        is_defined = len(xy) > 1 and xy.std(axis=0, ddof=1).min() >= 1e-6
        assert actual[pair] == (
            len(xy),
            pytest.approx(np.corrcoef(xy.T)[0, 1], abs=1e-7) if is_defined else None,
        ), pair


def test_correlations_use_pairwise_complete_rows(spark, monkeypatch):
    monkeypatch.setattr(correlation, "_PAIRS_PER_SCAN", 50)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 12)) + rng.normal(size=(500, 1))
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 1] += 1e8
    x[:, 2], x[:, 3], x[1:, 4] = 0.1, np.nan, np.nan
    # Where feature 5 is non-null, features 6 and 7 are far from their medians and constant or nearly constant.
    x[40:, 5], x[:40, 6], x[:40, 7] = np.nan, 123_456.789, 1e4 + 1e-3 * x[:40, 0]
    table = make_feature_table(spark, x, [0] * 500).apply(lambda df: df.repartition(3))
    assert_correlations(
        correlation.pairwise_correlations(table), pd.DataFrame(x, columns=table.names)
    )
    assert_correlations(
        correlation.pairwise_correlations(table.where("false")),
        pd.DataFrame(columns=table.names),
    )


def test_correlations_on_full_feature_matrix(spark, odd):
    features_pdf = run_sql(CUSTOMER_FEATURE_MATRIX, odd).to_pandas()
    matrix = features_pdf.pivot(
        index="customer_id", columns="feature", values="feature_value"
    )
    assert_correlations(feature_correlations(spark, odd), matrix, every=499)


def test_attribution_changes_sum_to_mean_margin_change(spark, tiny):
    drift = attribution_drift(spark, tiny).toPandas()
    history = run_sql(MONTHLY_PD_HISTORY, tiny).to_pandas()
    margins = np.log(history.y_hat / (1 - history.y_hat)).groupby(history.as_of)
    by_month = drift.groupby("as_of")
    assert by_month.feature.nunique().tolist() == [
        24
    ] * 6 and by_month.customers.max().equals(margins.size())
    np.testing.assert_allclose(by_month.mean_margin.max(), margins.mean(), atol=1e-9)
    np.testing.assert_allclose(
        by_month.attribution_change.sum(min_count=1), margins.mean().diff(), atol=1e-9
    )
    assert (drift.mean_abs_attribution >= drift.mean_attribution.abs() - 1e-12).all()
