from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from panelrisk.operators.calibration import fit_calibration
from panelrisk.plans.scorecards import (
    approx_roc_auc,
    calibration_holdout_check,
    pd_calibration_fit,
    roc_auc_by_split,
)
from tests.helpers import read_pandas

pytestmark = pytest.mark.usefixtures("many_slices")


def score_log(spark, cases: dict):
    """Build a score log with one scorecard per (labels, scores) case."""
    labels, scores = (
        np.concatenate([case[index] for case in cases.values()], dtype=float)
        for index in (0, 1)
    )
    columns = {
        "scorecard": [name for name, case in cases.items() for _ in case[0]],
        "split_name": ["train"] * len(labels),
        "target": pa.array(labels, from_pandas=True).cast(pa.int32()),
        "y_hat": pa.array(scores, from_pandas=True),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(6)


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(2)
    risk = rng.random(5000)
    labels = (rng.random(5000) < risk).astype(float)
    return {
        "one tie": ([0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8]),
        "smooth": (labels, risk),
        "coarse": (labels, np.floor(risk * 3) / 3),
        "crowded": (labels, 0.5 + risk * 1e-12),
        "a third tied": (labels, np.where(rng.random(5000) < 0.34, 0.5, risk)),
        "constant": (labels, np.full(5000, 0.2)),
        "gaps": ([0, 1, np.nan, 1, 0], [0.3, 0.2, 0.9, np.nan, 0.1]),
        "only defaults": ([1, 1], [0.1, 0.2]),
        "no defaults": ([0, 0], [0.1, 0.2]),
        "nothing usable": ([np.nan, 1], [0.5, np.nan]),
    }


def test_approx_auc_bounds_contain_exact_auc(spark, medium):
    join_keys = ["scorecard", "split_name", "positives", "negatives"]
    joined_rows = (
        approx_roc_auc(spark, medium)
        .join(roc_auc_by_split(spark, medium), join_keys)
        .collect()
    )
    assert len(joined_rows) == 12
    assert all(
        row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.003
        for row in joined_rows
        if row.auc
    )


def assert_maximum_likelihood(fit, labels, scores):
    """Assert that the next Newton step is negligible, which implies a maximum as the log-likelihood is concave."""
    clipped = np.clip(scores, 1e-6, 1 - 1e-6)
    design = np.column_stack([np.ones(len(clipped)), np.log(clipped / (1 - clipped))])
    p = (1 + np.tanh(design @ [fit.intercept, fit.slope] / 2)) / 2
    newton_step = np.linalg.solve(
        design.T * p * (1 - p) @ design, design.T @ (np.asarray(labels) - p)
    )
    assert np.abs(newton_step).max() < 1e-6
    assert (fit.train_rows, fit.default_rate) == pytest.approx((len(p), p.mean()))


def test_calibration_finds_maximum_likelihood_fit_when_one_exists(spark, cases):
    labels, risk = cases["smooth"]
    solvable = {
        "smooth": (labels, risk),
        "reversed": (labels, 1 - risk),
        "narrow": (labels, 0.9 + risk / 1000),
        "only the ends": (labels, np.rint(risk)),
        "almost separated": ([0] * 49 + [1, 0] + [1] * 49, np.linspace(0, 1, 100)),
        "rare defaults": (labels * (risk > 0.998), risk**8),
    }
    solvable["rare defaults"][0][np.argmax(risk)] = 0
    unsolvable = {
        name: cases[name]
        for name in ["one tie", "constant", "no defaults", "nothing usable"]
    }
    fits = fit_calibration(
        score_log(spark, solvable | unsolvable), ["scorecard"]
    ).collect()
    assert len(fits) == len(solvable) + len(unsolvable)
    for fit in fits:
        if fit.scorecard in solvable:
            assert_maximum_likelihood(fit, *solvable[fit.scorecard])
        else:
            assert fit.intercept is fit.slope is None


@pytest.mark.usefixtures("at_scale")
def test_calibration_uses_only_non_null_train_rows(spark, odd):
    log_pdf = read_pandas(odd, "score_log")
    fits = {row.scorecard: row for row in pd_calibration_fit(spark, odd).collect()}
    assert set(fits) == set(log_pdf.scorecard)
    assert fits["holdout only"][1:] == (0, None, None, None, None)
    for scorecard, train_pdf in (
        log_pdf[log_pdf.split_name == "train"].dropna().groupby("scorecard")
    ):
        assert_maximum_likelihood(
            fits[scorecard], train_pdf.target, train_pdf.y_hat.to_numpy()
        )
        assert fits[scorecard].mean_y_hat == pytest.approx(train_pdf.y_hat.mean())


def test_calibration_is_evaluated_on_every_split(spark, odd):
    pdf = (
        read_pandas(odd, "score_log")
        .dropna()
        .merge(pd_calibration_fit(spark, odd).toPandas())
    )
    clipped = pdf.y_hat.clip(1e-6, 1 - 1e-6)
    pdf["corrected"] = 1 / (
        1 + np.exp(-pdf.intercept - pdf.slope * np.log(clipped / (1 - clipped)))
    )
    for column in ("y_hat", "corrected"):
        pdf[f"{column}_loss"] = -np.log(
            np.maximum(np.where(pdf.target == 1, pdf[column], 1 - pdf[column]), 1e-15)
        )
    mean_aggs = dict.fromkeys(
        ["target", "y_hat", "corrected", "y_hat_loss", "corrected_loss"], "mean"
    )
    expected = pdf.groupby(["scorecard", "split_name"]).agg(
        {"customer_id": "count"} | mean_aggs
    )

    actual = (
        calibration_holdout_check(spark, odd)
        .toPandas()
        .set_index(["scorecard", "split_name"])
        .sort_index()
    )
    np.testing.assert_allclose(actual, expected)
    assert actual.mean_corrected["champion", "train"] == pytest.approx(
        actual.default_rate["champion", "train"]
    )
