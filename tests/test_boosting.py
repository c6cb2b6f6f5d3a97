from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from panelrisk.models.scoring import score
from panelrisk.models.store import load_forest
from panelrisk.models.upkeep import refit_leaves
from panelrisk.plans.inputs import read_saved_splits
from tests.helpers import make_training_data, read_pandas


def greedy_tree_predictions(x, gradient, hessian, depth) -> np.ndarray:
    """Return each row's Newton step from a tree built with exact greedy split finding."""

    def structure_score(mask) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    left_masks = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for missing_left, column in product([True, False], x.T if depth else [])
        for threshold in np.unique(column[~np.isnan(column)])
    ]
    left_masks = [
        left
        for left in left_masks
        if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    left = max(
        left_masks,
        key=lambda left: structure_score(left) + structure_score(~left),
        default=None,
    )
    steps = np.full(len(x), -gradient.sum() / (hessian.sum() + 1))
    if left is not None and structure_score(left) + structure_score(
        ~left
    ) > structure_score(slice(None)):
        for mask in (left, ~left):
            steps[mask] = greedy_tree_predictions(
                x[mask], gradient[mask], hessian[mask], depth - 1
            )
    return steps


def mean_loss(labels, margins) -> float:
    return np.logaddexp(0, (1 - 2 * labels) * margins).mean()


@pytest.fixture(scope="module")
def rows():
    return make_training_data(1500)


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_refit_leaves_matches_sequential_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forest = load_forest(spark, data_dir)
    train = (
        read_pandas(data_dir, "split_features")
        .query("split_name == 'train'")
        .dropna(subset="target")
    )
    x = train[list(forest.features)].to_numpy(float)
    labels = train.target.to_numpy()

    margins = np.zeros(len(x))
    expected = dict.fromkeys(forest.nodes["node_id"][forest.is_leaf], (0, 0.0))
    for leaf_ids in forest.nodes["node_id"][forest.leaves(x)].T:
        p = 1 / (1 + np.exp(-margins))
        for leaf in set(leaf_ids):
            in_leaf = leaf_ids == leaf
            expected[leaf] = in_leaf.sum(), 0.1 * (labels - p)[in_leaf].sum() / (
                (p * (1 - p))[in_leaf].sum() + 1
            )
            margins[in_leaf] += expected[leaf][1]

    refitted, report = refit_leaves(read_saved_splits(spark, data_dir), forest)
    actual = {row.node_id: (row.customers, row.new_value) for row in report.collect()}
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[leaf] for leaf in expected], list(expected.values()), rtol=0, atol=1e-12
    )
    np.testing.assert_allclose(refitted.log_odds(x), margins, atol=1e-11)
