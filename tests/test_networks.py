from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from panelrisk.models.forest import probability
from panelrisk.models.network import Network
from panelrisk.models.store import load_networks, save_networks
from tests.helpers import make_training_data

FEATURES = ("f0", "f1", "f2", "f3", "f4")


@pytest.fixture(scope="module")
def network():
    activations = (("relu", "tanh", "sigmoid"), ("tanh", "tanh"), ("sigmoid",))
    return Network(
        FEATURES,
        activations,
        np.random.default_rng(3).normal(0, 0.3, 6 * 3 + 4 * 2 + 3),
    )


def numeric_gradient(network: Network, x, labels) -> np.ndarray:
    def loss(delta) -> float:
        return (
            replace(network, parameters=network.parameters + delta)
            .losses(x, labels)
            .sum()
        )

    return np.array(
        [
            (loss(delta) - loss(-delta)) / 2e-6
            for delta in np.eye(len(network.parameters)) * 1e-6
        ]
    )


def test_scores_match_hand_computed_values():
    network = Network(
        ("x", "y"),
        (("relu", "relu"), ("sigmoid",)),
        np.array([1, 0.5, -1, 0.5, 0, 0, 1, -1, 0]),
    )
    scores = probability(network.log_odds(np.array([[1, 1], [2, np.nan]])))
    np.testing.assert_allclose(scores, [0.268941, 0.731059], atol=1e-6)


def test_gradient_matches_finite_differences(network):
    x, labels = make_training_data(40)
    x = np.nan_to_num(x)
    np.testing.assert_allclose(
        network.gradient(x, labels), numeric_gradient(network, x, labels), atol=1e-6
    )


def test_save_and_load_preserve_weights_and_feature_order(spark, network, tmp_path):
    save_networks(spark, {"net": network}, str(tmp_path))
    reloaded = load_networks(spark, str(tmp_path))["net"]
    assert (reloaded.features, reloaded.activations) == (FEATURES, network.activations)
    assert np.array_equal(reloaded.parameters, network.parameters)


def test_load_networks_rejects_mismatched_inputs(spark, odd):
    with pytest.raises(ValueError, match="does not fit"):
        load_networks(spark, odd, FEATURES)
