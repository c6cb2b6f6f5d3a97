"""A small dense network with one sigmoid output, with batched forward and backward passes that run inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelrisk.models.forest import probability

# Activation functions, and their derivatives expressed in terms of the activation output.
ACTIVATIONS = {
    "relu": lambda z: np.maximum(z, 0),
    "tanh": np.tanh,
    "sigmoid": probability,
}
_SLOPES = {
    "relu": lambda out: out > 0,
    "tanh": lambda out: 1 - out * out,
    "sigmoid": lambda out: out * (1 - out),
}

# Adam's learning rate, moment decay rates and epsilon to avoid division by zero (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-7


def _apply_per_unit(
    functions: dict, activations: tuple[str, ...], values: np.ndarray
) -> np.ndarray:
    if len(set(activations)) == 1:
        return functions[activations[0]](values)
    return np.column_stack(
        [
            functions[name](unit_values)
            for name, unit_values in zip(activations, values.T)
        ]
    )


@dataclass(frozen=True, eq=False)
class Network:
    """A dense feedforward network.

    ``activations`` lists each unit's activation function by layer; ``parameters`` holds all weights and biases.
    """

    features: tuple[str, ...]
    activations: tuple[tuple[str, ...], ...]
    parameters: np.ndarray

    def layers(self) -> list[np.ndarray]:
        """Return each layer's parameters as an (inputs + 1, units) matrix with the biases in the last row."""
        layers = []
        start = 0
        n_inputs = len(self.features)
        for n_units in map(len, self.activations):
            end = start + (n_inputs + 1) * n_units
            layers.append(self.parameters[start:end].reshape(n_inputs + 1, n_units))
            start, n_inputs = end, n_units
        return layers

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Return the output logit for each row, treating NaN as 0.

        Products are accumulated one input at a time because matrix multiplication may round identical rows
        differently, which would break ties.
        """
        inputs = np.nan_to_num(x.T.copy())
        for layer, activations in zip(self.layers(), self.activations):
            pre_activations = np.repeat(layer[-1][:, None], len(x), axis=1)
            for weights, input_values in zip(layer, inputs):
                pre_activations += weights[:, None] * input_values
            inputs = _apply_per_unit(ACTIVATIONS, activations, pre_activations.T).T
        return pre_activations[0]

    def losses(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the binary cross-entropy loss for each row."""
        return np.logaddexp(0, (1 - 2 * labels) * self.log_odds(x))

    def gradient(
        self,
        x: np.ndarray,
        labels: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Return the gradient of the summed cross-entropy, laid out like ``parameters``. ``x`` must not contain NaN."""
        *hidden_layers, output_layer = layers = self.layers()
        inputs, derivatives = [x], []
        for layer, activations in zip(hidden_layers, self.activations):
            outputs = _apply_per_unit(
                ACTIVATIONS, activations, inputs[-1] @ layer[:-1] + layer[-1]
            )
            derivative = _apply_per_unit(_SLOPES, activations, outputs)
            if dropout:
                dropout_mask = (rng.random(outputs.shape) >= dropout) / (1 - dropout)
                outputs = outputs * dropout_mask
                derivative = derivative * dropout_mask
            inputs.append(outputs)
            derivatives.append(derivative)

        error = (
            probability(inputs[-1] @ output_layer[:-1] + output_layer[-1])
            - labels[:, None]
        )
        gradients = []
        for layer in reversed(layers):
            gradients += [error.sum(axis=0), (inputs.pop().T @ error).ravel()]
            if derivatives:
                error = (error @ layer[:-1].T) * derivatives.pop()
        return np.concatenate(gradients[::-1])


@dataclass
class Adam:
    """Adam optimizer state: first and second moment estimates and the step count."""

    mean: np.ndarray
    square: np.ndarray
    steps: float = 0.0

    @classmethod
    def start(cls, network: Network) -> Adam:
        """Create a zero-initialized optimizer state for the network."""
        return cls(np.zeros_like(network.parameters), np.zeros_like(network.parameters))

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates with a gradient and return the update to subtract from the parameters."""
        self.steps += 1
        self.mean = MEAN_DECAY * self.mean + (1 - MEAN_DECAY) * gradient
        self.square = SQUARE_DECAY * self.square + (1 - SQUARE_DECAY) * gradient**2
        denominator = np.sqrt(self.square / (1 - SQUARE_DECAY**self.steps)) + EPSILON
        return LEARNING_RATE / (1 - MEAN_DECAY**self.steps) * self.mean / denominator
