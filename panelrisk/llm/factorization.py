"""A factorization machine (Rendle, 2010) for binary classification over sets of features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from panelrisk.llm.arrays import RaggedArray, lengths_to_offsets, batch_row_ranges

_MOMENTUM, _SMOOTHING = 0.8, 0.95
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class FactorizationMachineParams:
    """Training hyperparameters. Penalties are relative to the log loss summed over all rows.

    The L1 penalty on weights and the L2 penalty on factors shrink parameters that only fit noise to zero, so the many
    uninformative words of a long text add nothing to its score. A weight's penalty decreases with its feature's
    univariate evidence (adaptive lasso; Zou, 2006), discounted for chance associations among many features. Factors
    use a lower learning rate than weights, since one update affects every pairwise interaction in a long text. Rank 0
    is an additive model.

    With L2 alone, tiny factors on many rare features memorise the training rows. The L1 penalty ``factor_sparsity``
    prevents this overfitting. It ramps up over the first half of training, so real interactions can be learned first.
    Features in fewer and longer rows get a higher factor penalty and a lower learning rate. No feature is dropped.
    """

    rank: int = 4
    steps: int = 250
    weight_rate: float = 0.25
    factor_rate: float = 0.05
    weight_penalty: float = 10.0
    factor_penalty: float = 20.0
    factor_sparsity: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class FeatureSets(RaggedArray):
    """Rows of feature indices that support repeated sums by row and by feature."""

    threads: int = 1

    @classmethod
    def of(cls, rows: RaggedArray) -> FeatureSets:
        """Wrap ``rows`` as ``FeatureSets``, returning an existing instance unchanged."""
        return rows if isinstance(rows, cls) else cls(rows.values, rows.offsets)

    def by_row(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Sum each vector of per-feature values over the features in each row."""
        return self._sums(self, vectors, len(self))

    def by_feature(self, vectors: Sequence[np.ndarray], n_features: int) -> np.ndarray:
        """Sum each vector of per-row values over the rows that contain each feature."""
        return self._sums(self._holders, vectors, n_features)

    @cached_property
    def _holders(self) -> RaggedArray:
        offsets = lengths_to_offsets(np.bincount(self.values))
        packed_indices = np.left_shift(self.values, 32, dtype=np.int64)
        packed_indices |= np.arange(len(self), dtype=np.int32).repeat(self.lengths)
        packed_indices.sort()
        return RaggedArray(packed_indices.astype(np.int32), offsets)

    def _sums(
        self, groups: RaggedArray, vectors: Sequence[np.ndarray], size: int
    ) -> np.ndarray:
        sums = np.zeros((len(vectors), size))
        nonempty_groups = np.flatnonzero(groups.lengths > 0)
        offsets = np.append(groups.offsets[nonempty_groups], groups.offsets[-1])
        nonzero = [
            (total, vector.astype(float))
            for total, vector in zip(sums, vectors)
            if vector.any()
        ]

        def sum_batch(row_range: tuple[int, int]) -> None:
            start, end = row_range
            indices = groups.values[offsets[start] : offsets[end]].astype(np.intp)
            group_starts = offsets[start:end] - offsets[start]
            for total, vector in nonzero:
                total[nonempty_groups[start:end]] = np.add.reduceat(
                    vector.take(indices), group_starts
                )

        with ThreadPoolExecutor(self.threads) as pool:
            list(pool.map(sum_batch, batch_row_ranges(offsets, _CELLS_PER_BATCH)))
        return sums


# A BatchStatistic maps rows and their labels to arrays; a SampleAggregator sums one over all rows of a sample.
BatchStatistic = Callable[[FeatureSets, np.ndarray], list[np.ndarray]]
SampleAggregator = Callable[[BatchStatistic], list[np.ndarray]]


@dataclass(frozen=True)
class FactorizationMachine:
    """A model whose log-odds sum a bias, each active feature's weight, and each pair's dot product of factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: RaggedArray) -> np.ndarray:
        """Return the probability of class 1 for each set of feature indices."""
        return self._forward(FeatureSets.of(rows))[0]

    def gradients(
        self, rows: RaggedArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted log loss with respect to the bias, weights and factors."""
        rows = FeatureSets.of(rows)
        probabilities, factor_sums = self._forward(rows)
        errors = sample_weights * (probabilities - labels)
        grads = rows.by_feature([errors, *(errors * factor_sums)], len(self.weights))
        grads[1:] -= self.factors * grads[0]
        return [errors.sum(keepdims=True), grads[0], grads[1:]]

    def _forward(self, rows: FeatureSets) -> tuple[np.ndarray, np.ndarray]:
        linear_terms = (
            self.weights - np.einsum("ij,ij->j", self.factors, self.factors) / 2
        )
        sums = rows.by_row([linear_terms, *self.factors])
        logits = self.bias + sums[0] + (sums[1:] ** 2).sum(axis=0) / 2
        return np.exp(-np.logaddexp(0, -logits)), sums[1:]


def fit_factorization_machine(
    aggregate: SampleAggregator, n_features: int, params: FactorizationMachineParams
) -> FactorizationMachine:
    """Minimise the regularised log loss with proximal Adam, using balanced class weights.

    If either class is absent, return a constant model that predicts the smoothed proportion of class 1.
    """

    def compute_counts(rows: FeatureSets, labels: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(labels, minlength=2),
            *rows.by_feature([1 - labels, labels, rows.lengths], n_features),
        ]

    class_counts, *feature_counts, row_lengths = aggregate(compute_counts)
    if not class_counts.all():
        bias = np.log((class_counts[1:] + 1) / (class_counts[0] + 1))
        return FactorizationMachine(
            bias, np.zeros(n_features), np.zeros((0, n_features))
        )

    factors = (
        np.random.default_rng(params.seed)
        .normal(0, 0.01, (params.rank, n_features))
        .astype(np.float32)
    )
    model = FactorizationMachine(np.zeros(1), np.zeros(n_features, np.float32), factors)
    coefs = model.bias, model.weights, *model.factors
    first_moments, second_moments = (
        [np.zeros_like(coef) for coef in coefs] for _ in range(2)
    )
    class_weights = class_counts.sum() / 2 / class_counts
    evidence = np.maximum(
        _log_likelihood_gain(np.array(feature_counts), class_counts[:, None])
        - np.log(class_counts.sum()) / 2,
        0,
    )
    doc_freq = np.maximum(sum(feature_counts), 1)
    row_lengths = np.maximum(row_lengths / doc_freq, 1)
    penalty_scale = 1 + row_lengths / doc_freq
    weight_l1, damping = np.float32(
        [params.weight_penalty / (1 + evidence) ** 2, np.sqrt(row_lengths)]
    )
    max_factor_l1, factor_rates = np.float32(
        [
            params.factor_sparsity * np.sqrt(penalty_scale),
            params.factor_rate / penalty_scale,
        ]
    )

    def apply_adam_step(
        step: int,
        coef: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
        grad: np.ndarray,
        config: tuple,
    ):
        learning_rate, damping, l1_penalty, l2_penalty = config
        if not (coef.any() or grad.any()):
            return
        grad = grad.astype(coef.dtype)
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SMOOTHING) * (grad**2 - second_moment)
        decay = min(1, 2 - 2 * (step - 1) / params.steps)
        step_size = (
            decay
            * learning_rate
            / (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + damping)
        )
        coef -= step_size * first_moment / (1 - _MOMENTUM**step)
        coef /= 1 + step_size * l2_penalty
        np.copysign(
            np.maximum(np.abs(coef) - step_size * l1_penalty, 0), coef, out=coef
        )

    with ThreadPoolExecutor(len(coefs)) as pool:
        for step in range(1, params.steps + 1):
            bias, weights, factors = aggregate(
                lambda rows, labels: model.gradients(
                    rows, labels, class_weights[labels]
                )
            )
            factor_l1 = max_factor_l1 * min(1, 2 * step / params.steps)
            configs = [
                (params.weight_rate, 1, 0, 0),
                (params.weight_rate, damping, weight_l1, 0),
            ]
            configs += [
                (factor_rates, 1, factor_l1, params.factor_penalty)
            ] * params.rank
            list(
                pool.map(
                    partial(apply_adam_step, step),
                    coefs,
                    first_moments,
                    second_moments,
                    (bias, weights, *factors),
                    configs,
                )
            )
    return model


def _log_likelihood_gain(
    feature_counts: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return each feature's univariate gain in label log likelihood, given its row count in each class."""

    def log_likelihood(counts: np.ndarray) -> np.ndarray:
        return (
            counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
        ).sum(axis=0)

    return (
        log_likelihood(feature_counts)
        + log_likelihood(class_counts - feature_counts)
        - log_likelihood(class_counts)
    )
