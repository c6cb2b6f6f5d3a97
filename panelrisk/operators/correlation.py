"""Pearson correlations for all feature pairs, using pairwise-complete observations.

Each task computes partial co-moments with a few matrix products, and these merge without loss of precision (Chan et
al., 1983). The shuffle size depends on the number of features and tasks, not on the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelrisk.functions.columns import constant_array
from panelrisk.models.vectors import as_matrix, as_vectors
from panelrisk.operators.feature_table import FEATURES, FeatureTable

# The correlation is null if either feature's standard deviation over the pair's customers is below this threshold.
LEAST_DEVIATION = 1e-6

_PAIRS_PER_SCAN = 2**20
_ROWS_PER_STEP = 2048
# Count, the two means, the two sums of squared deviations, and the sum of cross-products of deviations.
_MOMENTS = 6
# A sum of squares that shrinks by this factor when centred indicates catastrophic cancellation.
_CANCELLATION = 1e-6


def pairwise_correlations(table: FeatureTable) -> DataFrame:
    """Return the ``correlation`` of each pair with ``feature_a`` < ``feature_b``, or null if it is undefined.

    ``customers`` is the number of customers with a value for both features.
    """
    names = sorted(table.names)
    feature_indices = table.positions(names)
    features_per_scan = max(1, _PAIRS_PER_SCAN // len(names))
    # Every task emits moments for all pairs, so cap the partition count based on the cores to limit the shuffle.
    vectors_df = table.rows.select(FEATURES).coalesce(
        2 * table.rows.sparkSession.sparkContext.defaultParallelism
    )

    def compute_partial_moments(first_slot: int) -> DataFrame:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_STEP):
                    x = as_matrix(batch[FEATURES][start : start + _ROWS_PER_STEP]).take(
                        feature_indices, axis=1
                    )
                    moments = _compute_moments(
                        x, slice(first_slot, first_slot + features_per_scan)
                    )
                    total = moments if total is None else _merge_moments(total, moments)
            for slot in range(0 if total is None else total.shape[1]):
                yield pa.record_batch(
                    {
                        "a": [first_slot + slot],
                        "moments": as_vectors(total[:, slot].reshape(1, -1)),
                    }
                )

        return vectors_df.mapInArrow(
            aggregate_partition, "a long, moments array<double>"
        )

    def compute_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_MOMENTS, len(names)))
        for batch in batches:
            total = reduce(
                _merge_moments,
                as_matrix(batch["moments"].drop_null()).reshape(-1, *total.shape),
                total,
            )
            a = batch["a"][0].as_py()
        count, _, _, sum_sq_a, sum_sq_b, comoment = total[:, a + 1 :]
        is_defined = (count > 1) & (
            np.minimum(sum_sq_a, sum_sq_b) >= LEAST_DEVIATION**2 * (count - 1)
        )
        scale = np.sqrt(np.where(is_defined, [sum_sq_a, sum_sq_b], 1)).prod(axis=0)
        columns = {
            "a": np.full(len(count), a),
            "b": np.arange(a + 1, len(names)),
            "customers": count.astype(np.int64),
        }
        yield pa.record_batch(
            columns
            | {
                "correlation": pa.array(
                    (comoment / scale).clip(-1, 1), mask=~is_defined
                )
            }
        )

    all_features_df = table.rows.sparkSession.range(len(names)).selectExpr(
        "id AS a", "NULL AS moments"
    )
    moments_df = reduce(
        DataFrame.union,
        map(compute_partial_moments, range(0, len(names), features_per_scan)),
    ).union(all_features_df)
    pairs_df = moments_df.groupBy("a").applyInArrow(
        compute_correlations, "a long, b long, customers long, correlation double"
    )
    name_cols = [
        constant_array(names, "string")[col(side).cast("int")].alias(f"feature_{side}")
        for side in "ab"
    ]
    return pairs_df.select(*name_cols, "customers", "correlation")


def _compute_moments(x: np.ndarray, feature_slice: slice) -> np.ndarray:
    """Compute the pairwise moments between each feature in ``feature_slice`` and every feature."""
    is_present = ~np.isnan(x)
    medians = np.nan_to_num(
        np.sort(x, axis=0)[is_present.sum(axis=0) // 2, np.arange(x.shape[1])]
    )
    b = np.where(is_present, x - medians, 0)
    has_b = is_present.astype(float)
    a = b[:, feature_slice]
    has_a = has_b[:, feature_slice]

    count = has_a.T @ has_b
    means = np.array([a.T @ has_b, has_a.T @ b]) / np.maximum(count, 1)
    sum_sq = np.array([(a**2).T @ has_b, has_a.T @ b**2])
    moments = np.array(
        [
            count,
            *means,
            *(sum_sq - count * means**2),
            a.T @ b - count * means[0] * means[1],
        ]
    )

    has_cancellation = (moments[3:5] < _CANCELLATION * sum_sq).any(axis=0)
    for row in np.flatnonzero(has_cancellation.any(axis=1)):
        cols = np.flatnonzero(has_cancellation[row])
        has_both = has_a[:, [row]] * has_b[:, cols]
        dev_a = has_both * (a[:, [row]] - means[0, row, cols])
        dev_b = has_both * (b[:, cols] - means[1, row, cols])
        moments[3:, row, cols] = np.sum([dev_a**2, dev_b**2, dev_a * dev_b], axis=1)
    moments[1] += medians[feature_slice, None]
    moments[2] += medians
    return moments


def _merge_moments(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    count = old[0] + new[0]
    new_weight = new[0] / np.maximum(count, 1)
    mean_deltas = new[1:3] - old[1:3]
    correction = (
        old[0]
        * new_weight
        * np.array([*mean_deltas**2, mean_deltas[0] * mean_deltas[1]])
    )
    return np.array(
        [
            count,
            *(old[1:3] + new_weight * mean_deltas),
            *(old[3:] + new[3:] + correction),
        ]
    )
