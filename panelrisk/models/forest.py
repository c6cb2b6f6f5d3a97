"""A fitted ensemble of binary trees whose leaf values sum to the log-odds of default."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

LEAF = -1

# ``feature`` is an index into ``Forest.features``, or LEAF. ``left`` is the index of the left child, which is
# stored after its parent and immediately before the right child. ``gain`` is normalized by ``cover``.
NODE = np.dtype(
    [
        ("node_id", "i8"),
        ("tree_no", "i4"),
        ("depth", "i4"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("left", "i8"),
        ("value", "f8"),
        ("cover", "f8"),
        ("gain", "f8"),
    ]
)

# Traverse rows in small batches so that the node indices for all trees fit in the CPU cache.
_POSITIONS_PER_STEP = 2**14


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic function."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return the values at indices known to be valid. Skipping NumPy's bounds check more than halves the cost."""
    return values.take(indices, axis, mode="wrap")


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble stored as a flat node array, ordered by tree. Rows go left when ``value <= threshold``."""

    features: tuple[str, ...]
    nodes: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        """Indices of the root nodes, in boosting order."""
        return np.flatnonzero(self.nodes["depth"] == 0)

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.nodes["feature"] == LEAF

    @property
    def depth(self) -> int:
        """The number of splits on the longest root-to-leaf path."""
        return int(self.nodes["depth"].max())

    def splits_at(self, depth: int) -> np.ndarray:
        """Return the indices of the internal nodes at the given depth."""
        return np.flatnonzero((self.nodes["depth"] == depth) & ~self.is_leaf)

    def first_trees(self, last_tree_no: int) -> Forest:
        """Return the ensemble truncated after tree ``last_tree_no``."""
        return replace(self, nodes=self.nodes[self.nodes["tree_no"] <= last_tree_no])

    def with_values(self, values: np.ndarray) -> Forest:
        """Return a copy with the same splits and new leaf values, indexed by node."""
        nodes = self.nodes.copy()
        nodes["value"] = values
        return replace(self, nodes=nodes)

    def sum_upward(self, leaf_values: np.ndarray) -> np.ndarray:
        """Aggregate ``leaf_values`` (indexed by node) bottom-up, setting each parent to the sum of its children."""
        totals = leaf_values.copy()
        for depth in reversed(range(self.depth)):
            splits = self.splits_at(depth)
            left = self.nodes["left"][splits]
            totals[splits] = totals[left] + totals[left + 1]
        return totals

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``x`` in each tree. NaN is treated as missing."""
        return np.concatenate([leaf_indices.T for leaf_indices in self._route(x)])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Return each row's margin, the sum of its leaf values across all trees."""
        return self.staged_log_odds(x, [self.nodes["tree_no"].max()])[:, 0]

    def staged_log_odds(
        self, x: np.ndarray, last_tree_nos: Sequence[int]
    ) -> np.ndarray:
        """Return each row's cumulative margin after each tree in ``last_tree_nos``."""
        tree_counts = np.searchsorted(
            self.nodes["tree_no"][self.roots], last_tree_nos, side="right"
        )
        values = np.ascontiguousarray(self.nodes["value"])
        margins = [
            gather(values, leaf_indices).cumsum(axis=0)[tree_counts - 1].T
            for leaf_indices in self._route(x)
        ]
        return np.where(tree_counts > 0, np.concatenate(margins), 0.0)

    def _route(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf indices for each batch of rows, with shape (trees, rows)."""
        nodes = self.nodes
        is_leaf = self.is_leaf
        roots = self.roots
        depth = self.depth
        # Store each feature twice, with missing values filled as -inf and +inf. Leaves point to themselves.
        is_missing = np.isnan(x)
        x_filled = np.hstack(
            [np.where(is_missing, -np.inf, x), np.where(is_missing, np.inf, x)]
        )
        column = np.where(
            is_leaf, 0, nodes["feature"] + x.shape[1] * ~nodes["missing_left"]
        )
        threshold = np.where(is_leaf, np.inf, nodes["threshold"])
        left = np.where(is_leaf, np.arange(len(nodes)), nodes["left"])

        batch_size = max(1, _POSITIONS_PER_STEP // len(roots))
        for start in range(0, max(len(x), 1), batch_size):
            batch = x_filled[start : start + batch_size]
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            node_indices = np.repeat(roots[:, None], len(batch), axis=1)
            for _ in range(depth):
                node_indices = gather(left, node_indices) + (
                    gather(batch, gather(column, node_indices) + row_offsets)
                    > gather(threshold, node_indices)
                )
            yield node_indices
