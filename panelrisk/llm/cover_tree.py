"""Cover trees over a block of vectors (Beygelzimer et al., 2006) and dual-tree maximum inner product search.

For nodes with centres ``q`` and ``r`` and covering radii ``a`` and ``b``, the inner product of any pair of their points
is at most ``dot(q, r) + a|r| + b|q| + ab`` (Curtin and Ram, 2014).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from panelrisk.llm.arrays import concat_ranges

BASE = 1.3
# Relative tolerance added to radii and bounds so that rounding error never prunes a tie.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree with points in depth-first order and nodes in breadth-first order.

    Node ``i`` covers ``points[starts[i]:ends[i]]``, all within ``radii[i]`` of the first point, its centre. Its
    children are the nodes in ``range(children[i], children[i + 1])``. The first child shares its parent's centre, and
    sibling centres are further apart than any child's radius. Each leaf holds one point.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Build a tree from one or more points. Memory use is quadratic in the number of points."""
        coords = points.astype(float)
        squared_norms = (coords**2).sum(axis=1)
        squared_distances = coords @ (-2 * coords.T)
        squared_distances += squared_norms
        squared_distances += squared_norms[:, None]

        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = []
        children = []
        for start, end in spans:
            children.append(len(spans))
            radii.append(0.0)
            if end - start > 1:
                members = order[start:end]
                distances = np.linalg.norm(coords[members] - coords[members[0]], axis=1)
                radii[-1] = distances.max() * (1 + _TOLERANCE)
                for group in _partition_into_balls(
                    members, distances, squared_distances
                ):
                    order[start : start + len(group)] = group
                    spans.append((start, start := start + len(group)))
        starts, ends = np.array(spans).T
        return cls(
            ids[order],
            points[order],
            starts,
            ends,
            np.array(radii),
            np.array([*children, len(spans)]),
        )

    @classmethod
    def from_row(cls, table: pa.Table, row_idx: int) -> CoverTree:
        """Deserialize a tree from a row written by ``to_row``."""
        arrays = {
            field.name: table[field.name][row_idx].values.to_numpy()
            for field in fields(cls)
        }
        return cls(
            **arrays | {"points": arrays["points"].reshape(len(arrays["ids"]), -1)}
        )

    def to_row(self) -> pa.Table:
        """Serialize the tree to a single-row Arrow table of list columns."""
        return pa.table(
            {field.name: [getattr(self, field.name).ravel()] for field in fields(self)}
        )

    @staticmethod
    def row_schema(element_type: str) -> str:
        """Return the DDL schema for the output of ``to_row``."""
        return (
            f"ids array<long>, points array<{element_type}>, starts array<long>, ends array<long>, "
            "radii array<double>, children array<long>"
        )


def _partition_into_balls(
    members: np.ndarray, distances: np.ndarray, squared_distances: np.ndarray
) -> list[np.ndarray]:
    """Greedily partition points into balls at the next smaller scale, each listing its centre first."""
    if not distances.any():
        return list(members[:, None].copy())
    scale = BASE ** np.floor(np.log(distances.max()) / np.log(BASE) - _TOLERANCE)
    groups = [members[distances <= scale]]
    remaining = members[distances > scale]
    while len(remaining):
        in_ball = squared_distances[remaining[0], remaining] <= scale**2
        in_ball[0] = True
        groups.append(remaining[in_ball])
        remaining = remaining[~in_ball]
    return groups


class DualTreeSearch:
    """Tracks the top ``k`` inner products for each point in a query tree across all data trees searched so far.

    Ties are broken by smallest id. Scores use the points' dtype, so integer scores stay exact.
    """

    def __init__(self, query_tree: CoverTree, k: int) -> None:
        self.queries, self.k = query_tree, k
        self.scores = [np.zeros(0, query_tree.points.dtype)] * len(query_tree.ids)
        self.ids = [np.zeros(0, np.int64)] * len(query_tree.ids)
        self.products = 0
        self._norms = np.linalg.norm(query_tree.points, axis=1)
        self._longest = 0.0
        # Lower bound on each query's kth-best score.
        self._floors = np.full(len(query_tree.ids), -np.inf)

    def search(self, data_tree: CoverTree) -> None:
        """Traverse both trees, expanding the larger-radius nodes and pruning pairs that cannot reach the top ``k``."""
        query_tree = self.queries
        root = np.zeros(1, np.int64)
        centre_norms = np.linalg.norm(data_tree.points, axis=1)[data_tree.starts]
        has_children = data_tree.ends - data_tree.starts > 1
        self._longest = max(self._longest, centre_norms.max())
        stack = [(0, root, None)]
        while stack:
            query_node, nodes, products = stack.pop()
            centre = query_tree.starts[query_node]
            radius = query_tree.radii[query_node]
            norm = self._norms[centre]
            lower_bounds = self._floors[centre : query_tree.ends[query_node]]
            if products is None:
                products = self._score(centre, data_tree, nodes)

            while True:
                if len(self.scores[centre]) == self.k:
                    # The centre's top-k points score at most this much lower for any other query in the node.
                    max_score_drop = (radius + _TOLERANCE * norm) * self._longest
                    np.maximum(
                        lower_bounds,
                        self.scores[centre][-1] - max_score_drop,
                        out=lower_bounds,
                    )
                radii = data_tree.radii[nodes]
                upper_bounds = (
                    products
                    + (radius + _TOLERANCE * norm) * centre_norms[nodes]
                    + radii * (norm + radius)
                )
                is_candidate = upper_bounds >= lower_bounds.min()
                should_expand = is_candidate & (radii >= radius) & has_children[nodes]
                parents = nodes[should_expand]
                parent_products = products[should_expand]
                nodes, products = (
                    nodes[is_candidate & ~should_expand],
                    products[is_candidate & ~should_expand],
                )
                if not len(parents):
                    break
                first_children = data_tree.children[parents]
                siblings = concat_ranges(
                    first_children + 1,
                    data_tree.children[parents + 1] - first_children - 1,
                )
                nodes = np.concatenate([nodes, first_children, siblings])
                products = np.concatenate(
                    [
                        products,
                        parent_products,
                        self._score(centre, data_tree, siblings),
                    ]
                )

            if len(nodes):
                children = range(
                    query_tree.children[query_node], query_tree.children[query_node + 1]
                )
                stack += [
                    (child, nodes, products if child == children.start else None)
                    for child in reversed(children)
                ]

    def _score(
        self, query_idx: int, data_tree: CoverTree, nodes: np.ndarray
    ) -> np.ndarray:
        """Return a query's inner products with previously unscored node centres and update its top ``k``."""
        centres = data_tree.starts[nodes]
        products = (
            data_tree.points.take(centres, axis=0) @ self.queries.points[query_idx]
        )
        self.products += len(products)
        candidates = np.flatnonzero(products >= self._floors[query_idx])
        if len(candidates):
            scores = np.concatenate([self.scores[query_idx], products[candidates]])
            ids = np.concatenate(
                [self.ids[query_idx], data_tree.ids[centres[candidates]]]
            )
            top_k = np.lexsort((ids, -scores))[: self.k]
            self.scores[query_idx], self.ids[query_idx] = scores[top_k], ids[top_k]
        return products
