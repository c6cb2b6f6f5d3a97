from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from panelrisk.llm.cover_tree import CoverTree, DualTreeSearch
from panelrisk.llm.search import quantize, top_inner_products
from panelrisk.sources.tables import create_local_dataframe
from tests.llm.corpus import to_multiset, add_conflicting_columns


def make_clustered_points(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).integers(-1000, 1000, (30, 8))
    return centres[rng.integers(0, 30, count)] + rng.integers(-20, 20, (count, 8))


def run_search(queries: np.ndarray, points: np.ndarray, k: int) -> DualTreeSearch:
    search = DualTreeSearch(CoverTree.build(np.arange(len(queries)), queries), k)
    for ids in np.array_split(np.arange(len(points))[::-1], 2):
        search.search(CoverTree.build(ids, points[ids]))
    for query_id, top_ids in zip(search.queries.ids, search.ids):
        assert (
            top_ids.tolist()
            == np.argsort(-(points @ queries[query_id]), kind="stable")[:k].tolist()
        )
    return search


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(np.arange(500), make_clustered_points(500, 1))
    assert sorted(tree.ids) == list(range(500))
    for node, (start, end) in enumerate(zip(tree.starts, tree.ends)):
        assert (
            np.linalg.norm(tree.points[start:end] - tree.points[start], axis=1).max()
            <= tree.radii[node]
        )
        children = np.arange(tree.children[node], tree.children[node + 1])
        if end - start > 1:
            assert [*tree.starts[children], end] == [start, *tree.ends[children]]
            centres = tree.points[tree.starts[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                ~np.eye(len(children), dtype=bool)
            ]
            assert distances.min() > tree.radii[children].max()


def test_search_prunes_most_pairs_on_clustered_data():
    assert (
        run_search(
            make_clustered_points(200, 1), make_clustered_points(3000, 2), 10
        ).products
        < 0.25 * 200 * 3000
    )


@pytest.mark.parametrize(
    ("span", "width"), [(1, 2), (3, 3), (50, 1), (1000, 32), (10**9, 4)]
)
def test_search_is_exact_with_ties_duplicates_and_large_values(span, width):
    rng = np.random.default_rng(span)
    run_search(
        rng.integers(-span, span + 1, (60, width)),
        rng.integers(-span, span + 1, (400, width)),
        7,
    )


def test_blockwise_search_handles_invalid_and_duplicate_rows(spark, at_scale):
    valid = dict(enumerate(make_clustered_points(300, 3).tolist())) | dict.fromkeys(
        range(300, 450), [500] * 8
    )
    valid |= {-10: [], -20: [9, 9]}
    invalid = [
        (None, [1e4] * 8),
        (500, None),
        (510, [None, 1e4]),
        (520, [math.nan]),
        (530, [math.inf]),
        (540, [1e30]),
    ]
    rows = [*valid.items(), *invalid, (550, [1e12]), (0, valid[0]), (-20, [1, 1])]
    vectors = add_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    vectors = vectors.withColumn("embedding", quantize("embedding", 1))

    expected = Counter()
    for query in (key for key in valid if key % 10 == 0):
        scores = sorted(
            (-sum(a * b for a, b in zip(valid[query], valid[key])), key)
            for key in valid
            if key != query
        )
        expected.update(
            (query, rank, key, -score)
            for rank, (score, key) in enumerate(scores[:5], 1)
        )
    actual = top_inner_products(
        vectors.where("vec_id % 10 = 0"), vectors, 5, block_rows=20, trees_per_task=5
    )
    assert to_multiset(actual) == expected


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors = create_local_dataframe(
        spark, [(1, [0.5]), (2, [-1.5])], "vec_id long, embedding array<float>"
    )
    actual = top_inner_products(
        vectors.where("vec_id = 2"), vectors, skip_own_id=False, block_rows=1
    )
    assert to_multiset(actual) == Counter([(2, 1, 2, 2.25), (2, 2, 1, -0.75)])
    assert top_inner_products(vectors, vectors.limit(0)).collect() == []
    assert top_inner_products(vectors.limit(0), vectors).collect() == []
