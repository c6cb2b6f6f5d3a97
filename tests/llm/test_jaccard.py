from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from panelrisk.llm.components import connected_components
from panelrisk.llm.jaccard import (
    JaccardJoinParams,
    drop_near_duplicates,
    find_similar_documents,
)
from panelrisk.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    generate_words,
)


def brute_force_jaccard_join(rows: list[tuple], params: JaccardJoinParams) -> Counter:
    n, shingle_sets = params.shingle_words, []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            }
        )
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= params.percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited = frontier = {i}
        while frontier := {k for j in frontier for k in neighbors[j]} - visited:
            visited = visited | frontier
        min_doc_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        result[doc_id, len(shingle_sets[i]), min_doc_id, len(neighbors[i])] += 1
    return result


def make_edge_case_rows() -> list[tuple]:
    base = generate_words(150, 1)
    boilerplate = generate_words(60, 2)
    chain = generate_words(600, 3)
    long_doc = generate_words(30_000, 4)
    texts = [replace_random_words(base, seed % 6, seed) for seed in range(90)]
    texts += [
        boilerplate + generate_words(5 + 3 * seed, 100 + seed) for seed in range(30)
    ]
    texts += [chain[start : start + 100] for start in range(0, 500, 12)]
    texts += [long_doc, replace_random_words(long_doc, 300, 7), long_doc[:15_000]]
    # Variants of two templates: those of the first match each other, those of the second match only the template.
    texts += [generate_words(60, 8) + [f"own{seed}"] for seed in range(20)] + [
        generate_words(64, 9)
    ]
    texts += [
        generate_words(64, template) + [f"own{seed}x{i}" for i in range(15)]
        for seed in range(5)
        for template in (9, 10)
    ]
    # Sets of 40, 30 and 29 shingles: the Jaccard similarity of the first two is exactly at the threshold.
    texts += [generate_words(44, 5)[:size] for size in (44, 34, 33)] + [
        generate_words(44, 6)[:size] for size in (44, 33)
    ]
    texts = [" ".join(words) for words in texts] + [
        None,
        None,
        "",
        " \t",
        "a b",
        "A\nB",
        "a b c",
        "É",
        "é",
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    return rows + [
        rows[0],
        rows[-1],
        (None, texts[3]),
        (None, "alone"),
        (rows[5][0], "another text"),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinParams(),
        JaccardJoinParams(tile_texts=16, tile_tokens=20_000, seeded_orders=4),
    ],
)
def test_clusters_and_neighbor_counts_match_brute_force(spark, at_scale, join):
    rows = make_edge_case_rows()
    assert to_multiset(
        find_similar_documents(documents(spark, rows), join)
    ) == brute_force_jaccard_join(rows, join)


def test_finds_all_similar_pairs_for_short_documents_with_small_vocabulary(spark):
    params = JaccardJoinParams(shingle_words=1, percent=50, tile_texts=32)
    rows = [
        (seed, " ".join(generate_words(1 + seed % 12, seed, vocabulary=30)))
        for seed in range(250)
    ]
    assert to_multiset(
        find_similar_documents(documents(spark, rows), params)
    ) == brute_force_jaccard_join(rows, params)


def test_drop_near_duplicates_keeps_one_unmodified_row_per_cluster(spark):
    words = generate_words(200, 1)
    original = " ".join(words)
    near_dup = " ".join(replace_random_words(words, 2, 1))
    docs = documents(
        spark,
        [
            (4, original),
            (2, near_dup),
            (2, near_dup),
            (None, original),
            (7, None),
            (8, ""),
            (None, "x"),
            (2, "y"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(2, near_dup), (7, None), (8, ""), (None, "x"), (2, "y")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    root_by_node = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert root_by_node == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 200), 100
    )
