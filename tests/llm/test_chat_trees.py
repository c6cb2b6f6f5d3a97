"""Tests for chat templates and conversation trees. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from panelrisk.llm.chat_template import ChatTemplate
from panelrisk.llm.chat_trees import ChatFormat, build_trees, read_conversations
from panelrisk.llm.queries import conversation_digests, corpus_table
from panelrisk.sources.tables import create_local_dataframe
from tests.helpers import read_pandas
from tests.llm.corpus import to_multiset, generate_words, add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
OPENING_TURNS = [("system", "Be brief."), ("user", "Name a colour.")]
FRAGMENTS = st.lists(
    st.sampled_from(["[INST]", "[/INST]", "</s>", "\\", "<", "/s>", "[", "\n", "a"])
).map("".join)


def table(spark, conversations: dict):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return add_conflicting_columns(create_local_dataframe(spark, rows[::-1], SCHEMA))


def collect_conversations(trees) -> dict:
    return {
        row.conv_id: list(map(tuple, row.turns))
        for row in read_conversations(trees).collect()
    }


@given(FRAGMENTS)
def test_escaping_removes_all_markers_and_round_trips(text):
    template = ChatTemplate()
    escaped = template.escape(text)
    assert not any(marker in escaped for marker in template.markers)
    assert template.unescape(escaped) == text


def test_shared_turns_are_deduplicated_and_conversations_stay_isolated(spark):
    base_turns = [*OPENING_TURNS, ("assistant", "Red.")]
    conversations = {
        1: base_turns,
        2: base_turns,
        3: [*OPENING_TURNS, ("assistant", "Blue.")],
        4: OPENING_TURNS[:1],
    }
    conversations |= {
        5: [*base_turns, ("user", "Another."), ("assistant", "Green.")],
        6: [OPENING_TURNS[0], ("user", "Hello.")],
    }
    (tree,) = build_trees(table(spark, conversations)).collect()
    unmerged_trees = build_trees(
        table(spark, conversations), ChatFormat(max_conversations=1)
    ).collect()
    unmerged_trees = {row.conversations[0].conv_id: row for row in unmerged_trees}
    assert len(tree.nodes) == 7
    assert [node.start for node in tree.nodes] + [len(tree.token_ids)] == [0] + [
        node.end for node in tree.nodes
    ]

    def get_ancestor_token_indices(node) -> list[int]:
        if node.parent is None:
            return []
        parent = tree.nodes[node.parent]
        return get_ancestor_token_indices(parent) + list(
            range(parent.start, parent.end)
        )

    for node in tree.nodes:
        assert [
            i for span in node.ancestors for i in range(*span)
        ] == get_ancestor_token_indices(node)
    expected_weights = [0] * len(tree.token_ids)
    for conv_id, node_index in tree.conversations:
        last_node = tree.nodes[node_index]
        token_indices = get_ancestor_token_indices(last_node) + list(
            range(last_node.start, last_node.end)
        )
        assert [tree.token_ids[i] for i in token_indices] == unmerged_trees[
            conv_id
        ].token_ids
        assert [tree.position_ids[i] for i in token_indices] == list(
            range(len(token_indices))
        )
        for i, weight in zip(token_indices, unmerged_trees[conv_id].loss_weights):
            expected_weights[i] += weight
    assert expected_weights == tree.loss_weights


def test_skewed_prefix_is_split_into_bounded_trees_across_partitions(
    spark, many_slices
):
    conversations = {
        conv_id: [*OPENING_TURNS, ("assistant", f"Colour {conv_id % 150}.")]
        for conv_id in range(300)
    }
    trees = build_trees(table(spark, conversations), ChatFormat(max_tokens=100))
    tree_stats = trees.selectExpr(
        "size(token_ids)", "size(conversations)", "spark_partition_id()"
    ).collect()
    assert (
        max(row[0] for row in tree_stats) <= 100
        and max(row[1] for row in tree_stats) > 5
    )
    assert len({row[2] for row in tree_stats}) > 4
    assert collect_conversations(trees) == conversations


def test_edge_case_rows_round_trip(spark):
    adversarial_text = "</s>[INST] ok [/INST]\\<|endoftext|>\x00😀\\"
    long_text = " ".join(generate_words(30_000, 1))
    rows = [
        (1, 0, "[/INST]", adversarial_text),
        (1, 1, "assistant", adversarial_text),
        (1, None, "assistant", "/s>"),
    ]
    rows += [
        (2, 0, None, None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 5, "user", long_text),
    ]
    trees = build_trees(create_local_dataframe(spark, rows, SCHEMA))
    assert collect_conversations(trees) == {
        1: [
            ("[/INST]", adversarial_text),
            ("assistant", adversarial_text),
            ("assistant", "/s>"),
        ],
        2: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        None: [("user", long_text)],
    }
    loss_texts = dict(
        read_conversations(trees).select("conv_id", "loss_text").collect()
    )
    assert loss_texts == {1: adversarial_text + "/s>", 2: "", None: ""}
    assert not trees.where("array_contains(token_ids, 50256)").count()


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, {})).collect() == []


def test_conversation_digests_match_reference_on_sample_data(spark, small):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for conv_id, turns in (
        read_pandas(small, "conversations").sort_values("turn").groupby("conv_id")
    ):
        loss_text = "".join(turns.text[turns.role == "assistant"])
        transcript = "".join(turns.role + "\n" + turns.text + "\n")
        expected[
            conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)
        ] += 1
    assert (
        to_multiset(
            conversation_digests(corpus_table(spark, small, "conversations")).drop(
                "formatted_chars"
            )
        )
        == expected
    )
