"""Pack conversations into prefix trees so that shared leading turns are tokenized and stored once.

Sorting conversations by their turns puts them in depth-first order. Range partitions of that order are processed
independently, so a very common prefix does not cause skew. When a tree would exceed the maximum sequence length, it
is emitted and a new tree is started, repeating the shared prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelrisk.llm.arrays import concat_ranges
from panelrisk.llm.chat_template import ChatTemplate
from panelrisk.llm.tokenizer import SharedTokenizer

Turn = tuple[str, str]

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_PER_TOKEN_COLUMNS = ("token_ids", "position_ids", "loss_weights")
_TREE_SCHEMA = pa.schema(
    [(name, pa.list_(pa.int32())) for name in _PER_TOKEN_COLUMNS]
    + [
        (
            "nodes",
            pa.list_(
                pa.struct(
                    [
                        *_SPAN_FIELDS,
                        ("parent", pa.int32()),
                        ("ancestors", pa.list_(pa.struct(_SPAN_FIELDS))),
                    ]
                )
            ),
        ),
        (
            "conversations",
            pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])),
        ),
    ]
)
_CONVERSATION_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_text", pa.string()),
    ]
)
_BATCH_ROWS = 64


@dataclass(frozen=True)
class ChatFormat:
    """Configuration for the chat template, byte-level tokenizer and per-tree token and conversation limits.

    The template's three markers are appended to the tokenizer's vocabulary as special tokens.
    """

    template: ChatTemplate = ChatTemplate()
    tokenizer_path: str | None = None
    max_tokens: int = 32_768
    max_conversations: int = 4096


def build_trees(
    turns_df: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Merge turns (``conv_id``, ``turn``, ``role``, ``text``) into prefix trees, one training sequence per row.

    - ``token_ids``: the tokens of all nodes in depth-first order. Each node is one turn.
    - ``position_ids``: each token's position within the conversations that contain it.
    - ``loss_weights``: for text tokens of the trained role, the number of conversations sharing them; otherwise 0.
    - ``nodes``: each node's token span (``start``, ``end``), its ``parent``, and its ``ancestors`` as merged spans.
      A token attends to the ancestor spans and causally within its own node.
    - ``conversations``: each ``conv_id`` with its last ``node``.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows become repeated turns. A null
    role or text is treated as empty, and rows with a null id form one conversation. Conversations longer than
    ``max_tokens`` produce oversized trees and are never truncated. Extra columns are ignored, and empty input returns
    an empty result.
    """
    tokenizer = _lossless_tokenizer(turns_df.sparkSession, chat_format)
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    nested_df = turns_df.select(
        col("conv_id").cast("long"),
        struct(isnull("turn"), "turn", role, text).alias("row"),
    )
    sorted_df = (
        nested_df.groupBy("conv_id")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .withColumn("path", transform("rows", lambda row: xxhash64(row.role, row.text)))
        .select("conv_id", "path", "rows.role", "rows.text")
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = None
        for row in _iter_rows(batches):
            tree = tree or _Tree(
                _TurnCodec(tokenizer, chat_format.template), chat_format
            )
            conv_id = row["conv_id"].as_py()
            turns = list(zip(row["role"].as_py(), row["text"].as_py()))
            if not tree.add(conv_id, turns):
                yield tree.as_row()
                tree = _Tree(tree.codec, chat_format)
                tree.add(conv_id, turns)
        if tree:
            yield tree.as_row()

    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(pack_partition(batches), _TREE_SCHEMA),
        from_arrow_schema(_TREE_SCHEMA),
    )


def read_conversations(
    trees_df: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last node attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` (``role``, ``text``), and the unescaped ``loss_text``.
    """
    tokenizer = _lossless_tokenizer(trees_df.sparkSession, chat_format)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codec = None
        for tree in _iter_rows(batches):
            codec = codec or _TurnCodec(tokenizer, chat_format.template)
            tokens, positions, weights = (
                tree[name].values.to_numpy() for name in _PER_TOKEN_COLUMNS
            )
            for conversation in tree["conversations"].as_py():
                last_node = tree["nodes"][conversation["node"]].as_py()
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*last_node["ancestors"], last_node)
                    ]
                )
                if not np.array_equal(positions[indices], np.arange(len(indices))):
                    raise ValueError(
                        f"the positions of conversation {conversation['conv_id']} are not consecutive"
                    )
                formatted = codec.decode(tokens[indices])
                yield {
                    "conv_id": conversation["conv_id"],
                    "formatted": formatted,
                    "turns": chat_format.template.parse(formatted),
                    "loss_text": chat_format.template.unescape(
                        codec.decode(tokens[indices[weights[indices] > 0]])
                    ),
                }

    return trees_df.select(_TREE_SCHEMA.names).mapInArrow(
        lambda batches: _to_record_batches(
            unpack_partition(batches), _CONVERSATION_SCHEMA
        ),
        from_arrow_schema(_CONVERSATION_SCHEMA),
    )


def _lossless_tokenizer(
    spark: SparkSession, chat_format: ChatFormat
) -> SharedTokenizer:
    tokenizer = SharedTokenizer(spark, chat_format.tokenizer_path)
    if not tokenizer.is_lossless:
        raise ValueError(
            "conversations need a byte-level tokenizer that does not normalise its text"
        )
    return tokenizer


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _BATCH_ROWS)
    )


class _TurnCodec:
    """Encodes turns as token ids and decodes token ids to formatted text."""

    def __init__(self, tokenizer: SharedTokenizer, template: ChatTemplate) -> None:
        self._template = replace(
            template, reserved=template.reserved + tokenizer.special_strings
        )
        self._tokenizer = tokenizer.load()
        self._tokenizer.add_special_tokens(list(template.markers))
        self._markers = [
            self._tokenizer.token_to_id(marker) for marker in template.markers
        ]

    def encode(self, turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a turn."""
        escaped = [self._template.escape(part) for part in turn]
        role_ids, text_ids = (
            part.ids
            for part in self._tokenizer.encode_batch_fast(
                escaped, add_special_tokens=False
            )
        )
        tokens = np.array(
            [
                self._markers[0],
                *role_ids,
                self._markers[1],
                *text_ids,
                self._markers[2],
            ],
            np.int32,
        )
        loss_mask = np.zeros(len(tokens), np.int32)
        loss_mask[len(role_ids) + 2 : -1] = turn[0] == self._template.trained_role
        return tokens, loss_mask

    def decode(self, tokens: np.ndarray) -> str:
        """Decode token ids to text, keeping special tokens."""
        return self._tokenizer.decode(tokens.tolist(), skip_special_tokens=False)


@dataclass
class _Node:
    turn: Turn
    tokens: np.ndarray
    trained: np.ndarray
    start: int
    parent: int | None
    ancestors: list[tuple[int, int]]
    visits: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.tokens)

    def with_ancestors(self) -> list[tuple[int, int]]:
        """Return the merged token spans of this node and its ancestors, which its children attend to."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    """A prefix tree built from conversations in depth-first order, branching only from the most recent path."""

    codec: _TurnCodec
    chat: ChatFormat
    nodes: list[_Node] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)

    def add(self, conv_id: int | None, turns: list[Turn]) -> bool:
        """Add a conversation, or return False if it shares no prefix or does not fit. An empty tree always accepts."""
        prefix_len = 0
        while (
            prefix_len < min(len(self.path), len(turns))
            and self.nodes[self.path[prefix_len]].turn == turns[prefix_len]
        ):
            prefix_len += 1
        if self.nodes and (
            not prefix_len or len(self.conversations) >= self.chat.max_conversations
        ):
            return False
        encoded = [self.codec.encode(turn) for turn in turns[prefix_len:]]
        num_tokens = self.nodes[-1].end if self.nodes else 0
        if (
            num_tokens
            and encoded
            and num_tokens + sum(len(tokens) for tokens, _ in encoded)
            > self.chat.max_tokens
        ):
            return False

        del self.path[prefix_len:]
        for turn, (tokens, loss_mask) in zip(turns[prefix_len:], encoded):
            parent = self.path[-1] if self.path else None
            ancestors = self.nodes[parent].with_ancestors() if self.path else []
            self.path.append(len(self.nodes))
            self.nodes.append(
                _Node(turn, tokens, loss_mask, num_tokens, parent, ancestors)
            )
            num_tokens += len(tokens)
        for node_idx in self.path:
            self.nodes[node_idx].visits += 1
        self.conversations.append((conv_id, self.path[-1]))
        return True

    def as_row(self) -> dict:
        """Flatten the tree into one training sequence matching ``_TREE_SCHEMA``."""
        start_positions = np.array(
            [sum(end - start for start, end in node.ancestors) for node in self.nodes]
        )
        return {
            "token_ids": np.concatenate([node.tokens for node in self.nodes]),
            "position_ids": concat_ranges(
                start_positions, np.array([len(node.tokens) for node in self.nodes])
            ).astype(np.int32),
            "loss_weights": np.concatenate(
                [node.trained * node.visits for node in self.nodes]
            ),
            "nodes": [
                (node.start, node.end, node.parent, node.ancestors)
                for node in self.nodes
            ],
            "conversations": self.conversations,
        }
