"""Exact token counts for documents of any length, computed by encoding overlapping chunks and merging the counts.

A tokenizer splits text into pre-tokens from left to right, statelessly and with limited lookahead, and encodes each
independently. A chunk that is aligned with the full-text tokenization therefore stays aligned until just before its
end, and the next chunk is aligned from any pre-token boundary the two share. The first chunk starts aligned. If two
adjacent chunks share no boundary, the document is retried with a larger overlap, eventually as a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    bool_and,
    col,
    explode,
    first,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    sequence,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding

from panelrisk.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    split_batches,
    batch_row_ranges,
)
from panelrisk.llm.frames import DOCUMENT_KEY, keyed_documents, checkpoint_and_release
from panelrisk.llm.tokenizer import SharedTokenizer

WIDENING_FACTOR = 8
_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "doc_id", "n_bytes"]
_CHUNK_POSITION_FIELDS = [
    (name, pa.int64()) for name in (*_DOCUMENT_COLUMNS, "start")
] + [("is_last", pa.bool_())]
_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_SCHEMA = pa.schema([*_CHUNK_POSITION_FIELDS, ("text", pa.string())])
_ENCODED_SCHEMA = pa.schema(
    [
        *_CHUNK_POSITION_FIELDS,
        ("tokens", pa.int64()),
        ("head", _BOUNDARY_MAP_TYPE),
        ("tail", _BOUNDARY_MAP_TYPE),
    ]
)
_PATTERN_LOOKAHEAD = 4
_ENCODE_BYTES = 1 << 16


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count the tokens in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_chunks`` and ``overlap``.

    Counts match encoding the full text without adding special tokens; a special string in the text counts as one
    token. Long texts are split into chunks distributed across the cluster, each extending ``overlap`` characters into
    the adjacent chunks. Texts that fit in one chunk need no merging and report an overlap of 0.

    Null and empty texts have zero bytes and tokens. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must be at least one character long")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    docs = keyed_documents(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    is_long = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)

    count_dfs = [_count_single_chunks(docs.where(~is_long), tokenizer)]
    pending_df = docs.where(is_long)
    overlap = overlap_chars
    while True:
        chunks = _split_into_chunks(pending_df, max(chunk_chars, 2 * overlap), overlap)
        merged_df = checkpoint_and_release(
            _merge_chunk_counts(_encode_chunks(chunks, tokenizer, overlap))
        )
        aligned_df = merged_df.where("aligned").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        count_dfs.append(
            aligned_df.select("doc_id", "n_bytes", "n_tokens", "n_chunks", lit(overlap))
        )
        unaligned_df = merged_df.where(~col("aligned"))
        if not unaligned_df.count():
            return reduce(DataFrame.union, count_dfs)
        pending_df = docs.where(is_long).join(unaligned_df, DOCUMENT_KEY, "semi")
        overlap = overlap * WIDENING_FACTOR


def _split_into_chunks(docs: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            chunks = []
            for doc in batch.to_pylist():
                text = doc["text"]
                for offset in range(0, max(len(text) - overlap, 1), chunk_chars):
                    start = max(offset - overlap, 0)
                    end = offset + chunk_chars + overlap
                    chunks.append(
                        doc
                        | {
                            "start": start,
                            "is_last": end >= len(text),
                            "text": text[start:end],
                        }
                    )
            yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)

    return docs.mapInArrow(
        split_documents, from_arrow_schema(_CHUNK_SCHEMA)
    ).repartition(*DOCUMENT_KEY, "start")


def _encode_chunks(
    chunks: DataFrame, tokenizer: SharedTokenizer, overlap: int
) -> DataFrame:
    """Count each chunk's ``tokens`` and map its stable ``head`` and ``tail`` boundaries to preceding token counts."""
    unstable_chars = (
        max(map(len, tokenizer.special_strings), default=0) + _PATTERN_LOOKAHEAD
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text"):
            encoder = encoder or tokenizer.load()
            rows = batch.to_pylist()
            for chunk in rows:
                encoding = encoder.encode(chunk["text"], add_special_tokens=False)
                n_chars = len(chunk["text"])
                offsets, counts = _stable_boundaries(encoding, n_chars - unstable_chars)
                chunk["tokens"] = len(encoding)
                for side, mask in (
                    ("head", offsets < 2 * overlap),
                    ("tail", offsets >= n_chars - 2 * overlap),
                ):
                    chunk[side] = list(
                        zip(
                            (chunk["start"] + offsets[mask]).tolist(),
                            counts[mask].tolist(),
                        )
                    )
            yield pa.RecordBatch.from_pylist(rows, _ENCODED_SCHEMA)

    return chunks.mapInArrow(encode_batches, from_arrow_schema(_ENCODED_SCHEMA))


def _stable_boundaries(
    encoding: Encoding, max_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return character offsets and token indices of the pre-tokens ending by ``max_offset``, excluding the first."""
    starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    is_boundary = (
        (np.diff(encoding.word_ids) != 0)
        & (starts[1:] >= ends[:-1])
        & (starts[1:] > starts[:-1])
    )
    token_indices = np.flatnonzero(is_boundary & (starts[1:] <= max_offset))[:-1] + 1
    return starts[token_indices], token_indices


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Merge chunk token counts per document. The total is valid only if all adjacent chunks are ``aligned``."""
    agg_exprs = [
        first(name).alias(name) for name in ("is_last", "tokens", "head", "tail")
    ]
    chunks = encoded.groupBy(*_DOCUMENT_COLUMNS, "start").agg(
        F.count("*").alias("copies"), *agg_exprs
    )
    chunks = chunks.withColumn(
        "next_head",
        lead("head").over(Window.partitionBy(*DOCUMENT_KEY).orderBy("start")),
    )
    boundary = array_max(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    tokens = when(col("is_last"), col("tokens")).otherwise(net_tokens)
    return chunks.groupBy(*_DOCUMENT_COLUMNS, "copies").agg(
        F.sum(tokens).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        bool_and(tokens.isNotNull()).alias("aligned"),
    )


def _count_single_chunks(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TokenCounter(tokenizer)
        for batch in split_batches(batches, "text", 1 << 22):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counter.count(batch["text"]))
            )

    counts = docs.select("doc_id", "n_bytes", "text").mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumns(
        {"n_chunks": lit(1).cast("long"), "overlap": lit(0).cast("long")}
    )


class _TokenCounter:
    """Token counter that skips offset tracking.

    If no token can span a word and the following space, counts are cached per word within each task.
    """

    _REMEMBERED_WORDS = 600_000
    _REMEMBERED_BYTES = 48

    def __init__(self, tokenizer: SharedTokenizer) -> None:
        self._encoder = tokenizer.load()
        self._by_word = tokenizer.splits_before_spaces
        self._known: dict[bytes, int] = {}

    def count(self, column: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = RaggedArray.of_bytes(column)
        data = texts.values
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._by_word:
            # Visible ASCII characters and U+00C0 to U+07FF are guaranteed not to be whitespace.
            is_non_space = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
                (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            )
            is_boundary[2:-1] = is_non_space & (data[2:] == ord(" "))
        is_boundary[texts.offsets] = True
        words = RaggedArray(data, is_boundary.nonzero()[0])
        encoded = words.to_bytes().dictionary_encode()
        counts = self._count_distinct(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]
        return np.diff(
            lengths_to_offsets(counts)[words.offsets.searchsorted(texts.offsets)]
        )

    def _count_distinct(self, words: np.ndarray) -> np.ndarray:
        counts = np.array([self._known.get(word, -1) for word in words], np.int64)
        misses = np.flatnonzero(counts < 0)
        sizes = np.array([len(word) for word in words[misses]], np.int64)
        for start, end in batch_row_ranges(lengths_to_offsets(sizes), _ENCODE_BYTES):
            texts = [word.decode() for word in words[misses[start:end]]]
            counts[misses[start:end]] = list(
                map(
                    len,
                    self._encoder.encode_batch_fast(texts, add_special_tokens=False),
                )
            )
        to_cache = misses[sizes <= self._REMEMBERED_BYTES][
            : self._REMEMBERED_WORDS - len(self._known)
        ]
        self._known.update(zip(words[to_cache], counts[to_cache].tolist()))
        return counts
