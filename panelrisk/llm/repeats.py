"""Exact substring deduplication of a corpus using sharded suffix arrays (Lee et al., 2022).

A *window* is a byte string of the minimum match length. Identical windows must land in the same shard, so the data is
partitioned by content: a window's *anchor* is its minimizer, the lowest hash among its fixed-length substrings, and
consecutive windows with the same anchor form a *run*. A run whose anchor occurs only once cannot contain duplicates
and is skipped. The other runs are extracted as text segments, deduplicated and partitioned by anchor. Each shard's
suffix array and longest common prefix (LCP) array then identify exactly which windows repeat.

An anchor with too many runs for one shard is a hot key (``crowded``). Its runs are re-anchored on longer substrings,
and finally on whole windows. Hashes only determine partitioning; removal is based on comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    transform,
)

from panelrisk.llm.arrays import (
    LOW_BYTES,
    RaggedArray,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    split_batches,
    batch_row_ranges,
)
from panelrisk.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_aggregate,
    keyed_documents,
    checkpoint_and_release,
)
from panelrisk.llm.suffix_array import permuted_common_prefixes, suffix_array

_PIECE_KEY = [*DOCUMENT_KEY, "start"]
_PIECE_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start long"
_RUN_COLUMNS = [*_PIECE_KEY, "windows"]
_RUN_SCHEMA = f"{_PIECE_SCHEMA}, windows long"
_SCAN_BYTES = 1 << 15
_POSITION_BITS = 24
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


@dataclass(frozen=True)
class RepeatSearchParams:
    """Minimum match length and partitioning settings. Only ``window`` affects the result."""

    window: int = 200
    shard_bytes: int = 1 << 21
    runs_per_anchor: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.window < 1 << (_POSITION_BITS - 1):
            raise ValueError(
                f"a window has from 1 to {(1 << (_POSITION_BITS - 1)) - 1} bytes"
            )

    @property
    def anchor_lengths(self) -> list[int]:
        """The anchor substring length for each pass, in increasing order."""
        return sorted({max(self.window * fifths // 5, 1) for fifths in (1, 4, 5)})


def remove_repeats(
    docs: DataFrame, params: RepeatSearchParams = RepeatSearchParams()
) -> DataFrame:
    """Remove every occurrence of each duplicated window from ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for each input row. A byte of the UTF-8 text is removed
    if any window covering it also occurs elsewhere in the input, in the same document or another. Windows may overlap
    but never cross document boundaries. ``removed`` lists the maximal removed spans as byte offsets (``start``,
    ``end``). ``kept`` holds the remaining bytes and may contain partial UTF-8 characters.

    Null text is treated as empty, and text shorter than a window is unchanged. Long texts are never truncated.
    Each row is a separate document even if its id is null or duplicated, so duplicate rows match each other. Other
    columns are ignored. Empty input produces empty output.
    """
    docs = keyed_documents(docs).withColumn("text", col("text").cast("binary"))
    repeated_runs = reduce(
        DataFrame.union,
        _find_repeated_runs(docs.withColumn("start", lit(0).cast("long")), params),
    )
    runs_by_doc = repeated_runs.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("start", "windows")).alias("runs")
    )
    docs_with_runs = docs.join(runs_by_doc, DOCUMENT_KEY, "left").select(
        "doc_id", "text", "runs.start", "runs.windows"
    )
    return docs_with_runs.mapInArrow(
        lambda batches: (
            _remove_spans(batch, params.window)
            for batch in split_batches(batches, "text")
        ),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeated_runs(
    segments: DataFrame, params: RepeatSearchParams
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs whose union covers exactly the repeated windows in ``segments``."""
    for anchor_length in params.anchor_lengths:
        runs = checkpoint_and_release(
            _find_shared_anchor_runs(segments, params, anchor_length)
        )
        distinct_segments = checkpoint_and_release(
            _extract_runs(segments, runs, params.window)
            .groupBy("anchor", "crowded", "occurrences", "text")
            .agg(
                count("*").alias("copies"),
                *[F.first(name).alias(name) for name in _PIECE_KEY],
            )
        )
        run_positions = runs.select(*_PIECE_KEY, inline("runs")).withColumn(
            "start", col("start") + col("offset")
        )
        yield run_positions.join(
            distinct_segments.where(col("copies") == 1), _PIECE_KEY, "anti"
        ).select(_RUN_COLUMNS)

        bytes_by_skew_flag = dict(
            distinct_segments.groupBy("crowded").agg(F.sum(length("text"))).collect()
        )
        num_shards = bytes_by_skew_flag.get(False, 0) // params.shard_bytes + 1
        yield (
            distinct_segments.where(~col("crowded"))
            .select(
                *_PIECE_KEY,
                "text",
                "anchor",
                "occurrences",
                pmod("anchor", lit(num_shards)).alias("shard"),
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _search_shard(shard, params.window), _RUN_SCHEMA
            )
        )
        if True not in bytes_by_skew_flag:
            return
        segments = distinct_segments.where("crowded")


def _find_shared_anchor_runs(
    segments: DataFrame, params: RepeatSearchParams, anchor_length: int
) -> DataFrame:
    """Return each segment's ``runs`` whose anchor occurs more than once."""

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            for row_indices, runs in _iter_anchored_runs(
                RaggedArray.of_bytes(batch["text"]), params.window, anchor_length
            ):
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in _PIECE_KEY} | runs
                )

    schema = (
        f"{_PIECE_SCHEMA}, offset long, windows long, anchor long, occurrences long"
    )
    runs = checkpoint_and_release(
        segments.select(*_PIECE_KEY, "text").mapInArrow(compute_runs, schema)
    )
    anchor_counts = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .where(col("total") > 1)
    )
    is_hot_key = (col("total") > params.runs_per_anchor) & lit(
        anchor_length < params.window
    )
    return (
        join_aggregate(
            runs, anchor_counts.select("anchor", is_hot_key.alias("crowded")), "anchor"
        )
        .repartition(*_PIECE_KEY)
        .groupBy(_PIECE_KEY)
        .agg(
            collect_set(
                struct("offset", "windows", "anchor", "crowded", "occurrences")
            ).alias("runs")
        )
    )


def _iter_anchored_runs(
    texts: RaggedArray, window_size: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield batches of runs with their row indices. Long texts are scanned in overlapping chunks."""
    window_counts = np.maximum(texts.lengths - window_size + 1, 0)
    chunk_counts = -(-window_counts // _SCAN_BYTES)
    row_indices = np.arange(len(texts)).repeat(chunk_counts)
    offsets_in_text = concat_ranges(0, chunk_counts) * _SCAN_BYTES
    chunk_starts = texts.offsets[row_indices] + offsets_in_text
    chunk_sizes = (
        np.minimum(window_counts[row_indices] - offsets_in_text, _SCAN_BYTES)
        + window_size
        - 1
    )

    for first, last in batch_row_ranges(lengths_to_offsets(chunk_sizes), _SCAN_BYTES):
        boundaries = lengths_to_offsets(chunk_sizes[first:last])
        data = np.concatenate(
            [
                texts.values[chunk_starts[i] : chunk_starts[i] + chunk_sizes[i]]
                for i in range(first, last)
            ]
        )
        starts, anchors = _anchor_changes(
            data, boundaries[:-1], window_size, anchor_length
        )
        chunk_indices = boundaries.searchsorted(starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)),
            boundaries[chunk_indices + 1] - window_size + 1,
        )
        starts, ends, anchors, chunk_indices = (
            values[starts < ends] for values in (starts, ends, anchors, chunk_indices)
        )
        offsets = starts - boundaries[chunk_indices]

        # Periodic text selects the same anchor repeatedly. Merge such runs, up to a few window lengths.
        merged_offsets = run_offsets(
            chunk_indices, anchors, offsets // (4 * window_size)
        )
        first_runs = merged_offsets[:-1]
        last_runs = merged_offsets[1:] - 1
        run_chunks = first + chunk_indices[first_runs]
        runs = {
            "offset": offsets_in_text[run_chunks] + offsets[first_runs],
            "windows": ends[last_runs] - starts[first_runs],
        }
        yield row_indices[run_chunks], runs | {
            "anchor": anchors[first_runs],
            "occurrences": np.diff(merged_offsets),
        }


def _anchor_changes(
    data: np.ndarray, chunk_starts: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of windows that start a chunk or select a new minimizer substring."""
    hashes = mix64(
        uint64_windows(data)[: len(data) - min(anchor_length, 8) + 1]
        & LOW_BYTES[min(anchor_length, 8)]
    )
    for step in _doubling_shifts(8, anchor_length):
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) ^ hashes[step:]
        )
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_shifts(1, window_size - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    positions = np.union1d(run_offsets(minimizers)[:-1], chunk_starts)
    return positions, mix64(
        hashes[minimizers[positions] & ((1 << _POSITION_BITS) - 1)]
    ).view(np.int64)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from ``width`` to ``target_width`` by combining it with itself."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _extract_runs(segments: DataFrame, runs: DataFrame, window_size: int) -> DataFrame:
    """Extract the bytes of each run as a separate segment."""
    run_segments = transform(
        "runs",
        lambda run: struct(
            (col("start") + run.offset).alias("start"),
            substring(
                "text",
                (run.offset + 1).cast("int"),
                (run.windows + window_size - 1).cast("int"),
            ).alias("text"),
            *[run[name].alias(name) for name in ("anchor", "crowded", "occurrences")],
        ),
    )
    return (
        segments.select(*_PIECE_KEY, "text")
        .join(runs, _PIECE_KEY)
        .select(*DOCUMENT_KEY, inline(run_segments))
    )


def _search_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Find the runs of windows that occur more than once among one shard's segments."""
    # After deduplication an anchor may be left with a single occurrence, so its segment cannot have a match here.
    anchor_indices = np.unique(shard["anchor"], return_inverse=True)[1]
    shard = shard.filter(
        np.bincount(anchor_indices, shard["occurrences"])[anchor_indices] > 1
    )
    segments = RaggedArray.of_bytes(shard["text"])
    text = np.insert(segments.values, segments.offsets[1:], _SEPARATOR)
    boundaries = lengths_to_offsets(segments.lengths + 1)
    suffixes = suffix_array(text)
    group_ids = (permuted_common_prefixes(text, suffixes) < window_size)[
        suffixes
    ].cumsum()

    is_window_start = np.zeros(len(text), bool)
    is_window_start[
        concat_ranges(boundaries[:-1], segments.lengths - window_size + 1)
    ] = True
    window_ranks = is_window_start[suffixes].nonzero()[0]
    group_sizes = np.diff(run_offsets(group_ids[window_ranks]))
    repeat_positions = np.sort(
        suffixes[window_ranks[(group_sizes > 1).repeat(group_sizes)]]
    )

    run_boundaries = run_offsets(repeat_positions - np.arange(len(repeat_positions)))
    starts = repeat_positions[run_boundaries[:-1]]
    row_indices = boundaries.searchsorted(starts, "right") - 1
    columns = {name: shard[name].to_numpy()[row_indices] for name in _PIECE_KEY}
    return pa.table(
        columns
        | {
            "start": columns["start"] + starts - boundaries[row_indices],
            "windows": np.diff(run_boundaries),
        }
    )


def _remove_spans(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Merge each document's repeated runs into spans and remove them from the text."""
    texts = RaggedArray.of_bytes(batch["text"])
    runs = RaggedArray.of_lists(batch["start"])
    starts = runs.values + texts.offsets[runs.owners]
    order = starts.argsort()
    ends = np.maximum.accumulate(
        (starts + RaggedArray.of_lists(batch["windows"]).values + window_size - 1)[
            order
        ]
    )
    starts = starts[order]
    span_offsets = run_offsets(runs.owners, (starts > np.roll(ends, 1)).cumsum())
    row_indices = runs.owners[span_offsets[:-1]]
    starts = starts[span_offsets[:-1]]
    ends = ends[span_offsets[1:] - 1]

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    remaining_bytes = texts.values[
        (np.arange(len(interval_lengths)) % 2 == 0).repeat(interval_lengths)
    ]
    list_offsets = row_indices.searchsorted(np.arange(len(texts) + 1))
    doc_starts = texts.offsets[row_indices]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(
                pa.array(list_offsets, pa.int32()), removed_spans
            ),
            "kept": RaggedArray(
                remaining_bytes,
                texts.offsets - lengths_to_offsets(ends - starts)[list_offsets],
            ).to_bytes(),
        }
    )
