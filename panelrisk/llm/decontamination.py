"""Detect exact and edited copies of test items in training documents, using a seed join and local alignment.

1. Every n-gram of an item is a seed. Frequent seeds are kept, since contamination itself makes a seed frequent.
2. Passages around nearby pairs of seeds are extracted from the documents and joined to the items on the seed.
3. Word-level Smith-Waterman alignment scores each passage against each item that it shares two seeds with.

Neither table has to be small. Only a size-bounded Bloom filter is broadcast, to filter out most text before the joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
)

from panelrisk.llm.alignment import MATCH, best_alignments
from panelrisk.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches,
)
from panelrisk.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    filter_by_key,
    keyed_documents,
    checkpoint_and_release,
)
from panelrisk.llm.words import Words, ngrams

_PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
_ALIGNMENT_TABLE_WIDTH = 1 << 15


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that decide whether a passage matches a test item.

    A matching word scores 2, and a substitution, insertion or deletion scores -1. A passage matches if it scores at
    least as much as a verbatim copy of a ``similarity`` fraction of the item. That threshold has a floor of
    ``least_words`` words (or the whole item, if shorter) and is capped at ``enough_words``. A contiguous verbatim run
    of ``run_words`` words also matches, regardless of item length.

    A passage is aligned with every item that it shares two n-grams of ``seed_words`` words with, which may overlap.
    Heavily edited copies with fewer seeds are not aligned. The result does not depend on the rest of the corpus.
    """

    similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 25
    seed_words: int = 3
    run_words: int = 13

    def __post_init__(self) -> None:
        if self.run_words <= self.seed_words:
            raise ValueError(
                "run_words must exceed seed_words, so that every such run holds two seeds"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag each row of ``docs`` (``doc_id``, ``text``) that matches any of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, the number of matched items ``n_items``, and the best match's ``item_id``,
    ``similarity`` (1 if verbatim) and span from ``start_word`` to ``end_word``, which are null if nothing matches.
    Ties go to the smaller item id. Case and punctuation are ignored, and texts are never truncated.

    Null and empty texts are never flagged. Items no longer than a seed are too short to match; items with the same
    words are deduplicated, keeping the smallest id. Rows with null or duplicate ids are each evaluated on their own
    text. Other columns are ignored. Empty ``items`` flags nothing, and empty ``docs`` gives an empty result.
    """
    docs = keyed_documents(docs)
    best_match = F.min(
        struct(
            (-col("similarity")).alias("rank"),
            "item_id",
            "similarity",
            "start_word",
            "end_word",
        )
    )
    by_item = (
        _find_matches(docs, items, rule)
        .groupBy(*DOCUMENT_KEY, "item")
        .agg(best_match.alias("best"))
    )
    by_document = by_item.groupBy(DOCUMENT_KEY).agg(
        count("*").alias("n_items"), F.min("best").alias("best")
    )
    return docs.join(by_document, DOCUMENT_KEY, "left").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *[
            f"best.{name}"
            for name in ("item_id", "similarity", "start_word", "end_word")
        ],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged and including duplicates."""
    return filter_by_key(
        docs,
        checkpoint_and_release(_find_matches(keyed_documents(docs), items, rule)),
        "anti",
    )


class _BloomFilter:
    """A broadcast Bloom filter over a column of hashes, with two probes per hash and a maximum size of 32 MB."""

    _SHIFTS = (0, 32)
    _MOST_BITS = 1 << 28

    def __init__(self, hashes: DataFrame) -> None:
        self._mask = min(512 << hashes.count().bit_length(), self._MOST_BITS) - 1
        probes = [
            shiftright(hashes.columns[0], shift).bitwiseAND(self._mask)
            for shift in self._SHIFTS
        ]
        nonzero_cells = (
            hashes.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        cells = np.zeros((self._mask + 1) // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        self._cells = hashes.sparkSession.sparkContext.broadcast(cells)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that pass the filter, which may include false positives."""
        candidates = np.arange(len(hashes))
        for shift in self._SHIFTS:
            bits = hashes[candidates] >> shift & self._mask
            candidates = candidates[
                (self._cells.value[bits >> 6] >> (bits & 63) & 1).astype(bool)
            ]
        return candidates


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per passage-item pair that meets the score threshold or shares a long verbatim run."""
    items = checkpoint_and_release(_hash_items(items, rule))
    seeds = items.select("item", explode(array_distinct("grams")).alias("seed"))
    item_length = size("item_words")
    # An alignment with a positive score has fewer than two insertions per word of the item.
    radius = (MATCH + 1) * item_length
    max_radius = items.agg(F.max(radius)).first()[0] or 0
    passages = checkpoint_and_release(
        _extract_candidate_passages(
            docs, _BloomFilter(seeds.select("seed")), rule, max_radius
        )
    )

    candidate_pairs = (
        passages.select(*_PASSAGE_KEY, inline(arrays_zip("seed", "position")))
        .join(seeds, "seed")
        .groupBy(*_PASSAGE_KEY, "item")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .where(col("first") < col("last"))
    )
    offset = greatest(col("first") - radius, lit(0))
    window_words = F.slice(
        "words", (offset + 1).cast("int"), (col("last") + radius - offset).cast("int")
    )
    alignments = (
        candidate_pairs.join(passages.select(*_PASSAGE_KEY, "words"), _PASSAGE_KEY)
        .join(items.drop("grams"), "item")
        .withColumns({"words": window_words, "start": col("start") + offset})
        .select(*_PASSAGE_KEY, "item", "item_id", "item_words", "words")
        .sortWithinPartitions("item")
        .mapInArrow(
            partial(_align_passages, run_words=rule.run_words),
            f"{DOCUMENT_KEY_SCHEMA}, item long, item_id long, length long, score long, has_run boolean, "
            "start_word long, end_word long",
        )
    )
    matched_words = col("score") / MATCH
    item_length = col("length")
    threshold = least(
        greatest(item_length * rule.similarity, lit(rule.least_words)),
        item_length,
        lit(rule.enough_words),
    )
    return alignments.where((matched_words >= threshold) | col("has_run")).withColumn(
        "similarity", matched_words / item_length
    )


def _hash_items(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the distinct items with their word and n-gram hashes and a surrogate key ``item``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.without_punctuation(batch["text"]).hashes()
            grams = ngrams(words, rule.seed_words).to_lists()
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item_words": words.to_lists(),
                    "grams": grams,
                }
            )

    return (
        items.select(col("item_id").cast("long"), "text")
        .mapInArrow(tokenize, "item_id long, item_words array<long>, grams array<long>")
        .where(size("item_words") > rule.seed_words)
        .groupBy("item_words", "grams")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", monotonically_increasing_id())
    )


def _extract_candidate_passages(
    docs: DataFrame, seed_filter: _BloomFilter, rule: ContaminationRule, radius: int
) -> DataFrame:
    """Extract the words within ``radius`` of each cluster of two or more seeds, with the seeds and their positions."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.without_punctuation(batch["text"]).hashes()
            grams = ngrams(words, rule.seed_words)
            hits = seed_filter.find(grams.values)
            hit_rows = grams.offsets.searchsorted(hits, "right") - 1
            clusters = RaggedArray(
                hits,
                run_offsets(hit_rows, (np.diff(hits, prepend=0) > radius).cumsum()),
            )
            multi_hit_indices = np.flatnonzero(clusters.lengths > 1)
            rows, clusters = hit_rows[
                clusters.offsets[multi_hit_indices]
            ], clusters.take(multi_hit_indices)

            positions = clusters.values - grams.offsets[rows][clusters.owners]
            starts = np.maximum(positions[clusters.offsets[:-1]] - radius, 0)
            lengths = (
                np.minimum(
                    positions[clusters.offsets[1:] - 1] + radius, words.lengths[rows]
                )
                - starts
            )
            list_columns = {
                "words": RaggedArray(
                    words.values[concat_ranges(words.offsets[rows] + starts, lengths)],
                    lengths_to_offsets(lengths),
                ),
                "seed": RaggedArray(grams.values[clusters.values], clusters.offsets),
                "position": RaggedArray(
                    positions - starts[clusters.owners], clusters.offsets
                ),
            }
            columns = {name: batch[name].take(rows) for name in DOCUMENT_KEY} | {
                "start": starts
            }
            yield pa.record_batch(
                columns
                | {name: values.to_lists() for name, values in list_columns.items()}
            )

    schema = f"{DOCUMENT_KEY_SCHEMA}, start long, words array<long>, seed array<long>, position array<long>"
    return docs.select(*DOCUMENT_KEY, "text").mapInArrow(extract_passages, schema)


def _has_verbatim_run(
    item: np.ndarray, passages: RaggedArray, run_words: int
) -> np.ndarray:
    """Check whether each passage has ``run_words`` consecutive words of the item, even outside its best alignment."""
    runs = ngrams(passages, run_words)
    item_runs = np.sort(
        ngrams(RaggedArray(item, np.array([0, len(item)])), run_words).values
    )
    return (
        runs.where(
            item_runs.take(item_runs.searchsorted(runs.values), mode="clip")
            == runs.values
        ).lengths
        > 0
    )


def _align_passages(
    batches: Iterator[pa.RecordBatch], run_words: int
) -> Iterator[pa.RecordBatch]:
    """Align consecutive passages for the same item together, in chunks that bound the alignment table's width."""
    for batch in batches:
        chunk_offsets = run_offsets(
            batch["item"].to_numpy(),
            RaggedArray.of_lists(batch["words"]).offsets[:-1] // _ALIGNMENT_TABLE_WIDTH,
        )
        for chunk_start, chunk_end in pairwise(chunk_offsets.tolist()):
            pairs = batch.slice(chunk_start, chunk_end - chunk_start)
            item = pairs["item_words"][0].values.to_numpy()
            word_offsets = pairs["start"].to_numpy()
            passages = RaggedArray.of_lists(pairs["words"])
            scores, starts, ends = best_alignments(item, passages)
            columns = {name: pairs[name] for name in (*DOCUMENT_KEY, "item", "item_id")}
            columns |= {"length": np.full(len(pairs), len(item)), "score": scores}
            columns |= {"has_run": _has_verbatim_run(item, passages, run_words)}
            yield pa.record_batch(
                columns
                | {"start_word": word_offsets + starts, "end_word": word_offsets + ends}
            )
