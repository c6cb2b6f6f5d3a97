"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so it can flag an insult that co-occurs with a
group mention even when each is harmless alone. A term is a word or its stem (the first few bytes), which lets the
model generalize to other forms of the word. All terms are hashed into a fixed number of buckets and used in training,
whether or not they are individually predictive.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from panelrisk.llm.arrays import RaggedArray, run_offsets, split_batches
from panelrisk.llm.factorization import (
    FactorizationMachine,
    FeatureSets,
    FactorizationMachineParams,
    BatchStatistic,
    SampleAggregator,
    fit_factorization_machine,
)
from panelrisk.llm.frames import checkpoint_and_release
from panelrisk.llm.words import Words

THRESHOLD = 0.7
_THREADS = 4
# Multiples of this step sum without rounding error, so results do not depend on the block reduction order.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class ToxicityParams:
    """Training parameters for the toxicity model.

    Training uses at most ``rows_per_class`` labelled documents per class, sampled by id hash. All of their terms are
    hashed into ``slots`` buckets. A sample with up to ``collected_terms`` terms, counted once per document, is
    collected to the driver. Larger samples stay on the executors, which aggregate the gradients at each step.
    """

    rows_per_class: int = 20_000
    slots: int = 1 << 20
    stem_bytes: int = 4
    machine: FactorizationMachineParams = FactorizationMachineParams()
    collected_terms: int = 1 << 24


@dataclass(frozen=True)
class HashedVocabulary:
    """A vocabulary over ``slots`` hash buckets. ``known`` lists the buckets a model uses, in feature order."""

    known: np.ndarray
    slots: int
    stem_bytes: int

    def present(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct feature indices of each text's terms, ignoring out-of-vocabulary buckets."""
        key_arrays = []
        for terms in _hash_terms(texts, self.stem_bytes):
            feature_indices = self._numbers[terms.values % self.slots]
            terms = RaggedArray(feature_indices, terms.offsets).where(
                feature_indices >= 0
            )
            key_arrays.append(terms.owners << 32 | terms.values)
        packed_keys = np.sort(np.concatenate(key_arrays))
        packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
        return RaggedArray(
            packed_keys.astype(np.int32),
            (packed_keys >> 32).searchsorted(np.arange(len(texts) + 1)),
        )

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_feature = np.full(self.slots, -1, np.int32)
        bucket_to_feature[self.known] = np.arange(len(self.known))
        return bucket_to_feature


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is bounded by ``slots``, and it is serialized in the task closure."""

    terms: HashedVocabulary
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score as having no known terms."""

        def probabilities(texts: pa.Array) -> pa.Array:
            batches = split_batches(pa.table({"text": texts}).to_batches(), "text")
            scores = [
                self.machine.probabilities(self.terms.present(batch["text"]))
                for batch in batches
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return arrow_udf(probabilities, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), where 1 means toxic.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels is treated as toxic, and
    documents are deduplicated by id, keeping the lexicographically greatest text. If either class is missing, all
    texts get the same score (0.5 if there are no examples). Other columns are ignored. The model does not depend on
    row order or partitioning.
    """
    examples = checkpoint_and_release(_sample_examples(docs, labels, params))
    vocabulary = HashedVocabulary(
        _occupied_slots(examples, params), params.slots, params.stem_bytes
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "terms", vocabulary.present(batch["text"]).to_lists()
            )

    encoded = checkpoint_and_release(
        examples.mapInArrow(encode_batches, "doc_id long, toxic int, terms array<int>")
    )
    with _sample_aggregator(encoded, params.collected_terms) as aggregator:
        machine = fit_factorization_machine(
            aggregator, len(vocabulary.known), params.machine
        )
    # Prune buckets whose weight and factors are all zero, since they cannot affect any score.
    is_nonzero = (machine.weights != 0) | machine.factors.any(axis=0)
    machine = replace(
        machine,
        weights=machine.weights[is_nonzero],
        factors=machine.factors[:, is_nonzero],
    )
    return ToxicityModel(
        replace(vocabulary, known=vocabulary.known[is_nonzero]), machine
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below the threshold, unchanged and including duplicates."""
    return docs.where(model.score("text") < threshold)


def _hash_terms(texts: pa.Array, stem_bytes: int) -> tuple[RaggedArray, RaggedArray]:
    words = Words.without_punctuation(texts)
    stems = words.hashes(stem_bytes)
    return words.hashes(), RaggedArray(~stems.values, stems.offsets).where(
        words.lengths > stem_bytes
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams
) -> DataFrame:
    """Return a bounded stratified sample (``doc_id``, ``toxic``, ``text``). Only the sampled texts are shuffled."""
    docs = docs.select(col("doc_id").cast("long"), "text")
    labels = labels.select(col("doc_id").cast("long"), col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    matched_labels = checkpoint_and_release(
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "semi")
    )
    sample_hash = xxhash64(lit(params.machine.seed), "doc_id")
    sampled_labels = matched_labels.limit(0)
    for label, count in matched_labels.groupBy("toxic").count().collect():
        # Downsample the class first so that each task does not emit a full-size sample of its own.
        candidates = matched_labels.where(
            (col("toxic") == label)
            & (sample_hash % max(count // (2 * params.rows_per_class), 1) == 0)
        )
        sampled_labels = sampled_labels.union(
            candidates.orderBy(sample_hash, "doc_id").limit(params.rows_per_class)
        )
    return (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _occupied_slots(examples: DataFrame, params: ToxicityParams) -> np.ndarray:
    """Return the distinct hash buckets of all terms in the examples, in ascending order."""

    def find_occupied_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_occupied = np.zeros(params.slots, bool)
        for batch in split_batches(batches, "text"):
            for terms in _hash_terms(batch["text"], params.stem_bytes):
                is_occupied[terms.values % params.slots] = True
        yield pa.record_batch({"slot": np.flatnonzero(is_occupied)})

    return np.sort(
        examples.mapInArrow(find_occupied_buckets, "slot long")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )


@contextmanager
def _sample_aggregator(
    encoded: DataFrame, collected_terms: int
) -> Iterator[SampleAggregator]:
    """Yield a function that sums a statistic over the encoded examples.

    Small samples are collected to the driver; larger ones are cached in blocks on the executors.
    """
    n_terms = encoded.agg(F.sum(size("terms"))).first()[0] or 0
    if n_terms <= collected_terms:
        table = encoded.toArrow().sort_by("doc_id")
        features = replace(FeatureSets.of_lists(table["terms"]), threads=_THREADS)
        yield lambda statistic: statistic(features, table["toxic"].to_numpy())
        return

    def unpack_block(block: Row) -> tuple[FeatureSets, np.ndarray]:
        _, labels, terms = zip(*block.examples)
        return FeatureSets.of_lists(pa.array(terms, pa.list_(pa.int32()))), np.array(
            labels
        )

    def aggregate(statistic: BatchStatistic) -> list[np.ndarray]:
        # Each step broadcasts a full model. Destroy it right after use so that broadcasts do not accumulate.
        broadcast = sc.broadcast(cloudpickle.dumps(statistic))

        def compute_partial_sums(
            block: tuple[FeatureSets, np.ndarray],
        ) -> list[np.ndarray]:
            return [
                np.rint(part / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
                for part in cloudpickle.loads(broadcast.value)(*block)
            ]

        try:
            return blocks.map(compute_partial_sums).treeReduce(
                lambda left, right: list(map(np.add, left, right))
            )
        finally:
            broadcast.destroy()

    # Tasks share executor memory, so size each block at about a quarter of the collection limit.
    sc = encoded.sparkSession.sparkContext
    n_blocks = 4 * n_terms // max(collected_terms, 1)
    blocks = (
        encoded.groupBy(pmod(xxhash64("doc_id"), lit(n_blocks)))
        .agg(
            sort_array(collect_list(struct("doc_id", "toxic", "terms"))).alias(
                "examples"
            )
        )
        .repartition(min(n_blocks, sc.defaultParallelism))
        .rdd.map(unpack_block)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield aggregate
    finally:
        blocks.unpersist()
