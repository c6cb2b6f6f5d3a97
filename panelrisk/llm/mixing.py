"""Resample sources to target mixture weights using only DataFrame operations.

A seeded hash assigns each document a sampling key between 0 and 1 (``place``), and each source is split into blocks
of equal key ranges. A source is read for a number of full epochs and then up to the cutoff key at which it reaches
its target; the number of blocks this requires is its quota. A tree of multivariate hypergeometric draws allocates the
quotas to shards. Each shard reads its own range of every source's permuted blocks and shuffles those rows. No step
sorts or collects an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelrisk.llm.frames import (
    FINGERPRINT,
    explode_copies,
    fingerprint,
    max_copy_count,
    number_duplicates,
    checkpoint_and_release,
)
from panelrisk.llm.hypergeometric import allocate_shard_quotas, hash_to_unit_interval
from panelrisk.operators.ordered import running_totals
from panelrisk.sources.tables import create_local_dataframe

Weights = Mapping[str | None, float] | Sequence[float]

# A prime larger than any quota, so multiplying by it modulo the quota permutes range(quota).
_PRIME = 1_000_000_000_000_000_003


@dataclass(frozen=True)
class MixParams:
    """Mixing settings: output size as a ``share`` of the input, maximum epochs per document, and partitioning.

    ``block_size`` and ``shard_size`` use the same unit as the document sizes. There are at least ``min_shards``
    shards. The per-source table is broadcast, so inputs with more than ``max_sources`` sources are rejected.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_size: int = 8192
    shard_size: int = 4_000_000
    min_shards: int = 8
    max_sources: int = 10_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_size, self.shard_size, self.min_shards)
            < 1
        ):
            raise ValueError(
                "the share must not be negative, and epochs, sizes and shards must be positive"
            )


@dataclass(frozen=True)
class MixResult:
    """The sampled rows and per-source statistics of a mix.

    ``rows``: the input columns plus ``epoch``, ``shard`` and a consecutive ``slot``, one row per sampled occurrence.
    ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    """

    rows: DataFrame
    sources: DataFrame


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    params: MixParams = MixParams(),
) -> MixResult:
    """Upsample or downsample the documents of each ``source`` so that source sizes match the weights.

    ``weights`` is either a mapping by source name, which excludes unlisted sources, or a list that is cycled over the
    sources in code point order. ``size`` defaults to the word count of ``text``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. Each source
    ends up within half a document of its target. The result is deterministic for the same rows and seed, regardless
    of row order or partitioning.

    Null is treated as a separate source and sorts last. A null size counts as 0, as does a null or empty text; such
    rows are sampled normally, but a source with total size 0 produces no rows. Long documents are never split.
    Duplicate rows are sampled independently. Input columns named ``epoch``, ``shard`` or ``slot`` are overwritten;
    all others pass through. Empty input produces empty output.
    """
    size = coalesce((word_count("text") if size is None else size).cast("long"), lit(0))
    keyed = docs.select(
        "source",
        size.alias("size"),
        *fingerprint(docs, params.seed),
        struct("*").alias("row"),
    )
    copy_counts = checkpoint_and_release(
        keyed.groupBy("source", "size", *FINGERPRINT).agg(count("*").alias("copies"))
    )
    max_copies = max_copy_count(copy_counts)
    sampling_key = hash_to_unit_interval(xxhash64(*FINGERPRINT, "copy")).alias("place")
    candidates = number_duplicates(keyed, max_copies).select(
        "source", sampling_key, "row"
    )
    sizes = checkpoint_and_release(
        explode_copies(copy_counts, max_copies)
        .groupBy("source", sampling_key)
        .agg(F.sum("size").alias("size"))
    )

    source_totals = checkpoint_and_release(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    num_sources, total_size = source_totals.agg(
        count("*"), F.sum("source_size")
    ).first()
    if num_sources > params.max_sources:
        raise ValueError(f"{num_sources:,} sources are more than max_sources")
    budget = params.share * (total_size or 0)
    targets = checkpoint_and_release(
        _compute_targets(
            _assign_weights(source_totals, weights), budget, params.max_epochs
        )
    )
    quotas = checkpoint_and_release(_compute_quotas(sizes, targets, params.block_size))
    shard_assignments = checkpoint_and_release(
        _assign_shards(
            quotas,
            max(params.min_shards, math.ceil(budget / params.shard_size)),
            params.seed,
        )
    )

    within_target = (col("epoch") < col("epochs")) | (col("place") <= col("last_place"))
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64("place", "epoch"), "place", "epoch"
    )
    sampled = (
        _join_by_source(
            candidates,
            quotas.select("source", "kind", "blocks", "epochs", "last_place"),
        )
        .where((col("epochs") > 0) | (col("place") <= col("last_place")))
        .withColumn("block", floor(col("place") * col("blocks")))
        .join(shard_assignments, ["kind", "block"])
        .where(within_target)
        .select(
            "row",
            "epoch",
            "shard",
            (row_number().over(shuffle_window) - 1).cast("long").alias("slot"),
        )
    )
    added_cols = sampled.columns[1:]
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*added_cols).columns
    ]
    return MixResult(
        sampled.select(*passthrough_cols, *added_cols),
        targets.select("source", "source_size", "weight", "target"),
    )


def _join_by_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast-join a table of at most ``max_sources`` rows on ``source``, using null-safe equality."""
    sources = broadcast(sources.withColumnRenamed("source", "same_source"))
    return df.join(sources, col("source").eqNullSafe(col("same_source")), how).drop(
        "same_source"
    )


def _assign_weights(source_totals: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's index (``kind``) and ``weight``."""
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("weights must be given, finite and not negative")
    source_totals = source_totals.withColumn(
        "kind", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    if not isinstance(weights, Mapping):
        return source_totals.withColumn(
            "weight", lit(values)[col("kind") % len(values)]
        )
    weights_df = create_local_dataframe(
        source_totals.sparkSession, zip(weights, values), "source string, weight double"
    )
    return _join_by_source(source_totals, weights_df, "left").fillna({"weight": 0.0})


def _compute_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``: the source's weight times a common rate, capped at ``max_epochs`` times its size.

    Sources reach their caps in a known order. Assuming that all sources before a given one are capped yields a
    candidate rate for the rest. A wrong assumption underestimates the rate, so the maximum candidate is correct.
    """
    cap = (
        when(col("weight") > 0, col("source_size") * max_epochs)
        .otherwise(0)
        .cast("double")
    )
    saturation_window = Window.orderBy(try_divide(cap, col("weight")), "kind")
    allocated = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    sources = sources.withColumn(
        "rate", try_divide(budget - allocated, remaining_weight)
    )
    rate = F.max("rate").over(
        saturation_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return sources.withColumn("target", least(cap, col("weight") * rate)).drop("rate")


def _compute_quotas(sizes: DataFrame, targets: DataFrame, block_size: int) -> DataFrame:
    """Compute ``blocks``, full ``epochs``, ``last_place`` and ``quota`` for each source with a positive target.

    ``last_place`` is the sampling key cutoff for the final, partial epoch.
    """
    source_size = col("source_size")
    sources = targets.where(col("target") > 0).withColumns(
        {
            "epochs": floor(try_divide("target", source_size)),
            "blocks": ceil(source_size / block_size),
        }
    )
    midpoint = col("running_size") - col("size") / 2
    cutoffs = (
        _join_by_source(running_totals(sizes, ["source"], ["place"], ["size"]), sources)
        .where(midpoint < col("target") - col("epochs") * source_size)
        .groupBy("source")
        .agg(F.max("place").alias("last_place"))
    )
    partial_epoch_blocks = coalesce(
        floor(col("last_place") * col("blocks")) + 1, lit(0)
    )
    return _join_by_source(sources, cutoffs, "left").withColumn(
        "quota", col("epochs") * col("blocks") + partial_epoch_blocks
    )


def _assign_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each (``kind``, ``block``, ``epoch``) within the quotas."""
    allocations = allocate_shard_quotas(quotas, num_shards, seed).join(
        broadcast(quotas.select("kind", "quota", "blocks")), "kind"
    )
    exploded = allocations.withColumn(
        "ticket", explode(sequence("first", col("first") + col("count") - 1))
    )
    affine_index = col("ticket").cast("decimal(18, 0)") * _PRIME + xxhash64(
        lit(seed), "kind"
    )
    permuted = exploded.where(col("count") > 0).withColumn(
        "drawn", pmod(affine_index, "quota").cast("long")
    )
    return permuted.selectExpr(
        "kind", "drawn % blocks AS block", "int(drawn div blocks) AS epoch", "shard"
    )
