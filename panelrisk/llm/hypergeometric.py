"""Column expressions for seeded sampling without replacement, and tree-based allocation of exact quotas to shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelrisk.llm.frames import checkpoint_and_release

_LEVELS_PER_STAGE = 8


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items taken from ``population`` without replacement.

    Uses the Gumbel-max trick, computing each outcome's log mass from the previous one. Tail outcomes whose combined
    probability is below 1e-17 by Hoeffding's bound are skipped.
    """
    mean = successes * (draws / greatest(population, lit(1)))
    max_deviation = sqrt(20 * least(successes, draws))
    slack = population - successes - draws
    min_outcome = greatest(lit(0), -slack, floor(mean - max_deviation))
    max_outcome = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_mass: Column, best_score: Column, outcome: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"),
            best_score.alias("best"),
            outcome.alias("outcome"),
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        score = acc.log_mass - log(-log(hash_to_unit_interval(xxhash64(seed, outcome))))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (slack + outcome + 1)
        )
        best_outcome = when(score > acc.best, outcome).otherwise(acc.outcome)
        return make_state(
            acc.log_mass + log(pmf_ratio), greatest(acc.best, score), best_outcome
        )

    return aggregate(
        sequence(min_outcome, max_outcome),
        make_state(lit(0.0), lit(float("-inf")), min_outcome),
        update_state,
    ).outcome


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` items taken without replacement from an array of ``counts``."""

    def make_state(
        population: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            sampled_counts.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(drawn: Column) -> Column:
            return make_state(
                acc.population - count,
                acc.wanted - drawn,
                array_append(acc.taken, drawn),
            )

        draw = hypergeometric(
            acc.population, count, acc.wanted, xxhash64(seed, size(acc.taken))
        )
        # Wrap the draw in a single-element array so it is evaluated once despite being used twice.
        return transform(array(draw), update_state)[0]

    population = aggregate(
        counts, lit(0).cast("long"), lambda total, count: total + count
    )
    return aggregate(
        counts,
        make_state(population, draws.cast("long"), array().cast("array<long>")),
        sample_category,
    ).taken


def allocate_shard_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Allocate the ``quota`` of each ``kind`` to shards, as if all items were shuffled and split evenly.

    Returns ``shard``, ``kind`` and the range of that kind's items assigned to the shard, as ``first`` and ``count``.
    Each tree node holds one allocation per kind for a range of shards, and one draw splits it between two children.
    Every quota is met exactly, shard sizes differ by at most one, and individual items are never materialized.
    """
    low = col("low")
    high = col("high")
    middle = expr("(low + high) div 2")

    def make_share(kind: Column, first: Column, count: Column) -> Column:
        return struct(
            kind.alias("kind"),
            first.cast("long").alias("first"),
            count.cast("long").alias("count"),
        )

    def make_node(start: Column, end: Column, shares: Column) -> Column:
        return struct(
            start.cast("long").alias("low"),
            end.cast("long").alias("high"),
            shares.alias("shares"),
        )

    def shard_offset(shard: Column) -> Column:
        return shard * expr(f"total div {n_shards}") + least(
            shard, col("total") % n_shards
        )

    root_shares = sort_array(
        collect_list(make_share(col("kind"), lit(0), col("quota")))
    )
    nodes = quotas.agg(
        F.sum("quota").alias("total"),
        make_node(lit(0), lit(n_shards), root_shares).alias("root"),
    )
    nodes = nodes.where(col("total") > 0).select("total", "root.*")

    left_size = shard_offset(middle) - shard_offset(low)
    left_counts = multivariate_hypergeometric(
        col("shares.count"), left_size, xxhash64(lit(seed), low, high)
    )
    left = zip_with(
        "shares", "drawn", lambda share, k: make_share(share.kind, share["first"], k)
    )
    right = zip_with(
        "shares",
        "drawn",
        lambda share, k: make_share(share.kind, share["first"] + k, share["count"] - k),
    )
    left, right = (
        F.filter(shares, lambda share: share["count"] > 0) for shares in (left, right)
    )
    children = F.filter(
        array(make_node(low, middle, left), make_node(middle, high, right)),
        lambda child: size(child.shares) > 0,
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("drawn", left_counts).select("total", inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = checkpoint_and_release(
                nodes.repartition(
                    quotas.sparkSession.sparkContext.defaultParallelism, "low"
                )
            )
    return nodes.select(low.cast("int").alias("shard"), inline("shares"))
