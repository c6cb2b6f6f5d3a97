"""Shuffles and joins that handle data skew caused by hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from panelrisk.sources.workspace import materialize
from panelrisk.spec import KEY

# Approximate statement count at which a customer is a pooled account: a hot key to split across tasks.
POOLED_ROWS = 20_000
MAX_POOLED_ACCOUNTS = 10_000
_SAMPLED_ROWS_PER_ACCOUNT = 100

# Per-task memory budget for aggregation, and the estimated size of one group's aggregation state.
TASK_BYTES = 256 * 2**20
GROUP_BYTES = 1536

# Estimated size of a statement in the shuffle buffer: bytes per column, plus extra bytes for the key.
_COLUMN_BYTES = 8
_KEY_BYTES = 128
_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

BROADCAST_BYTES = 32 * 2**20
_SALT = "_salt"

# Maximum number of 64-bit words in the Bloom filter, and the bits each key sets within a single word.
_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def find_pooled_accounts(statements: DataFrame) -> list:
    """Return the most frequent customer keys that have roughly ``POOLED_ROWS`` statements or more.

    Counts are estimated from a sample of the key column. This only affects the query plan, never the results.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_ACCOUNT / POOLED_ROWS)
    key_counts_df = (
        statements.select(KEY).dropna().sample(fraction, seed=0).groupBy(KEY).count()
    )
    hot_keys_df = key_counts_df.where(col("count") >= fraction * POOLED_ROWS).orderBy(
        desc("count")
    )
    return [row[KEY] for row in hot_keys_df.limit(MAX_POOLED_ACCOUNTS).collect()]


def customer_partitions(rows: DataFrame, bytes_per_customer: int) -> int | None:
    """Estimate the partition count that keeps each partition within ``TASK_BYTES``, or None if one is enough.

    The count is rounded up to a multiple of the core count. Adaptive query execution (AQE) sizes partitions by
    compressed shuffle bytes, which is a poor predictor of task memory use.
    """
    min_partitions = (
        rows.agg(approx_count_distinct(KEY)).first()[0]
        * bytes_per_customer
        / TASK_BYTES
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * ceil(min_partitions / cores) if min_partitions > 1 else None


@contextmanager
def sized_scans(statements: DataFrame) -> Iterator[None]:
    """Temporarily raise scan parallelism, if needed, so each task reads about ``TASK_BYTES`` of statements.

    Spark splits scans by on-disk size, but a shuffle buffers rows uncompressed, including derived columns, and
    spilled data is written twice. A scan cannot be split more finely than one Parquet row group per task.
    """
    spark = statements.sparkSession
    min_partitions = ceil(
        statements.count()
        * (_KEY_BYTES + _COLUMN_BYTES * len(statements.columns))
        / TASK_BYTES
    )
    original_setting = spark.conf.get(_SCAN_TASKS_SETTING, None)
    if min_partitions > int(original_setting or spark.sparkContext.defaultParallelism):
        spark.conf.set(_SCAN_TASKS_SETTING, min_partitions)
    try:
        yield
    finally:
        if original_setting:
            spark.conf.set(_SCAN_TASKS_SETTING, original_setting)
        else:
            spark.conf.unset(_SCAN_TASKS_SETTING)


def aggregate_per_customer(
    statements: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    groups_per_customer: int = 1,
) -> DataFrame:
    """Apply a per-customer aggregation whose state is much larger than an input row.

    A typical customer has a dozen statements, often in separate files, so map-side aggregation would shuffle
    kilobytes of state for each small row. Instead, the raw rows are repartitioned by customer once, and every
    group-by in ``aggregate`` reuses that partitioning. Pooled accounts do use map-side aggregation, so only
    their partial results are shuffled. Customer keys must be non-null.

    ``groups_per_customer`` estimates how many groups ``aggregate`` creates for each customer. It determines the
    partition count, so aggregation state fits in memory regardless of the number of customers.
    """
    pooled_keys = find_pooled_accounts(statements)
    num_partitions = customer_partitions(statements, groups_per_customer * GROUP_BYTES)
    repartition_args = (num_partitions, KEY) if num_partitions else (KEY,)
    if not pooled_keys:
        return aggregate(statements.repartition(*repartition_args))
    is_pooled = col(KEY).isin(pooled_keys)
    non_pooled_df = aggregate(
        statements.where(~is_pooled).repartition(*repartition_args)
    )
    return non_pooled_df.union(aggregate(statements.where(is_pooled)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast, based on its size as JSON."""
    return (
        rows.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits within ``BROADCAST_BYTES``.

    Otherwise the join shuffles both sides, and AQE splits any skewed partitions.
    """
    rows = materialize(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows


def salt_count(rows: DataFrame) -> int:
    """Return the number of salt values for a hot key: four per core."""
    return 4 * rows.sparkSession.sparkContext.defaultParallelism


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    join_keys: Sequence[str],
    how: str,
    is_hot_key: Column,
) -> DataFrame:
    """Join after salting the hot keys in ``rows`` and replicating their ``side`` rows for each salt value."""
    num_salts = when(is_hot_key, salt_count(rows)).otherwise(1)
    # Wrap the salt in a generator so Catalyst does not infer a constraint over every column. Constraint
    # propagation is exponential in the number of columns.
    rows = rows.withColumn(_SALT, explode_outer(array(pmod(F.hash("*"), num_salts))))
    side = side.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return rows.join(side, [*join_keys, _SALT], how).drop(_SALT)


def join_by_file(lines: DataFrame, files: DataFrame, key: str) -> DataFrame:
    """Join one row per file to its lines, broadcasting ``files`` if it is small and salting every key otherwise."""
    files = materialize(files)
    if fits_broadcast(files):
        return lines.join(broadcast(files), key)
    return salted_join(lines, files, [key], "inner", lit(True))


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a bounded-size Bloom filter of ``keys_df``."""
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns]
    )
    word_index = pmod(shiftright("_digest", 32), lit(_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
    bloom_df = (
        keys_df.select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probed_df = rows.withColumn("_digest", key_hash).join(
        broadcast(bloom_df), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        probed_df.where(condition).drop("_digest", *bloom_df.columns)
        for condition in (might_match, ~might_match)
    )


def filter_statements(statements: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter statements with a ``semi`` or ``anti`` join against ``keys_df``, which must include the customer key.

    Small key sets are broadcast. Otherwise a Bloom filter limits the shuffle to candidate matches, and pooled
    accounts are salted.
    """
    keys_df = materialize(keys_df.distinct())
    if fits_broadcast(keys_df):
        return statements.join(broadcast(keys_df), keys_df.columns, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(statements, keys_df)
    joined_df = salted_join(
        candidates_df,
        keys_df,
        keys_df.columns,
        how,
        col(KEY).isin(find_pooled_accounts(statements)),
    )
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df


def spread(rows: DataFrame) -> DataFrame:
    """Repartition by customer if there are fewer partitions than cores, to parallelize expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, KEY) if rows.rdd.getNumPartitions() < cores else rows
