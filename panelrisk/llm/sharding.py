"""Shuffle a table uniformly at random and split it into shards, using a two-pass external shuffle (Sanders, 1998).

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates and writes it. Concatenating the buckets gives a random permutation of all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from panelrisk.functions.columns import quoted
from panelrisk.llm.frames import (
    FINGERPRINT,
    explode_copies,
    fingerprint,
    number_duplicates,
    checkpoint_and_release,
)
from panelrisk.operators.ordered import running_totals

_BYTES_PER_VALUE = 16


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    The result is deterministic for the same rows and arguments, regardless of row order or partitioning, so failed
    tasks are safe to retry. The input is read twice and must not change between passes.

    Nulls and texts of any length pass through unchanged. Duplicate rows are preserved and shuffled independently.
    Input columns named ``shard`` or ``slot`` are overwritten. Some shards are empty if there are fewer rows than
    shards. Empty input produces empty output.
    """
    if min(num_shards, bucket_bytes) < 1 or seed < 0:
        raise ValueError(
            "shards and bucket_bytes must be positive, and the seed not negative"
        )
    df = df.drop("shard", "slot")
    column_sizes = [
        coalesce(octet_length(col(quoted(name)).cast("string")), lit(0))
        for name in df.columns
    ]
    keyed = df.select(
        *fingerprint(df, seed),
        sum(size.cast("long") + _BYTES_PER_VALUE for size in column_sizes).alias(
            "bytes"
        ),
        struct("*").alias("row"),
    )
    copy_counts = checkpoint_and_release(
        keyed.groupBy(FINGERPRINT).agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        )
    )
    max_copies, total_rows, total_bytes = (
        value or 0
        for value in copy_counts.agg(
            F.max("copies"), F.sum("copies"), F.sum("bytes")
        ).first()
    )
    num_buckets = max(total_bytes // bucket_bytes + 1, num_shards)

    bucket_col = pmod(xxhash64(*FINGERPRINT, "copy"), lit(num_buckets)).alias("bucket")
    bucket_counts = explode_copies(copy_counts, max_copies).groupBy(bucket_col).count()
    bucket_stats = running_totals(bucket_counts, [], ["bucket"], ["count"]).select(
        "bucket", "count", "running_count"
    )

    def shuffle_bucket(bucket: pa.Table, stats: pa.Table) -> pa.Table:
        if stats["count"].to_pylist() != [len(bucket)]:
            raise RuntimeError("the input changed between the two passes")
        bucket_id, count, end_offset = (column[0].as_py() for column in stats.columns)
        canonical_order = np.lexsort(
            [bucket[name].to_numpy() for name in ("copy", *FINGERPRINT)]
        )
        order = canonical_order[
            fisher_yates(count, np.random.default_rng([seed, bucket_id]))
        ]
        return pa.table(
            {
                "row": bucket["row"].take(order),
                "position": np.arange(end_offset - count, end_offset),
            }
        )

    bucketed = number_duplicates(keyed, max_copies).select(
        bucket_col, "copy", *FINGERPRINT, "row"
    )
    schema = bucketed.select("row", col("bucket").alias("position")).schema
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(bucket_stats.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return (
        shuffled.withColumn(
            "shard", expr(f"position * {num_shards} div {max(total_rows, 1)}")
        )
        .withColumn(
            "slot",
            expr(
                f"position - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
        .select("row.*", col("shard").cast("int"), "slot")
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new ``path`` as Parquet partitioned by shard, and read it back."""
    sharded = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return (
        df.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(*map(quoted, sharded.columns))
    )
