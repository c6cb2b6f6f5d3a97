"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from panelrisk.functions.columns import quoted
from panelrisk.sources.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DOCUMENT_KEY = ["document", "version"]
DOCUMENT_KEY_SCHEMA = "document long, version long"
FINGERPRINT = ["first_hash", "second_hash"]
_COPIES_PER_STEP = 1024


def document_key() -> list[Column]:
    """Build a non-null composite key from ``doc_id`` and ``text`` that also handles null or duplicate ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("document"),
        xxhash64(isnull("doc_id"), "text").alias("version"),
    ]


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Select the document key, ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        *document_key(),
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
    )


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the unchanged rows of ``docs`` whose document key is (``semi``) or is not (``anti``) in ``keys``."""
    wrapped = docs.select(*document_key(), struct("*").alias("row"))
    return wrapped.join(keys.select(DOCUMENT_KEY), DOCUMENT_KEY, how).select("row.*")


def fingerprint(df: DataFrame, seed: int) -> list[Column]:
    """Build the ``FINGERPRINT`` columns: two seeded hashes over all columns, regardless of type."""
    columns = [col(quoted(name)) for name in df.columns]
    hash_inputs = [
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    ]
    return [
        xxhash64(lit(2 * seed + index), *hash_inputs).alias(name)
        for index, name in enumerate(FINGERPRINT)
    ]


def max_copy_count(copy_counts: DataFrame) -> int:
    """Return the maximum of ``copies``, or 0 if the DataFrame is empty."""
    return copy_counts.agg(F.max("copies")).first()[0] or 0


def number_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Add a ``copy`` number to the rows of each ``FINGERPRINT``, of which there are at most ``max_copies``.

    The shuffle is skipped if there are no duplicates.
    """
    if max_copies <= 1:
        return explode_copies(df.withColumn("copies", lit(1).cast("long")), max_copies)
    first_values = [first(name).alias(name) for name in df.drop(*FINGERPRINT).columns]
    return explode_copies(
        df.groupBy(FINGERPRINT).agg(count("*").alias("copies"), *first_values),
        max_copies,
    )


def explode_copies(df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each row into ``copies`` rows (at most ``max_copies``), numbered from 1 in ``copy``.

    Large counts are split into progressively smaller ranges and repartitioned, so no single task generates all copies.
    """

    def explode_range(stride: int) -> Column:
        last = least(col("copies"), col("copy") + (stride * _COPIES_PER_STEP - 1))
        return explode(sequence("copy", last, lit(stride).cast("long")))

    df = df.withColumn("copy", lit(1).cast("long"))
    strides = [
        _COPIES_PER_STEP**level
        for level in range(max_copies.bit_length(), 0, -1)
        if _COPIES_PER_STEP**level < max_copies
    ]
    if strides:
        skewed = df.where(col("copies") > _COPIES_PER_STEP)
        for stride in strides:
            skewed = skewed.withColumn("copy", explode_range(stride)).repartition(
                df.sparkSession.sparkContext.defaultParallelism
            )
        df = df.where(col("copies") <= _COPIES_PER_STEP).union(skewed)
    return df.withColumn("copy", explode_range(1))


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    A job with several large shuffles then only needs disk space for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame captures the setting when it is created, so other queries in the session are not affected.
        df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(df)


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on a potentially skewed join key.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle. An aggregate
    grouped by the join key does not, unless it is materialized first.
    """
    return df.join(checkpoint_and_release(aggregated), key, how)
