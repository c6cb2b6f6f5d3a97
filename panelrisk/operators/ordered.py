"""Running totals and ranks that scale to arbitrarily large groups.

A standard window function processes each group in one task. This module range-partitions the rows into slices,
applies the window within each slice, and offsets the result by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    isnull,
    lit,
    row_number,
    spark_partition_id,
)

from panelrisk.sources.workspace import materialize

SLICE = "_slice"
_OFFSET = "_opening"


def with_slice_id(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into contiguous, evenly sized slices and add the partition ID as ``SLICE``.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        SLICE, spark_partition_id()
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<column>``, including the current row, and the group's ``total_<column>``.

    ``order_cols`` must be unique within a group: aggregate ties first, or append a key as a tiebreaker.
    """
    sliced_df = materialize(with_slice_id(df, group_cols, order_cols))

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = sliced_df.groupBy(*group_cols, SLICE).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    # Carry the preceding totals forward in one offset row per slice to avoid a join.
    offsets_df = slice_totals_df.select(
        *group_cols,
        SLICE,
        lit(True).alias(_OFFSET),
        *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols],
    )

    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(
        desc_nulls_last(_OFFSET), *order_cols
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_exprs = {
        f"running_{name}": F.sum(name).over(running_window) for name in value_cols
    }
    total_exprs = {
        f"total_{name}": first(f"total_{name}").over(running_window)
        for name in value_cols
    }
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_exprs | total_exprs)
        .where(isnull(_OFFSET))
        .drop(SLICE, _OFFSET)
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    ranked_df = running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_cols, ["_row"]
    )
    return ranked_df.select(*df.columns, col("running__row").alias(rank_col))


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based rank.

    Spark applies the limit in every task before the shuffle, so this is safe for groups of any size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= k)
