"""Exact top-k inner-product search with cover trees over both the queries and the data.

Both sides are hash-partitioned into blocks by id, so duplicate vectors do not cause skew, and each block is indexed
once. Each task searches one query tree against a few data trees and emits ``k`` candidates per query, from which
Spark selects the global top ``k``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from panelrisk.llm.arrays import RaggedArray, concat_ranges
from panelrisk.llm.cover_tree import CoverTree, DualTreeSearch
from panelrisk.llm.frames import checkpoint_and_release
from panelrisk.operators.ordered import top_k

# An inner product cannot overflow its type as long as both squared norms are below this limit.
_MAX_SQUARED_NORM = {"long": 9.2e18, "double": 1e300}


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if that does not fit a 64-bit integer."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_rows: int = 2048,
    trees_per_task: int = 4,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an ``embedding`` array. Scores are exact integers if both hold integers, and
    doubles otherwise. Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of
    them. ``skip_own_id`` excludes matches with the query's own id. ``block_rows`` and ``trees_per_task`` only affect
    partitioning.

    A row is dropped if its id or vector is null, or if a component is null, non-finite or large enough to overflow a
    score. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically largest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, block_rows, trees_per_task) < 1:
        raise ValueError("k and the sizes of blocks and tasks must be positive")
    inputs = queries, vectors
    is_integral = all(
        isinstance(df.select("embedding").schema[0].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, vectors = (
        checkpoint_and_release(_clean_vectors(df, element_type)) for df in inputs
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, vectors)
    ]
    num_query_blocks, num_data_blocks = (count // block_rows + 1 for count, _ in shapes)
    dim = max(size or 1 for _, size in shapes)
    num_tree_groups = -(-num_data_blocks // trees_per_task)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    query_trees = _build_cover_trees(
        queries, num_query_blocks, dim, element_type
    ).withColumn("lane", explode_range(num_tree_groups))
    data_trees = _build_cover_trees(
        vectors, num_data_blocks, dim, element_type
    ).withColumn("lane", col("block") % num_tree_groups)
    data_trees = data_trees.withColumn("block", explode_range(num_query_blocks))

    def search_trees(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not len(query_table):
            return pa.table({})
        searcher = DualTreeSearch(CoverTree.from_row(query_table, 0), k + skip_own_id)
        for row in range(len(data_table)):
            searcher.search(CoverTree.from_row(data_table, row))
        query_ids = searcher.queries.ids.repeat(
            [len(match_ids) for match_ids in searcher.ids]
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(searcher.ids),
                "score": np.concatenate(searcher.scores),
            }
        )

    cogrouped = query_trees.groupBy("block", "lane").cogroup(
        data_trees.groupBy("block", "lane")
    )
    candidates = cogrouped.applyInArrow(
        search_trees, f"query_id long, vec_id long, score {element_type}"
    )
    candidates = (
        candidates.where(col("query_id") != col("vec_id"))
        if skip_own_id
        else candidates
    )
    ranked = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM[element_type])
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _build_cover_trees(
    vectors: DataFrame, num_blocks: int, dim: int, element_type: str
) -> DataFrame:
    """Return one row per non-empty block with its serialized cover tree and block id."""

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        components = RaggedArray.of_lists(block["embedding"])
        points = np.zeros((len(block), dim), components.values.dtype)
        points[components.owners, concat_ranges(0, components.lengths)] = (
            components.values
        )
        return (
            CoverTree.build(block["vec_id"].to_numpy(), points)
            .to_row()
            .append_column("block", block["block"][:1])
        )

    partitioned = vectors.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
    return partitioned.groupBy("block").applyInArrow(
        build_tree, f"{CoverTree.row_schema(element_type)}, block long"
    )
