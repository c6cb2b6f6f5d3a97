"""An exact Jaccard self-join on word shingles, prefix-filtered under multiple global orderings (Rong et al., 2013).

Two sets can only be similar if their prefixes share a token, regardless of the token ordering. A pair is verified
only if it passes this filter under every ordering in use:

1. Hash order needs no statistics and prunes most texts, as too few of their prefix tokens occur in any other prefix.
2. Ascending frequency order assigns the remaining texts to blocks. Each token's blocking key is its ``leader``, the
   first text that contains it, and a text is sent to the block of each prefix token. Near duplicates have few
   distinct leaders, so their sets are replicated only a few times in the shuffle.
3. Additional seeded orderings prune the candidate pairs within each block.

Identical texts are deduplicated before the join, as are texts that differ only in shingles unique to them. Blocks that
are still too large are split into tiles of bounded size, and each tile emits one row per text, never per pair.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelrisk.llm.arrays import RaggedArray, mix64, split_batches
from panelrisk.llm.components import connected_components, find_local_roots
from panelrisk.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_aggregate,
    keyed_documents,
    checkpoint_and_release,
)
from panelrisk.llm.words import Words, ngrams

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_DIGEST_SCHEMA = "digest_high long, digest_low long"
_PRODUCT_WIDTH = 2048


@dataclass(frozen=True)
class JaccardJoinParams:
    """Similarity and partitioning settings for the join. Only the first two fields affect the result."""

    shingle_words: int = 5
    percent: int = 75
    seeded_orders: int = 2
    tile_texts: int = 1024
    tile_tokens: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.tile_texts, self.tile_tokens) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and sizes must be positive"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle set of each text, sorted by hash."""
        return ngrams(
            Words.between_spaces(texts).hashes(), self.shingle_words
        ).as_sets()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs for a match, which is also the minimum size of a matching set."""
        return (sizes * self.percent + 99) // 100


def find_similar_documents(
    docs: DataFrame, params: JaccardJoinParams = JaccardJoinParams()
) -> DataFrame:
    """Cluster the rows of ``docs`` (``doc_id``, ``text``) into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_links`` (the number
    of directly matching rows) for each input row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle becomes a
    single shingle. Two rows match if the intersection of their sets is at least ``percent`` percent of their union.

    Null and blank texts match nothing. Texts are never truncated. Duplicate rows match each other. A row with a null
    id can match but never supplies a component id. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(docs, params).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, params: JaccardJoinParams = JaccardJoinParams()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``find_similar_documents`` component, unchanged.

    Rows with the same id and text are deduplicated, even if they contain no words.
    """
    representative_keys = (
        _assign_components(docs, params)
        .select("first.*")
        .select(DOCUMENT_KEY)
        .distinct()
    )
    rows = docs.select(*document_key(), struct("*").alias("row")).dropDuplicates(
        DOCUMENT_KEY
    )
    return rows.join(representative_keys, DOCUMENT_KEY, "semi").select("row.*")


def _assign_components(docs: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``n_links``, and its component's ``first`` row (id and key)."""
    docs = keyed_documents(docs).withColumns(
        {name: xxhash64(lit(name), "text") for name in _DIGEST_COLUMNS}
    )
    docs = docs.withColumn(
        "itself", struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOCUMENT_KEY)
    )
    rows = checkpoint_and_release(docs.select(*_DIGEST_COLUMNS, "doc_id", "itself"))
    copy_counts = rows.groupBy(_DIGEST_COLUMNS).agg(
        count("*").alias("copies"), F.min("itself").alias("first")
    )
    texts = checkpoint_and_release(
        copy_counts.join(
            _find_isolated_texts(docs, params), _DIGEST_COLUMNS, "left"
        ).withColumn("node", monotonically_increasing_id())
    )

    candidates = texts.where(isnull("isolated_size")).select(
        *_DIGEST_COLUMNS, "node", "copies"
    )
    sets = checkpoint_and_release(
        _shingle_texts(
            docs.select(*_DIGEST_COLUMNS, "text")
            .dropDuplicates(_DIGEST_COLUMNS)
            .join(candidates, _DIGEST_COLUMNS),
            params,
        )
    )
    edges = checkpoint_and_release(
        _build_edges(checkpoint_and_release(_build_prefixes(sets, params)), params)
    )
    texts = checkpoint_and_release(
        texts.join(sets.select("node", "size"), "node", "left")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .select(
            *_DIGEST_COLUMNS,
            "first",
            coalesce("root", "node").alias("root"),
            coalesce("size", "isolated_size").alias("n_shingles"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    texts = join_aggregate(
        texts.drop("first"),
        texts.groupBy("root").agg(F.min("first").alias("first")),
        "root",
    )
    is_blank = col("n_shingles") == 0
    return rows.join(texts, _DIGEST_COLUMNS).select(
        "doc_id",
        "n_shingles",
        when(is_blank, 0).otherwise(col("n_links")).alias("n_links"),
        when(is_blank, col("itself")).otherwise(col("first")).alias("first"),
    )


def _find_isolated_texts(docs: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Return the digests and set sizes of texts that the hash-order prefix filter proves match no other text.

    If two sets match, their prefixes extended by ``k - 1`` tokens share at least ``k`` tokens. Here ``k`` is an
    eighth of the minimum overlap, so a little boilerplate is not enough to keep a text in the join.
    """

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return (params.least_overlap(sizes) + 7) // 8

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = params.shingles(batch["text"])
            min_match_sizes = params.least_overlap(sets.lengths)
            prefix_lengths = (
                sets.lengths - min_match_sizes + min_prefix_overlap(sets.lengths)
            )
            columns = {
                "size": sets.lengths,
                "spare": prefix_lengths - min_prefix_overlap(min_match_sizes),
            }
            columns["prefix"] = sets.heads(prefix_lengths).to_lists()
            yield pa.record_batch(
                {name: batch[name] for name in _DIGEST_COLUMNS} | columns
            )

    schema = f"{_DIGEST_SCHEMA}, size long, spare long, prefix array<long>"
    text_columns = [*_DIGEST_COLUMNS, "size", "spare"]
    return (
        docs.select(*_DIGEST_COLUMNS, "text")
        .mapInArrow(extract_prefixes, schema)
        .select(*text_columns, explode("prefix").alias("token"))
        .groupBy("token")
        .agg(
            *[F.min(name).alias(name) for name in text_columns],
            F.max("digest_high").alias("last_holder"),
        )
        .where(col("digest_high") == col("last_holder"))
        .groupBy(text_columns)
        .agg(count("*").alias("unshared"))
        .where(col("unshared") > col("spare"))
        .select(*_DIGEST_COLUMNS, col("size").alias("isolated_size"))
    )


def _shingle_texts(texts: DataFrame, params: JaccardJoinParams) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = params.shingles(batch["text"])
            columns = {"size": sets.lengths, "tokens": sets.to_lists()}
            yield pa.record_batch(
                {"node": batch["node"], "copies": batch["copies"]} | columns
            )

    schema = "node long, copies long, size long, tokens array<long>"
    return texts.select("node", "copies", "text").mapInArrow(shingle_batches, schema)


def _build_prefixes(sets: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Return each candidate's shared ``tokens`` (rarest first), ``prefix`` length and blocking keys (``leaders``).

    Tokens unique to one text sort first in all subsequent orderings, so only their count is needed.
    """
    postings = sets.select("node", explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), F.min("node").alias("leader")
    )
    shared_tokens = (
        join_aggregate(postings, token_stats.where(col("holders") > 1), "token")
        .repartition("node")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("holders", "leader", "token"))).alias(
                "shared"
            )
        )
    )
    return (
        shared_tokens.join(sets.drop("tokens"), "node")
        .withColumn(
            "prefix", size("shared") - ceil(col("size") * params.percent / 100) + 1
        )
        .where(col("prefix") > 0)
        .withColumn(
            "leaders",
            array_distinct(F.slice("shared.leader", 1, col("prefix").cast("int"))),
        )
        .select(
            "node",
            "copies",
            "size",
            "prefix",
            "leaders",
            col("shared.token").alias("tokens"),
        )
    )


def _build_edges(prefixes: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Build ``node``-to-``root`` edges that span the components, with ``links`` summing to each text's match count.

    Texts with the same size and shared tokens, such as those generated from one template, are equally similar to any
    other text. Only one representative of each such group is compared in the tiles.
    """
    prefixes = prefixes.withColumn(
        "profile",
        struct("size", *[xxhash64(lit(name), "tokens") for name in _DIGEST_COLUMNS]),
    )
    first_values = [
        first(name).alias(name) for name in ("size", "prefix", "leaders", "tokens")
    ]
    representatives = checkpoint_and_release(
        prefixes.groupBy("profile").agg(
            F.min("node").alias("node"), F.sum("copies").alias("copies"), *first_values
        )
    )
    cross_group_edges = checkpoint_and_release(
        _build_tile_edges(representatives.drop("profile"), params)
    )

    members_match = 100 * size("tokens").cast("long") >= params.percent * (
        2 * col("size") - size("tokens")
    )
    groups = representatives.select(
        "profile", "node", when(members_match, col("copies")).alias("within")
    )
    groups = groups.join(
        cross_group_edges.groupBy("node").agg(F.sum("links").alias("outside")),
        "node",
        "left",
    )
    members = join_aggregate(
        prefixes, groups.withColumnRenamed("node", "root"), "profile"
    )
    link_count = coalesce("outside", lit(0)) + coalesce(
        col("within") - col("copies"), lit(0)
    )
    member_edges = members.select("node", "root", link_count.alias("links")).where(
        col("links") > 0
    )
    return member_edges.union(cross_group_edges.withColumn("links", lit(0)))


def _build_tile_edges(prefixes: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Return each matched text's smallest connected node (``root``) and count of directly matching rows, per tile."""
    block_members = prefixes.withColumn("leader", explode("leaders"))
    load_factor = greatest(
        count("*") / params.tile_texts, F.sum(size("tokens")) / params.tile_tokens
    )
    block_stats = block_members.groupBy("leader").agg(
        count("*").alias("visitors"), ceil(load_factor).alias("slices")
    )
    tiles = (
        join_aggregate(block_members, block_stats.where(col("visitors") > 1), "leader")
        .withColumn("slice", pmod(xxhash64("node"), "slices"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
    )
    # Repartition explicitly, or Spark would reuse the join's partitioning and process all tiles of a block in one task.
    by_tile = tiles.repartition("leader", "low", "high").groupBy(
        "leader", "low", "high"
    )
    return by_tile.applyInArrow(
        lambda tile: _match_tile_pairs(tile.sort_by("node"), params),
        "node long, root long, links long",
    )


def _match_tile_pairs(tile: pa.Table, params: JaccardJoinParams) -> pa.Table:
    """Filter and verify the candidate pairs between two slices of a block, or within a single slice."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    nodes, copies, sizes, prefix_lengths, slices = (
        tile[name].to_numpy() for name in ("node", "copies", "size", "prefix", "slice")
    )
    tokens = RaggedArray.of_lists(tile["tokens"])
    leaders = RaggedArray.of_lists(tile["leaders"])

    pairs = _CandidatePairs(
        np.flatnonzero(slices == low),
        np.flatnonzero(slices == high),
        within=low == high,
    )
    # A pair that shares several blocks is counted only in the one with the smallest leader.
    pairs.keep(pairs.overlaps(leaders.where(leaders.values < leader)) == 0)
    for ordered_tokens in _iter_token_orderings(tokens, params.seeded_orders):
        if not pairs.open.size:
            break
        pairs.keep(pairs.overlaps(ordered_tokens.heads(prefix_lengths)) > 0)
    overlaps = pairs.overlaps(tokens)
    pairs.keep(
        100 * overlaps
        >= params.percent * (sizes[pairs.left, None] + sizes[pairs.right] - overlaps)
    )

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[pairs.left] += pairs.open @ copies[pairs.right]
    link_counts[pairs.right] += copies[pairs.left] @ pairs.open
    left, right = pairs.open.nonzero()
    roots = find_local_roots(len(nodes), pairs.left[left], pairs.right[right])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_token_orderings(tokens: RaggedArray, n_seeds: int) -> Iterator[RaggedArray]:
    """Yield the token sets in their input order (rarest first), then in each seeded order."""
    yield tokens
    for seed in range(n_seeds):
        yield RaggedArray(
            mix64(tokens.values.view(np.uint64) + seed), tokens.offsets
        ).as_sets()


class _CandidatePairs:
    """A tile's remaining candidate pairs, as a boolean matrix that drops texts once they have no candidates."""

    def __init__(self, left: np.ndarray, right: np.ndarray, within: bool) -> None:
        self.left, self.right = left, right
        self.open = (
            left[:, None] < right if within else np.ones((len(left), len(right)), bool)
        )

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the candidate pairs selected by ``mask``."""
        remaining = self.open & mask
        rows = remaining.any(axis=1)
        columns = remaining.any(axis=0)
        self.left, self.right, self.open = (
            self.left[rows],
            self.right[columns],
            remaining[rows][:, columns],
        )

    def overlaps(self, sets: RaggedArray) -> np.ndarray:
        """Return the intersection size of each left set with each right set."""
        counts = np.zeros(self.open.shape, np.int64)
        if counts.size:
            left = sets.take(self.left)
            right = sets.take(self.right)
            shared_values = np.intersect1d(left.values, right.values)
            for start in range(0, len(shared_values), _PRODUCT_WIDTH):
                values = shared_values[start : start + _PRODUCT_WIDTH]
                counts += (
                    _incidence_matrix(left, values) @ _incidence_matrix(right, values).T
                ).astype(np.int64)
        return counts


def _incidence_matrix(sets: RaggedArray, values: np.ndarray) -> np.ndarray:
    """Build a 0/1 matrix marking which of the sorted ``values`` each set contains."""
    in_range = sets.where((sets.values >= values[0]) & (sets.values <= values[-1]))
    columns = values.searchsorted(in_range.values)
    is_present = values[columns] == in_range.values
    matrix = np.zeros((len(sets), len(values)), np.float32)
    matrix[in_range.owners[is_present], columns[is_present]] = 1
    return matrix
