from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import create_map, lit

from panelrisk.llm.queries import shuffled_shards
from panelrisk.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import read_pandas
from tests.llm.corpus import to_multiset, documents


def assert_balanced_contiguous_shards(sharded_df, num_shards: int) -> None:
    positions = to_multiset(sharded_df.select("shard", "slot"))
    sizes = [
        sum(shard == shard_id for shard, _ in positions)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert positions == Counter(
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    )


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24 and all(
        abs(count - 1000) < 130 for count in counts.values()
    )


def test_write_shards_preserves_edge_case_rows_and_distributes_duplicates(
    spark, at_scale, tmp_path
):
    rows = [(i, f"text {i}") for i in range(400)] + [(7, "again")] * 200
    rows += [(None, None), (None, "1"), (1, None), (2, ""), (3, "long " * 200_000)]
    docs = documents(spark, rows).withColumn("tags", create_map(lit("key"), "doc_id"))
    sharded_df = write_shards(
        docs.withColumn("SLOT", lit("replaced")),
        str(tmp_path / "shards"),
        7,
        bucket_bytes=50_000,
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert to_multiset(sharded_df.select("doc_id", "text")) == Counter(rows)
    assert_balanced_contiguous_shards(sharded_df, 7)
    assert (
        max(to_multiset(sharded_df.where("text = 'again'").select("shard")).values())
        < 45
    )
    rerun_df = shuffle_into_shards(docs.repartition(5), 7, bucket_bytes=50_000)
    assert to_multiset(rerun_df.drop("tags")) == to_multiset(sharded_df.drop("tags"))


def test_shuffle_order_is_uncorrelated_with_input_and_across_seeds(spark):
    first, second = (
        shuffle_into_shards(spark.range(5000), 3, seed)
        .toPandas()
        .sort_values(["shard", "slot"])
        .id
        for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([first, second, np.roll(first, 1), np.arange(5000)]) - np.eye(4)
        ).max()
        < 0.05
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_balanced_contiguous_shards(shuffle_into_shards(spark.range(3), 40), 40)
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 4).collect() == []
    )


def test_shuffled_shards_job_on_sample_data(spark, tiny):
    sharded_df = shuffled_shards(spark, tiny)
    docs = read_pandas(tiny, "documents")
    assert_balanced_contiguous_shards(sharded_df, 40)
    texts = zip(docs.doc_id, map(str.encode, docs.text))
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    assert to_multiset(sharded_df.select("doc_id", "size", "text_crc32")) == expected
