from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from panelrisk.llm import frames
from panelrisk.sources.tables import create_local_dataframe
from tests.llm.corpus import to_multiset


def test_explode_copies_emits_each_copy_once_and_spreads_large_counts_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_COPIES_PER_STEP", 10)
    counts = (1, 10, 11, 100, 101, 2345)
    counts_df = create_local_dataframe(
        spark, [(count,) for count in counts], "copies long"
    )
    exploded_df = frames.explode_copies(counts_df, frames.max_copy_count(counts_df))
    assert to_multiset(exploded_df) == Counter(
        (count, i + 1) for count in counts for i in range(count)
    )
    partitions = (
        exploded_df.select("copies", spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert sum(row.copies == 2345 for row in partitions) >= min(
        spark.sparkContext.defaultParallelism, 8
    )
