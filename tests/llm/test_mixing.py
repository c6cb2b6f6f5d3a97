from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from panelrisk.llm.hypergeometric import (
    hypergeometric,
    multivariate_hypergeometric,
    allocate_shard_quotas,
)
from panelrisk.llm.mixing import MixParams, mix_sources
from panelrisk.llm.queries import source_mix
from panelrisk.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan, read_pandas
from tests.llm.corpus import to_multiset, add_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 0, 3, 2], 20_000
    sample = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(4), col("id")
    )
    frequencies = spark.range(trials).groupBy(sample.alias("drawn")).count().collect()
    assert len(frequencies) == 11
    for outcome, observed in frequencies:
        expected = (
            trials * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert sum(outcome) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_large_hypergeometric_samples_have_expected_mean_and_stddev(spark):
    sample = hypergeometric(
        *(lit(n).cast("long") for n in (10**6, 300_000, 500_000)), col("id")
    )
    mean, stddev = (
        spark.range(1000).select(sample.alias("k")).agg(avg("k"), F.stddev("k")).first()
    )
    assert mean == pytest.approx(150_000, abs=30) and stddev == pytest.approx(
        math.sqrt(500_000 * 0.21 / 2), rel=0.1
    )


def test_shard_allocation_meets_quotas_and_balances_shards(spark):
    quotas = {0: 9000, 1: 1, 2: 0, 3: 1234}
    allocations = allocate_shard_quotas(
        create_local_dataframe(spark, quotas.items(), "kind int, quota long"), 300, 0
    ).toPandas()
    for kind, quota in quotas.items():
        group = allocations[allocations.kind == kind]
        assert sorted(
            i
            for start, n in zip(group["first"], group["count"])
            for i in range(start, start + n)
        ) == list(range(quota))
    shard_sizes = allocations.groupby("shard")["count"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(300))
        and shard_sizes.max() - shard_sizes.min() == 1
    )


def test_mix_of_edge_case_rows_meets_targets_regardless_of_partitioning(
    spark, at_scale
):
    rows = [(i, "w " * (1 + i % 9), "hot") for i in range(900)] + [
        (1000 + i, "w\tw", "Rare") for i in range(20)
    ]
    rows += [(2000 + i, "w " * 5, None) for i in range(90)] + [
        (None, "w " * 5, None)
    ] * 2
    rows += [(3000, None, "hot"), (3001, "", "wordless")]
    docs = add_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA)
    ).withColumn("Shard", lit("replaced"))
    params = MixParams(block_size=30, shard_size=400)
    mix = mix_sources(docs, (5, 2, 1), params=params)
    assert mix.rows.columns == [*docs.columns[:-1], "epoch", "shard", "slot"]
    assert not any(
        keyword in get_physical_plan(mix.rows)
        for keyword in ("Python", "Pandas", "Arrow")
    )

    # Of the 5,000-word budget, "Rare" and null are capped at three times their size, and "hot" gets the remainder.
    targets = {"Rare": 120, "hot": 3500, "wordless": 0, None: 1380}
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )
    mixed_rows = mix.rows.collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len((row.text or "").split())
    assert all(
        abs(word_counts[source] - target) <= 4.5 for source, target in targets.items()
    )
    copy_counts = Counter(
        (row.source, row.doc_id) for row in mixed_rows if row.doc_id is not None
    )
    assert {(source, count) for (source, _), count in copy_counts.items()} == {
        ("hot", 1),
        ("Rare", 3),
        (None, 3),
    }
    shard_sizes = Counter(row.shard for row in mixed_rows)
    assert sorted((row.shard, row.slot) for row in mixed_rows) == [
        (s, i) for s in range(13) for i in range(shard_sizes[s])
    ]
    assert to_multiset(
        mix_sources(docs.repartition(5), (5, 2, 1), params=params).rows
    ) == Counter(map(tuple, mixed_rows))


def test_named_weights_exclude_unlisted_sources(spark):
    docs = create_local_dataframe(
        spark, [(i, "w", "abc"[i % 3]) for i in range(300)], SCHEMA
    )
    mix = mix_sources(docs, {"a": 4, "b": 1}, params=MixParams(share=0.5))
    assert to_multiset(mix.rows.select("source")) == {("a",): 120, ("b",): 30}
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(docs, [1], params=MixParams(max_sources=2))


def test_duplicate_rows_are_sampled_individually_and_spread_across_shards(spark):
    docs = create_local_dataframe(
        spark,
        [(0, "w", "copied")] * 3000 + [(i, "w", "varied") for i in range(1, 3001)],
        SCHEMA,
    )
    mixed_rows = mix_sources(
        docs, (1, 3), params=MixParams(block_size=20)
    ).rows.collect()
    assert Counter(row.source for row in mixed_rows) == {"copied": 1500, "varied": 4500}
    assert (
        max(Counter(row.shard for row in mixed_rows if row.source == "copied").values())
        < 500
    )


def test_source_mix_reports_every_duplicate_row(spark, tmp_path):
    rows = [(1, "w w", "a")] * 4 + [(None, "w", "b")] * 6
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = source_mix(spark, str(tmp_path)).select("doc_id", "target", "taken")
    assert to_multiset(report) == {
        (1, 10.0, 2): 3,
        (1, 10.0, 4): 1,
        (None, 4.0, 1): 4,
        (None, 4.0, 0): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(create_local_dataframe(spark, [], SCHEMA), [1]).rows.collect() == []
    )


def test_source_mix_meets_targets_on_sample_data(spark, small):
    result = (
        source_mix(spark, small)
        .toPandas()
        .merge(read_pandas(small, "documents"), how="right")
    )
    assert (result.taken <= 3 * result["size"]).all() and not (
        result.taken % result["size"]
    ).any()
    for _, group in result.groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2
