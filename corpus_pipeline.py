"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output; ``sf_dir`` is the data directory
containing ``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the input columns. Every
stage handles nulls, empty or very long texts and extra columns, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from panelrisk.llm.decontamination import drop_contaminated
from panelrisk.llm.jaccard import drop_near_duplicates
from panelrisk.llm.mixing import mix_sources, word_count
from panelrisk.llm.queries import SHARDS, SOURCE_WEIGHTS, corpus_table, toxicity_model
from panelrisk.llm.sharding import shuffle_into_shards
from panelrisk.llm.toxicity import drop_toxic
from panelrisk.sources.workspace import resolve_output_dir, create_overwrite_writer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on ``labels``. Duplicate rows are kept or dropped together."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a verbatim or edited benchmark item. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Each row appears zero to three times."""
    nested_df = docs.select("source", struct("*").alias("doc"))
    return mix_sources(nested_df, SOURCE_WEIGHTS, word_count("doc.text")).rows.select(
        "doc.*"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a random ``shard`` and ``slot``, overwriting those columns if present."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes a Parquet table that the next one reads."""
    output_root = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        create_overwrite_writer(stage(spark, docs, sf_dir), path).parquet(path)
        docs = spark.read.parquet(path)
    return docs
