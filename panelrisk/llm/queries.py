"""Jobs that run each corpus operator on a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from panelrisk.llm.chat_trees import ChatFormat, build_trees, read_conversations
from panelrisk.llm.decontamination import find_contamination
from panelrisk.llm.frames import explode_copies, max_copy_count, checkpoint_and_release
from panelrisk.llm.jaccard import find_similar_documents
from panelrisk.llm.mixing import mix_sources, word_count
from panelrisk.llm.repeats import remove_repeats
from panelrisk.llm.search import quantize, top_inner_products
from panelrisk.llm.sharding import write_shards
from panelrisk.llm.token_counts import count_tokens
from panelrisk.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from panelrisk.llm.warc import payload_index, read_archives, write_archives
from panelrisk.sources.tables import table_path
from panelrisk.sources.workspace import resolve_output_dir

TOKEN_LIMIT = 512
QUANTIZATION = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and return the per-page payload index."""
    path = f"{resolve_output_dir(spark, 'archived_pages', out_dir)}/archives"
    write_archives(corpus_table(spark, data_dir, "pages"), path)
    return payload_index(read_archives(spark, path))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(corpus_table(spark, data_dir, "documents"), tokenizer_path)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def conversation_digests(
    turns: DataFrame, out_dir: str | None = None, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Write conversations as prefix trees, read them back as a trainer would, and hash the turns and loss text."""
    spark = turns.sparkSession
    path = f"{resolve_output_dir(spark, 'conversation_digests', out_dir)}/chat_trees"
    build_trees(turns, chat_format).write.parquet(path, compression="zstd")
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return read_conversations(spark.read.parquet(path), chat_format).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings; return each document's removal counts and remaining-text hash."""
    return remove_repeats(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the ten others with the highest inner product after quantization."""
    vectors = corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", QUANTIZATION)
    )
    return top_inner_products(
        vectors.where(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to ``SOURCE_WEIGHTS`` and report how many words each document contributes."""
    docs = corpus_table(spark, data_dir, "documents")
    grouped_docs = docs.groupBy("doc_id", "source", word_count("text").alias("size"))
    copy_counts = checkpoint_and_release(grouped_docs.agg(count("*").alias("copies")))
    docs = explode_copies(copy_counts, max_copy_count(copy_counts))
    mix = mix_sources(docs, SOURCE_WEIGHTS, col("size"))
    samples_by_doc = docs.unionByName(mix.rows, allowMissingColumns=True).groupBy(
        docs.columns
    )
    sampled_sizes = samples_by_doc.agg(
        (col("size") * count_distinct("epoch")).alias("taken")
    )
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    return sampled_sizes.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents in random order to ``SHARDS`` shards of equal row counts and return their locations."""
    path = f"{resolve_output_dir(spark, 'shuffled_shards', out_dir)}/shards"
    text = coalesce("text", lit("")).cast("binary")
    return write_shards(
        corpus_table(spark, data_dir, "documents"), path, SHARDS
    ).select(
        "doc_id",
        (length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_similar_documents(corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the third of document ids whose labels must be excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored = corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited copy of a benchmark item."""
    return find_contamination(
        corpus_table(spark, data_dir, "documents"),
        corpus_table(spark, data_dir, "benchmark"),
    )
