"""Streaming file sources, and sinks with exactly-once semantics across restarts.

Each job processes all available data and then exits. Its checkpoint is stored in its output directory, so
rerunning it with the same directory processes only the new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelrisk.functions.missing import normalize_missing
from panelrisk.sources.tables import table_path
from panelrisk.sources.upserts import UpsertTable

# Process a backlog in micro-batches of about this size to limit the work lost if the job is interrupted.
BATCH_BYTES = 256 * 2**30


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    """Read a table as a stream in file arrival order, normalizing missing values to null."""
    # The file source requires a directory or a glob. Braces turn the path into a glob that matches a single name.
    pattern = table_path(data_dir, f"{{{table_name}}}")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    return normalize_missing(reader.parquet(pattern))


def run_available_now(writer: DataStreamWriter, path: str) -> None:
    """Run the streaming query that writes to ``path`` until it has processed all available files."""
    query = (
        writer.option("checkpointLocation", f"{path}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_updates(
    updates: DataFrame,
    table: UpsertTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate in each micro-batch and return the updated table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # Replayed batch: its rows are already written, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df) if transform else batch_df, batch_id)

    run_available_now(
        updates.writeStream.outputMode("update").foreachBatch(upsert_batch), table.path
    )
    return table.read()


def sync_aggregate_table(
    updates: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the table at ``path`` and return the updated table."""
    return upsert_updates(
        updates, UpsertTable(updates.sparkSession, path, updates.schema, keys)
    )
