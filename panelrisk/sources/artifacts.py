"""Read and write artifacts for downstream jobs and users, as Parquet or as CSV that round-trips losslessly."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelrisk.functions.columns import quoted
from panelrisk.sources.workspace import qualify_path, create_overwrite_writer

CSV_OPTIONS = {"header": True, "escape": '"'}

# An unquoted empty field is null and a quoted one is an empty string. Spark's CSV reader only
# distinguishes them if nullValue is set to a non-empty sentinel.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0"}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV output, writing nulls as empty fields and preserving leading and trailing whitespace."""
    writer = (
        create_overwrite_writer(df, path)
        .options(**CSV_OPTIONS)
        .partitionBy(*partition_by)
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV output, failing if the header or any value does not match the schema."""
    reader = spark.read.options(**CSV_OPTIONS, **KEEP_EMPTY_STRING_OPTIONS)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def materialize_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV output and read it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def materialize_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Overwrite a Parquet output and read it back."""
    create_overwrite_writer(df, path).options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return read_with_matching_schema(df, path)


def materialize_bucketed_table(
    df: DataFrame, path: str, num_buckets: int, key: str, **options
) -> DataFrame:
    """Overwrite a Parquet output bucketed by ``key`` and read it back with its bucketing metadata.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps the data files.
    """
    spark = df.sparkSession
    table_name = f"panelrisk_{uuid.uuid4().hex}"
    writer = (
        create_overwrite_writer(df, path).options(**options).bucketBy(num_buckets, key)
    )
    writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")


def read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet output with the schema and column order of ``df``."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def write_manifest(spark: SparkSession, directory: str, manifest: dict) -> None:
    """Write a directory's JSON manifest. It is written last, so it also serves as a completion marker."""
    manifest_df = spark.range(1, numPartitions=1).select(lit(json.dumps(manifest)))
    create_overwrite_writer(manifest_df, manifest_path(directory)).text(
        manifest_path(directory)
    )


def read_manifest(spark: SparkSession, directory: str) -> dict:
    """Read the manifest written by ``write_manifest``."""
    return json.loads(spark.read.text(manifest_path(directory)).first().value)


def manifest_path(directory: str) -> str:
    """Return the path to a directory's manifest."""
    return f"{directory}/manifest"
