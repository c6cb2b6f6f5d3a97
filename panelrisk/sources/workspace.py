"""Filesystem utilities for the shared directory that stores checkpoints and, by default, job outputs."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Jobs detect completed outputs by the _SUCCESS marker, so enable it even if the cluster has it disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="panelrisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    job_dir = f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    log.info("%s writes to %s", job_name, job_dir)
    return job_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` of each path matching a glob pattern, using the pattern's filesystem."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()


def list_completed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that have a ``_SUCCESS`` marker."""
    return sorted(
        marker.getPath().getParent().getName()
        for marker in _glob_statuses(spark, f"{parent}/*/_SUCCESS")
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of a partition column for the output at ``path``."""
    return [
        status.getPath().getName().partition("=")[2]
        for status in _glob_statuses(spark, f"{path}/{column}=*")
    ]


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` has completed."""
    return bool(_glob_statuses(spark, f"{path}/_SUCCESS"))


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with entries that Spark does not treat as hidden."""
    return any(status.isFile() for status in _glob_statuses(spark, path)) or bool(
        _glob_statuses(spark, f"{path}/[^_.]*")
    )


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` holds data that is not a complete or partial Spark output."""
    spark = rows.sparkSession
    existing = _glob_statuses(spark, path)
    if existing and not _glob_statuses(
        spark, f"{path}/{{_SUCCESS,_temporary,part-00000*}}"
    ):
        if existing[0].isFile() or _glob_statuses(spark, f"{path}/*"):
            raise FileExistsError(
                f"{path} holds something other than an earlier output and is left alone"
            )
    return rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
