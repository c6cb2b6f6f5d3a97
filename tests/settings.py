"""Temporary config overrides that force large-data query plans on small inputs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from panelrisk.operators import skew

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set session configs. On exit they revert to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def plans_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins, and lower the skew threshold for pooled accounts."""
    with session_settings(spark, NO_COALESCE | NO_BROADCAST):
        with patch.multiple(skew, POOLED_ROWS=40, BROADCAST_BYTES=-1):
            yield
