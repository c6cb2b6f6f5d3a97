"""SparkSession setup and session-level configuration for dates, column roles and size limits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from panelrisk.functions.dates import month_ends
from panelrisk.spec import CATEGORICALS, PanelSpec

Result = TypeVar("Result")

AS_OF_SETTING = "spark.panelrisk.asOf"
CUTOFF_SETTING = "spark.panelrisk.cutoff"
COLUMNS_SETTING = "spark.panelrisk.columns"
CATEGORICALS_SETTING = "spark.panelrisk.categoricals"
BALANCE_SETTING = "spark.panelrisk.balance"
SPEND_SETTING = "spark.panelrisk.spend"
MODEL_DIR_SETTING = "spark.panelrisk.modelDir"
EXPOSURE_MONTHS = 6

# Defaults for the ``spark.panelrisk.<name>`` limits on data collected to the driver or sent to every task.
# A job that exceeds a limit fails rather than truncating its result.
LIMITS = {
    # Each categorical level expands to eight features.
    "maxLevels": 20_000,
    "maxColumns": 10_000,
    "maxNodes": 1_000_000,
    "maxUnits": 10_000,
    # Explaining a leaf requires a lookup table of 2**depth entries.
    "maxExplainedDepth": 10,
}

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wide panels that exceed it
    # run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has one entry per customer, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("panelrisk").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_panel_spec(spark: SparkSession, schema: StructType, **overrides) -> PanelSpec:
    """Build a ``PanelSpec`` from the schema and session settings, with ``overrides`` taking precedence."""
    return PanelSpec.of(schema, **(get_panel_settings(spark) | overrides))


def limit(spark: SparkSession, name: str) -> int:
    """Return the configured value of a limit, falling back to its default in ``LIMITS``."""
    return int(spark.conf.get(f"spark.panelrisk.{name}", None) or LIMITS[name])


def get_panel_settings(spark: SparkSession) -> dict[str, object]:
    """Return the session's date settings and its categorical, balance and spend column names."""
    categoricals_conf = spark.conf.get(CATEGORICALS_SETTING, ",".join(CATEGORICALS))
    return get_session_dates(spark) | {
        "categoricals": tuple(filter(None, categoricals_conf.split(","))),
        "balance": spark.conf.get(BALANCE_SETTING, PanelSpec.balance),
        "spend": spark.conf.get(SPEND_SETTING, PanelSpec.spend),
    }


def get_session_dates(spark: SparkSession) -> dict[str, date]:
    """Return the ``PanelSpec`` dates configured in the session.

    The as-of date is also the default cutoff and the end of an exposure period of six calendar months.
    """
    dates = {}
    if date_str := spark.conf.get(AS_OF_SETTING, None):
        as_of = date.fromisoformat(date_str)
        exposure_start = month_ends(as_of, EXPOSURE_MONTHS)[0].replace(day=1)
        dates = {
            "as_of": as_of,
            "cutoff": as_of,
            "exposure_start": exposure_start,
            "exposure_end": as_of,
        }
    if date_str := spark.conf.get(CUTOFF_SETTING, None):
        dates["cutoff"] = date.fromisoformat(date_str)
    return dates


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently in threads that inherit the caller's Spark job group and tags."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
