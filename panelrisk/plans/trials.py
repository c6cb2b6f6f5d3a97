"""Jobs that process trial logs from past grid searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import trials
from panelrisk.operators.trials import AUC_COLUMNS, BOOSTED_GRID, NETWORK_GRID
from panelrisk.plans.inputs import read_trial_logs
from panelrisk.sources.tables import read_table
from panelrisk.sources.upserts import UpsertTable
from panelrisk.sources.workspace import materialize, resolve_output_dir


def _read_trial_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = trials.append_logs(
        {grid.family: log for grid, log in read_trial_logs(spark, data_dir)}
    )
    return entries.select(
        *[name for name in entries.columns if name not in AUC_COLUMNS], *AUC_COLUMNS
    )


def boosted_stability_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trial with the lowest AUC variance among the top five in each boosted-tree search."""
    log = read_table(spark, data_dir, "boost_trials")
    return trials.most_stable(log, BOOSTED_GRID.parameters, ["search_id"], "entry_id")


def network_stability_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trial with the lowest AUC variance among the top five in each neural network search."""
    log = read_table(spark, data_dir, "network_trials")
    return trials.most_stable(log, NETWORK_GRID.parameters, ["search_id"], "entry_id")


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted and network trials of each search together, including their stability metrics."""
    return trials.leaderboard(_read_trial_entries(spark, data_dir))


def pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the configurations with no completed trial in each logged search."""
    logs = read_trial_logs(spark, data_dir)
    return trials.append_logs(
        {grid.family: trials.unfinished(log, grid) for grid, log in logs}
    )


def grid_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize test AUC and overfitting by hyperparameter value across all searches."""
    logs = read_trial_logs(spark, data_dir)
    return trials.append_logs(
        {grid.family: trials.parameter_effects(log, grid) for grid, log in logs}
    )


def trial_log_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert both trial logs into one table and return the latest attempt for each configuration.

    The table retains every entry, keyed by family and entry ID. This allows attempts to be counted and makes
    the merge idempotent and independent of batching and order.
    """
    path = f"{resolve_output_dir(spark, 'trial_log_merge', out_dir)}/trials"
    entries = _read_trial_entries(spark, data_dir)
    table = UpsertTable(spark, path, entries.schema, ["family", "entry_id"])
    if table.has_version(0):
        entries = materialize(entries.subtract(table.read()))
    if not entries.isEmpty():
        table.upsert(entries)
    return trials.latest_attempts(table.read())
