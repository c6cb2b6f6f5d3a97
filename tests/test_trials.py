from __future__ import annotations

import pytest
from panelrisk.plans.saved_models import gain_importance
from panelrisk.plans.trials import trial_log_merge
from tests.helpers import assert_same_table
from tests.odd_tables import make_edge_case_tables, write_tables

AUC_SCHEMA = "auc_train double, auc_test1 double, auc_test2 double"


def test_incremental_trial_log_merge_matches_full_merge(spark, odd, tmp_path):
    logs = {
        name: table
        for name, table in make_edge_case_tables().items()
        if name.endswith("trials")
    }
    late_dir = write_tables(
        tmp_path / "late", {name: log.slice(60) for name, log in logs.items()}
    )
    early_dir = write_tables(
        tmp_path / "early", {name: log.slice(0, 90) for name, log in logs.items()}
    )
    for batch_dir in (late_dir, early_dir, late_dir):
        merged_df = trial_log_merge(spark, batch_dir, tmp_path / "out")
    assert_same_table(merged_df, trial_log_merge(spark, odd))
    assert len(list(tmp_path.glob("out/trials/*"))) == 2


def test_gain_importance_writes_one_file_per_model_sorted_by_rank(
    spark, tiny, tmp_path
):
    gain_importance(spark, tiny, tmp_path)
    files = list(tmp_path.glob("importance/*/*.csv"))
    assert len(files) == len({path.parent for path in files}) == 3
    for path in files:
        ranks = [
            int(line.rpartition(",")[2]) for line in path.read_text().splitlines()[1:]
        ]
        assert ranks == list(range(1, len(ranks) + 1))
