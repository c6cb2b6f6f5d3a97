"""DuckDB reference queries for the trial log jobs."""

from itertools import product

from panelrisk.plans.inputs_sql import format_each, nan_to_null_sql

_AUC_COLUMNS = ["auc_train", "auc_test1", "auc_test2"]
_GRIDS = {
    "boosted": {
        "trees": ["50", "100", "300"],
        "lr": ["0.01", "0.1"],
        "subsample": ["50%", "80%"],
        "pct_features": ["50%", "100%"],
        "default_weight": ["1", "5", "10"],
    },
    "network": {
        "hidden_layers": ["2", "4"],
        "nodes": ["4", "6"],
        "activation": ["relu", "tanh"],
        "dropout": ["50%", "0%"],
        "batch_size": ["100", "10000"],
    },
}
_PARAMETERS = [name for grid in _GRIDS.values() for name in grid]
_CONFIGS = {
    family: ["|".join(values) for values in product(*grid.values())]
    for family, grid in _GRIDS.items()
}

_ENTRIES_CTE = f"""
entries AS (
    SELECT *, list_avg([auc_test1, auc_test2]) AS avg_auc_test,
           list_var_samp(list_sort([auc_train, auc_test1, auc_test2])) AS auc_variance,
           auc_train + auc_test1 + auc_test2 IS NOT NULL AS complete
    FROM (
        SELECT 'boosted' AS family, * FROM ({nan_to_null_sql("boost_trials", _AUC_COLUMNS)})
        UNION ALL BY NAME
        SELECT 'network' AS family, * FROM ({nan_to_null_sql("network_trials", _AUC_COLUMNS)})
    )
)"""


def _stability_choice_sql(family: str) -> str:
    return f"""
WITH {_ENTRIES_CTE},
ranked AS (
    SELECT *, row_number() OVER best_first AS place, first_value(entry_id) OVER best_first AS best_entry_id,
           first_value(auc_variance) OVER best_first AS best_variance
    FROM entries
    WHERE family = '{family}' AND avg_auc_test IS NOT NULL
    WINDOW best_first AS (PARTITION BY search_id ORDER BY avg_auc_test DESC, entry_id)
)
SELECT search_id, best_entry_id, best_variance, entry_id, {", ".join(_GRIDS[family])}, avg_auc_test, auc_variance
FROM ranked
WHERE place <= 5
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY auc_variance NULLS LAST, place) = 1
"""


BOOSTED_STABILITY_CHOICE = _stability_choice_sql("boosted")

NETWORK_STABILITY_CHOICE = _stability_choice_sql("network")

TRIAL_LEADERBOARD = f"""
WITH {_ENTRIES_CTE}
SELECT family, entry_id, search_id, avg_auc_test, auc_variance,
       CAST(row_number() OVER best_first AS INTEGER) AS trial_rank
FROM entries
WINDOW best_first AS (PARTITION BY search_id ORDER BY avg_auc_test DESC NULLS LAST, family, entry_id)
"""

PENDING_TRIALS = f"""
WITH {_ENTRIES_CTE},
planned AS (
    SELECT family, search_id, CAST(generate_subscripts(configs, 1) - 1 AS INTEGER) AS trial_no,
           unnest(configs) AS config
    FROM (
        SELECT DISTINCT family, search_id,
               CASE family WHEN 'boosted' THEN {_CONFIGS["boosted"]} ELSE {_CONFIGS["network"]} END AS configs
        FROM entries
    )
)
SELECT family, search_id, trial_no, config, count(entry_id) AS failed_entries
FROM planned
LEFT JOIN (SELECT *, concat_ws('|', {", ".join(_PARAMETERS)}) AS config FROM entries)
    USING (family, search_id, config)
GROUP BY ALL
HAVING bool_or(complete) IS NOT TRUE
"""

GRID_PARAMETER_EFFECTS = f"""
WITH {_ENTRIES_CTE}
SELECT family, parameter_name, parameter_value, count(*) AS entries, count(DISTINCT search_id) AS searches,
       avg(avg_auc_test) AS mean_auc_test, avg(auc_train - avg_auc_test) AS mean_overfit
FROM (
    SELECT *, unnest({_PARAMETERS}) AS parameter_name,
           unnest([{format_each("CAST({0} AS VARCHAR)", _PARAMETERS)}]) AS parameter_value
    FROM entries WHERE complete
)
WHERE parameter_value IS NOT NULL
GROUP BY ALL
"""

TRIAL_LOG_MERGE = f"""
WITH {_ENTRIES_CTE}
SELECT family, entry_id, search_id, {", ".join(_PARAMETERS + _AUC_COLUMNS)}, count(*) OVER reruns AS attempts
FROM entries
WINDOW reruns AS (PARTITION BY family, search_id, {", ".join(_PARAMETERS)})
QUALIFY entry_id = max(entry_id) OVER reruns
"""
