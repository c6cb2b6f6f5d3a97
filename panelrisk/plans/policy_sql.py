"""DuckDB SQL reference queries for the exact policy jobs."""

from panelrisk.plans.inputs_sql import (
    CURRENT_SCORES_CTE,
    EXPOSURE_CTE,
    PANEL_CTE,
    TREE_PATHS_CTE,
    SAVED_SPLITS_CTE,
    STATUS_CTE,
    feature_rows_sql,
    tree_scores_sql,
)
from panelrisk.plans.saved_models_sql import MONTHLY_PD_HISTORY

_ANNUAL_REVENUE = (
    "coalesce(CASE WHEN target = 0 THEN 12 * (0.02 * b_avg + 0.001 * s_avg) END, 0)"
)

PORTFOLIO_CTE = f"""
{PANEL_CTE}, {EXPOSURE_CTE}, {CURRENT_SCORES_CTE},
portfolio AS (SELECT latest.*, b_avg, s_avg FROM latest LEFT JOIN exposure USING (customer_id))"""

_OUTCOME_COLUMNS = f"""
       count(*) FILTER (y_hat < threshold) AS accepted,
       count(*) FILTER (y_hat < threshold AND target = 1) AS defaults,
       coalesce(defaults / nullif(accepted, 0), 0) AS default_rate,
       coalesce(sum({_ANNUAL_REVENUE}) FILTER (y_hat < threshold), 0) AS revenue"""


def _strategy_sql(group_by: str) -> str:
    return f"""
SELECT {group_by}, count(*) AS customers, {_OUTCOME_COLUMNS}
FROM (SELECT *, unnest(CAST([0.6, 0.65, 0.93] AS DOUBLE[])) AS threshold FROM portfolio)
GROUP BY {group_by}
"""


ACCEPTANCE_STRATEGY = f"""
WITH RECURSIVE {PANEL_CTE}, {STATUS_CTE}, {EXPOSURE_CTE}, {TREE_PATHS_CTE},
portfolio AS (
    SELECT y_hat, target, b_avg, s_avg
    FROM {tree_scores_sql(feature_rows_sql("panel"))} JOIN status USING (customer_id) LEFT JOIN exposure USING (customer_id)
)
{_strategy_sql("threshold")}"""

EXPECTED_VALUE_STRATEGY = f"""
WITH RECURSIVE {PANEL_CTE}, {EXPOSURE_CTE}, {TREE_PATHS_CTE},
portfolio AS (
    SELECT y_hat, (1 - y_hat) * 12 * (0.02 * b_avg + 0.001 * s_avg) AS revenue
    FROM {tree_scores_sql(feature_rows_sql("panel"))} LEFT JOIN exposure USING (customer_id)
)
SELECT threshold, count(*) AS customers, count(*) FILTER (y_hat < threshold) AS accepted,
       count(revenue) FILTER (y_hat < threshold) AS priced,
       coalesce(sum(y_hat) FILTER (y_hat < threshold), 0) AS expected_defaults,
       coalesce(expected_defaults / nullif(accepted, 0), 0) AS expected_default_rate,
       coalesce(sum(revenue) FILTER (y_hat < threshold), 0) AS expected_revenue
FROM (SELECT *, unnest(CAST([0.6, 0.65, 0.93] AS DOUBLE[])) AS threshold FROM portfolio)
GROUP BY threshold
"""

SAVED_SPLIT_STRATEGY = f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {TREE_PATHS_CTE},
portfolio AS (
    SELECT split_name, y_hat, target, list_avg([b_15_mean_6m, b_15_mean_12m]) AS b_avg,
           list_avg([s_18_mean_3m, s_18_mean_6m]) AS s_avg
    FROM saved JOIN {tree_scores_sql("saved_values")} USING (customer_id)
)
{_strategy_sql("split_name, threshold")}"""

SCORED_PORTFOLIO = f"""
WITH {PORTFOLIO_CTE}
SELECT scorecard, customer_id, split_name, target, y_hat, b_avg, s_avg, (y_hat < 0.65) IS TRUE AS accepted,
       CASE WHEN accepted THEN {_ANNUAL_REVENUE} ELSE 0 END AS revenue
FROM portfolio
"""

THRESHOLD_STRATEGY = (
    f"WITH {PORTFOLIO_CTE} {_strategy_sql('scorecard, split_name, threshold')}"
)

ACCEPTANCE_FRONTIER = f"""
WITH {PORTFOLIO_CTE}
SELECT DISTINCT ON (scorecard, y_hat) scorecard, y_hat, count(*) OVER up_to AS accepted,
       count(*) FILTER (target = 1) OVER up_to AS defaults, defaults / accepted AS default_rate,
       sum({_ANNUAL_REVENUE}) OVER up_to AS revenue
FROM portfolio
WHERE y_hat IS NOT NULL
WINDOW up_to AS (PARTITION BY scorecard ORDER BY y_hat)
"""

THRESHOLD_UNDER_DEFAULT_CAP = f"""
WITH {PORTFOLIO_CTE},
tried AS (SELECT *, unnest(range(101)) / 100 AS threshold FROM portfolio),
on_train AS (
    SELECT scorecard, threshold, unnest([5, 10, 15]) AS cap_pct,
           count(*) FILTER (split_name = 'train' AND y_hat < threshold) AS taken,
           count(*) FILTER (split_name = 'train' AND y_hat < threshold AND target = 1) AS failed
    FROM tried GROUP BY scorecard, threshold
),
chosen AS (
    SELECT scorecard, cap_pct, max(threshold) AS threshold FROM on_train
    WHERE 100 * failed <= cap_pct * taken GROUP BY ALL
)
SELECT scorecard, cap_pct, split_name, threshold, {_OUTCOME_COLUMNS}
FROM portfolio JOIN chosen USING (scorecard)
GROUP BY scorecard, cap_pct, split_name, threshold
"""

POLICY_SWAP_SETS = f"""
WITH {PORTFOLIO_CTE}
SELECT rival,
       CASE WHEN y_hat < 0.65 AND rival_y_hat < 0.65 THEN 'both' WHEN y_hat < 0.65 THEN 'champion'
            WHEN rival_y_hat < 0.65 THEN 'rival' ELSE 'neither' END AS accepted_by,
       count(*) AS customers, count(*) FILTER (target = 1) AS defaults, sum({_ANNUAL_REVENUE}) AS revenue_at_stake
FROM portfolio JOIN (SELECT customer_id, scorecard AS rival, y_hat AS rival_y_hat FROM latest) USING (customer_id)
WHERE scorecard = 'champion' AND rival <> 'champion'
GROUP BY ALL
"""

POLICY_BAND_TEMPLATE = """
    CASE WHEN {0} < 0.6 THEN 'conservative' WHEN {0} < 0.65 THEN 'standard' WHEN {0} < 0.93 THEN 'aggressive'
         ELSE 'declined' END"""

POLICY_MIGRATION = f"""
SELECT *, customers / sum(customers) OVER (PARTITION BY as_of, from_policy) AS share
FROM (
    SELECT as_of, {POLICY_BAND_TEMPLATE.format("previous_y_hat")} AS from_policy, {POLICY_BAND_TEMPLATE.format("y_hat")} AS to_policy,
           count(*) AS customers
    FROM ({MONTHLY_PD_HISTORY})
    WHERE previous_y_hat IS NOT NULL
    GROUP BY ALL
)
"""
