"""DuckDB reference queries for the output of the score streaming jobs once all input has been processed."""

from panelrisk.plans.inputs_sql import (
    TREE_PATHS_CTE,
    SAVED_SPLITS_CTE,
    SCORES_CTE,
    tree_scores_sql,
)
from panelrisk.plans.policy_sql import POLICY_BAND_TEMPLATE, PORTFOLIO_CTE

STREAM_PD_DECISIONS = f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {TREE_PATHS_CTE}
SELECT customer_id, y_hat, {POLICY_BAND_TEMPLATE.format("y_hat")} AS strictest_policy
FROM {tree_scores_sql("saved_values")}
"""

STREAM_DAILY_ACCEPTANCE = f"""
WITH {SCORES_CTE}
SELECT scorecard, CAST(scored_at AS DATE) AS score_date, count(*) AS scores, count(*) - count(y_hat) AS unscored,
       count(*) FILTER (y_hat < 0.65) AS accepted, count(*) FILTER (y_hat < 0.65 AND target = 1) AS defaults,
       coalesce(defaults / nullif(accepted, 0), 0) AS default_rate, avg(y_hat) AS mean_y_hat
FROM (SELECT DISTINCT * FROM scores)
GROUP BY scorecard, score_date
"""

STREAM_CURRENT_SCORES = f"""
WITH {PORTFOLIO_CTE}
SELECT scorecard, customer_id, scored_at, split_name, target, y_hat, b_avg, s_avg FROM portfolio
"""
