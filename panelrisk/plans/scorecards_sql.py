"""DuckDB reference queries for the exact scorecard jobs."""

from panelrisk.plans.inputs_sql import CURRENT_SCORES_CTE, SCORES_CTE, auc

ROC_AUC_BY_SPLIT = (
    f"WITH {SCORES_CTE} SELECT * FROM {auc('scores', 'scorecard, split_name')}"
)

ROC_CURVE_POINTS = f"""
WITH {SCORES_CTE}
SELECT DISTINCT scorecard, split_name, y_hat,
       count(*) FILTER (target = 1) OVER at_or_above AS true_positives,
       count(*) FILTER (target = 0) OVER at_or_above AS false_positives,
       true_positives / nullif(count(*) FILTER (target = 1) OVER whole, 0) AS tpr,
       false_positives / nullif(count(*) FILTER (target = 0) OVER whole, 0) AS fpr
FROM scores
WHERE target IS NOT NULL AND y_hat IS NOT NULL
WINDOW whole AS (PARTITION BY scorecard, split_name),
       at_or_above AS (PARTITION BY scorecard, split_name ORDER BY y_hat DESC)
"""

SCORE_DECILES = f"""
WITH {SCORES_CTE}
SELECT scorecard, CAST(1 + 10 * below // scored AS INTEGER) AS decile, count(*) AS row_count,
       min(y_hat) AS min_y_hat, max(y_hat) AS max_y_hat, avg(y_hat) AS mean_y_hat, count(target) AS labelled,
       count(*) FILTER (target = 1) AS defaults, avg(target) AS default_rate
FROM (
    SELECT *, rank() OVER (PARTITION BY scorecard ORDER BY y_hat) - 1 AS below,
           count(*) OVER (PARTITION BY scorecard) AS scored
    FROM scores WHERE y_hat IS NOT NULL
)
GROUP BY ALL
"""

AUC_DIFFERENCE_TEST = f"""
WITH {CURRENT_SCORES_CTE},
paired AS (
    SELECT customer_id, r.scorecard AS rival, c.split_name, c.target, c.y_hat AS held, r.y_hat AS offered
    FROM latest c JOIN latest r USING (customer_id)
    WHERE c.scorecard = 'champion' AND r.scorecard <> 'champion' AND c.target + c.y_hat + r.y_hat IS NOT NULL
),
placed AS (
    SELECT a.rival, a.split_name, a.customer_id, a.target,
           avg(1 + sign(a.held - b.held) * (a.target - b.target)) / 2 AS held,
           avg(1 + sign(a.offered - b.offered) * (a.target - b.target)) / 2 AS offered
    FROM paired a LEFT JOIN paired b ON a.rival = b.rival AND a.split_name = b.split_name AND a.target = 1 - b.target
    GROUP BY 1, 2, 3, 4
)
SELECT rival, split_name, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       avg(held) FILTER (target = 1) AS auc_champion, avg(offered) FILTER (target = 1) AS auc_rival,
       sqrt(var_samp(offered - held) FILTER (target = 1) / positives
            + var_samp(offered - held) FILTER (target = 0) / negatives) AS std_error,
       CASE WHEN std_error > 1e-9 THEN (auc_rival - auc_champion) / std_error END AS z_score
FROM placed
GROUP BY rival, split_name
"""
