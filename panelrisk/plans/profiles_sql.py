"""DuckDB reference queries for the exact profiling jobs."""

from panelrisk.plans.features_sql import CUSTOMER_FEATURE_MATRIX, RESPONSE_FEATURES
from panelrisk.plans.inputs_sql import (
    MEASURES,
    PANEL_CTE,
    PCT_MISSING,
    SAVED_SPLITS_CTE,
    STATUS_CTE,
    unpivot_categoricals_sql,
    unpivot_sql,
    profile_columns_sql,
)

MEASURE_PROFILE = f"""
WITH {PANEL_CTE}
SELECT measure, {profile_columns_sql((1, 5, 25, 50, 75, 95, 99))}, {PCT_MISSING} AS pct_missing
FROM ({unpivot_sql("panel", "s_2", MEASURES, "measure")})
GROUP BY measure
"""

MONTHLY_MEASURE_QUALITY = f"""
WITH {PANEL_CTE},
monthly AS (
    SELECT CAST(date_trunc('month', s_2) AS DATE) AS month_start, measure, count(*) AS statement_count,
           {PCT_MISSING} AS pct_missing, avg(x) AS mean_value, median(x) AS median_value,
           stddev_samp(x) AS std_value
    FROM ({unpivot_sql("panel", "s_2", MEASURES, "measure")})
    WHERE s_2 IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.mean_value AS previous_mean
FROM monthly this
LEFT JOIN monthly earlier
    ON earlier.measure = this.measure AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
"""

RESPONSE_RATE_PROFILE = f"""
SELECT dummy, {profile_columns_sql((25, 50, 75))}
FROM (SELECT dummy, rate_12m AS x FROM ({RESPONSE_FEATURES}))
GROUP BY dummy
"""

LEVEL_DEFAULT_RATES = f"""
WITH {PANEL_CTE}, {STATUS_CTE}
SELECT column_name, level_text, count(*) AS customers, count(target) AS labelled,
       count(*) FILTER (target = 1) AS defaults, avg(target) AS default_rate
FROM (
    SELECT DISTINCT customer_id, column_name, level_text FROM ({unpivot_categoricals_sql()})
    WHERE s_2 BETWEEN DATE '2017-04-01' AND DATE '2018-03-31'
) JOIN status USING (customer_id)
WHERE is_active
GROUP BY ALL
"""

SPLIT_FEATURE_SHIFT = f"""
WITH {SAVED_SPLITS_CTE},
sides AS (
    SELECT feature, x, split_name = 'train' AS in_train,
           unnest(CASE WHEN in_train THEN ['test1', 'test2'] ELSE [split_name] END) AS holdout
    FROM saved_values
),
gaps AS (
    SELECT *, abs(
        count(x) FILTER (in_train) OVER up_to / nullif(count(x) FILTER (in_train) OVER whole, 0)
        - count(x) FILTER (NOT in_train) OVER up_to / nullif(count(x) FILTER (NOT in_train) OVER whole, 0)
    ) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY holdout, feature), up_to AS (PARTITION BY holdout, feature ORDER BY x)
)
SELECT holdout AS split_name, feature, avg(x) FILTER (in_train) AS train_mean,
       avg(x) FILTER (NOT in_train) AS holdout_mean,
       avg(100 * CAST(x IS NULL AS INTEGER)) FILTER (in_train) AS train_pct_missing,
       avg(100 * CAST(x IS NULL AS INTEGER)) FILTER (NOT in_train) AS holdout_pct_missing,
       max(gap) AS max_cdf_gap
FROM gaps
GROUP BY holdout, feature
HAVING NOT bool_and(in_train)
"""

FEATURE_MATRIX_SCREEN = f"""
SELECT feature, {PCT_MISSING} AS pct_missing, min(x) AS min_value, max(x) AS max_value,
       avg(x) FILTER (target = 0) AS paying_mean, avg(x) FILTER (target = 1) AS defaulting_mean
FROM (SELECT feature, target, feature_value AS x FROM ({CUSTOMER_FEATURE_MATRIX}))
GROUP BY feature
"""
