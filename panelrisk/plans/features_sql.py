"""DuckDB SQL reference queries for the feature jobs."""

from panelrisk.plans.inputs_sql import (
    CODED_CATEGORICALS,
    CURRENT_SCORES_CTE,
    HORIZONS,
    LIFETIME_COLUMNS,
    MEASURES,
    PANEL_CTE,
    STATUS_CTE,
    unpivot_categoricals_sql,
    format_each,
    feature_rows_sql,
    unpivot_sql,
    eligible_statements_sql,
    vocabulary,
)

IN_WINDOW = "s_2 > DATE '2018-03-31' - INTERVAL {0} MONTH AND s_2 <= DATE '2018-03-31'"

_TRAILING = f"""
    avg(x) FILTER ({IN_WINDOW}) AS mean_{{0}}m, min(x) FILTER ({IN_WINDOW}) AS min_{{0}}m,
    max(x) FILTER ({IN_WINDOW}) AS max_{{0}}m, stddev_samp(x) FILTER ({IN_WINDOW}) AS std_{{0}}m"""
TRAILING_COLUMNS = format_each(_TRAILING, HORIZONS)

CUSTOMER_FEATURE_MATRIX = f"""
WITH {PANEL_CTE}, {STATUS_CTE}, {vocabulary()},
response_names AS (
    SELECT dummy || kind || unnest({list(HORIZONS)}) || 'm' AS feature
    FROM (SELECT dummy, unnest(['_response_rate_', '_ever_response_']) AS kind FROM vocabulary WHERE level_no > 0)
),
found AS MATERIALIZED {feature_rows_sql("panel")},
responses AS (
    SELECT customer_id, unnest((SELECT list(feature) FROM response_names)) AS feature FROM status WHERE is_active
)
SELECT customer_id, feature, x AS feature_value, target
FROM (
    SELECT customer_id, feature, x FROM found WHERE feature NOT LIKE '%response%'
    UNION ALL
    SELECT customer_id, feature, coalesce(x, 0) FROM responses LEFT JOIN found USING (customer_id, feature)
) JOIN status USING (customer_id)
"""

LIFETIME_STATS = f"""
WITH {PANEL_CTE}
SELECT customer_id, measure, {LIFETIME_COLUMNS}
FROM ({unpivot_sql(eligible_statements_sql(), "customer_id", MEASURES, "measure")})
GROUP BY ALL
"""

TRAILING_STATS = f"""
WITH {PANEL_CTE}
SELECT customer_id, measure, {TRAILING_COLUMNS}
FROM ({unpivot_sql(eligible_statements_sql(), "customer_id, s_2", MEASURES, "measure")})
GROUP BY customer_id, measure
HAVING bool_or({IN_WINDOW.format(3)})
"""

DELINQUENCY_RISK_RATIO = f"""
WITH {PANEL_CTE}
SELECT customer_id,
       list_avg([{format_each("avg({0})", [name for name in MEASURES + CODED_CATEGORICALS if name.startswith("d_")])}]) AS d_avg,
       list_avg([avg(r_1), avg(r_2), avg(r_3), avg(r_4)]) AS r_avg,
       d_avg / nullif(r_avg, 0) AS d_to_r_ratio
FROM {eligible_statements_sql()}
GROUP BY customer_id
"""

_WINDOW_COUNT_COLUMNS = format_each(
    f"count(*) FILTER ({IN_WINDOW}) AS n{{0}}", HORIZONS
)
_RESPONSE_COLUMNS_TEMPLATE = "coalesce(marks.n{0}, 0) / sizes.n{0} AS rate_{0}m, CAST(rate_{0}m > 0 AS INTEGER) AS ever_{0}m"

RESPONSE_FEATURES = f"""
WITH {PANEL_CTE}, {vocabulary()},
sizes AS (
    SELECT customer_id, unnest((SELECT list(dummy) FROM vocabulary WHERE level_no > 0)) AS dummy, {_WINDOW_COUNT_COLUMNS}
    FROM {eligible_statements_sql()} GROUP BY customer_id HAVING n3 > 0
),
marks AS (
    SELECT customer_id, column_name || '_' || level_text AS dummy, {_WINDOW_COUNT_COLUMNS}
    FROM ({unpivot_categoricals_sql()}) GROUP BY ALL
)
SELECT customer_id, dummy, {format_each(_RESPONSE_COLUMNS_TEMPLATE, HORIZONS)} FROM sizes LEFT JOIN marks USING (customer_id, dummy)
"""

POINT_IN_TIME_BACKFILL = f"""
WITH {PANEL_CTE},
windows AS (
    SELECT last_day(DATE '2017-03-01' + to_months(CAST(i AS INTEGER))) AS as_of, unnest({list(HORIZONS)}) AS months
    FROM range(13) month_numbers(i)
)
SELECT customer_id, as_of, months, count(*) AS statement_count,
       CAST(as_of - max(s_2) AS INTEGER) AS days_since_last_statement,
       avg(b_15) AS balance_mean, min(b_15) AS balance_min, max(b_15) AS balance_max,
       stddev_samp(b_15) AS balance_std,
       avg(s_18) AS spend_mean, min(s_18) AS spend_min, max(s_18) AS spend_max, stddev_samp(s_18) AS spend_std
FROM panel JOIN windows ON s_2 > as_of - to_months(months) AND s_2 <= as_of
WHERE customer_id IS NOT NULL
GROUP BY customer_id, as_of, months
QUALIFY min(months) OVER (PARTITION BY customer_id, as_of) = 3
"""

FEATURE_BLOCK_JOIN = f"""
WITH {PANEL_CTE}, {CURRENT_SCORES_CTE},
cells AS MATERIALIZED ({unpivot_sql(eligible_statements_sql(), "customer_id, s_2", MEASURES, "measure")}),
windowed AS (
    SELECT customer_id, measure, months,
           s_2 > DATE '2018-03-31' - to_months(months) AND s_2 <= DATE '2018-03-31' AS seen,
           CASE WHEN seen THEN x END AS y
    FROM (SELECT *, unnest({list(HORIZONS)}) AS months FROM cells)
),
base AS (
    SELECT customer_id,
           CAST(count(DISTINCT months) FILTER (seen) + (customer_id IN (SELECT customer_id FROM latest))::INT AS INT)
               AS blocks_found
    FROM windowed GROUP BY customer_id
),
features AS (
    SELECT customer_id, measure || '_' || unnest(['mean', 'sum', 'min', 'max', 'std']) AS feature,
           unnest([avg(x), coalesce(sum(x), 0), min(x), max(x), stddev_samp(x)]) AS feature_value
    FROM cells GROUP BY customer_id, measure
    UNION ALL
    SELECT customer_id, measure || '_' || unnest(['mean', 'min', 'max', 'std']) || '_' || months || 'm',
           unnest([avg(y), min(y), max(y), stddev_samp(y)])
    FROM windowed GROUP BY customer_id, measure, months
    UNION ALL
    SELECT customer_id, 'score_' || scorecard, y_hat
    FROM (SELECT customer_id, unnest((SELECT list(DISTINCT scorecard) FROM latest)) AS scorecard FROM base)
    LEFT JOIN latest USING (customer_id, scorecard)
)
SELECT unnest(if(blocks_found = 5, ['left', 'inner'], ['left'])) AS join_kind, *
FROM features JOIN base USING (customer_id)
"""
