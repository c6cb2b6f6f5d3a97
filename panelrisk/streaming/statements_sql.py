"""DuckDB reference queries for the output of the statement streaming jobs once all input has been processed."""

from panelrisk.plans.deliveries_sql import ACCEPTED
from panelrisk.plans.features_sql import IN_WINDOW
from panelrisk.plans.inputs_sql import (
    HORIZONS,
    LIFETIME_COLUMNS,
    MEASURES,
    PANEL_CTE,
    TREE_PATHS_CTE,
    STATUS_CTE,
    format_each,
    feature_rows_sql,
    unpivot_sql,
    tree_scores_sql,
    eligible_statements_sql,
)

STREAM_STATEMENT_INGEST = f"""
WITH {ACCEPTED}
SELECT CAST(date_trunc('month', s_2) AS DATE) AS month_start, count(*) AS statement_count,
       count(DISTINCT customer_id) AS customers, coalesce(sum(b_15), 0) AS balance_sum,
       coalesce(sum(s_18), 0) AS spend_sum
FROM accepted
GROUP BY ALL
"""

STREAM_CUSTOMER_FEATURES = f"""
WITH {PANEL_CTE}
SELECT customer_id, measure, {LIFETIME_COLUMNS}, {format_each(f"avg(x) FILTER ({IN_WINDOW}) AS mean_{{0}}m", HORIZONS)}
FROM ({unpivot_sql(eligible_statements_sql(), "customer_id, s_2", MEASURES, "measure")})
GROUP BY ALL
"""

STREAM_CUSTOMER_STATUS = (
    f"WITH {PANEL_CTE}, {STATUS_CTE} SELECT * EXCLUDE (disputed) FROM status"
)

STREAM_STATEMENT_SCORING = f"""
WITH RECURSIVE {PANEL_CTE}, {STATUS_CTE}, {TREE_PATHS_CTE}
SELECT customer_id, statement_count, y_hat, y_hat < 0.65 AS accepted
FROM {tree_scores_sql(feature_rows_sql("panel"))} JOIN status USING (customer_id)
"""
