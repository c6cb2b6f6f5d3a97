"""DuckDB SQL reference queries for the panel jobs."""

from panelrisk.plans.inputs_sql import (
    CATEGORICALS,
    CODED_CATEGORICALS,
    EXPOSURE_CTE,
    PANEL_CTE,
    STATUS_CTE,
    eligible_statements_sql,
    vocabulary,
)

# The dummy column name for each categorical value in a row, or null if the value is missing.
_ROW_DUMMY_NAMES = ", ".join(
    f"'{name}_' || "
    + (f"CAST({name} AS INTEGER) || '_0'" if name in CODED_CATEGORICALS else name)
    for name in CATEGORICALS
)

CUTOFF_PANEL = f"""
WITH {PANEL_CTE}
SELECT *, CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY s_2) AS INTEGER) AS date_no FROM {eligible_statements_sql()}
"""

CATEGORY_VOCABULARY = f"""
WITH {PANEL_CTE}, {vocabulary()}
SELECT * REPLACE (CASE WHEN level_no > 0 THEN dummy END AS dummy) FROM vocabulary
"""

ONE_HOT_STATEMENTS = f"""
WITH {PANEL_CTE}, {vocabulary()}
SELECT customer_id, s_2, target, [CAST(list_contains(own, dummy) AS INTEGER) FOR dummy IN dummies] AS flags
FROM (
    SELECT *, [{_ROW_DUMMY_NAMES}] AS own, (
        SELECT list(dummy ORDER BY list_position({CATEGORICALS}, column_name), level_no)
        FROM vocabulary WHERE level_no > 0
    ) AS dummies
    FROM panel
)
"""

FROZEN_VOCABULARY_ENCODING = f"""
WITH {PANEL_CTE}, {vocabulary("(SELECT * FROM panel WHERE s_2 <= DATE '2018-03-31')")}
SELECT customer_id, s_2, [name FOR name IN own IF list_contains(kept, name)] AS dummies,
       [{CATEGORICALS}[i] FOR i IN range(1, 12) IF NOT list_contains(coalesce(known, []), own[i])] AS unseen
FROM (
    SELECT *, [{_ROW_DUMMY_NAMES}] AS own, (SELECT list(dummy) FROM vocabulary) AS known,
           (SELECT list(dummy) FROM vocabulary WHERE level_no > 0) AS kept
    FROM panel WHERE s_2 > DATE '2018-03-31'
)
"""

STATEMENT_RECENCY = f"WITH {PANEL_CTE}, {STATUS_CTE} SELECT customer_id, last_date, days_since_last_statement FROM status"

EARLIEST_LABEL = f"WITH {PANEL_CTE}, {STATUS_CTE} SELECT customer_id, first_date, target, disputed FROM status"

EXPOSURE_AVERAGES = f"WITH {PANEL_CTE}, {EXPOSURE_CTE} SELECT * FROM exposure"
