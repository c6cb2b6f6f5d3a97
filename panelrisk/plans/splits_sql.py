"""DuckDB reference queries for the train/test split jobs."""

from panelrisk.plans.inputs_sql import SAVED_SPLITS_CTE, SAVED_FEATURES, format_each

STABLE_KEY_SPLIT = """
SELECT DISTINCT customer_id,
       CAST(CAST('0x' || md5('42:' || customer_id)[:8] AS BIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'test1' ELSE 'test2' END AS split_name
FROM statements
WHERE customer_id IS NOT NULL
"""

STAGE_ROW_COUNTS = """
WITH counts AS (
    SELECT count(*) AS all_rows, count(*) FILTER (s_2 <= DATE '2018-04-30') AS kept,
           count(DISTINCT customer_id) FILTER (s_2 <= DATE '2018-04-30') AS customers,
           count(DISTINCT customer_id) FILTER (s_2 BETWEEN DATE '2017-10-01' AND DATE '2018-03-31') AS exposed,
           count(DISTINCT customer_id) FILTER (s_2 BETWEEN DATE '2018-01-01' AND DATE '2018-03-31') AS active,
           CAST(ceil(3 * active / 10) AS BIGINT) AS held, CAST(ceil(held / 2) AS BIGINT) AS test2
    FROM statements
)
SELECT unnest(['read', 'up_to_cutoff', 'customers', 'exposed', 'active', 'train', 'test1', 'test2']) AS stage,
       unnest([all_rows, kept, customers, exposed, active, active - held, held - test2, test2]) AS row_count
FROM counts
"""

SPLIT_ARTIFACT_EXPORT = f"WITH {SAVED_SPLITS_CTE} SELECT * FROM saved"

ZERO_FILLED_INPUTS = f"""
WITH {SAVED_SPLITS_CTE}
SELECT customer_id, split_name, target, [{format_each("coalesce({0}, 0)", SAVED_FEATURES)}] AS inputs,
       {format_each("CAST({0} IS NULL AS INTEGER)", SAVED_FEATURES, " + ")} AS filled_count
FROM saved
"""
