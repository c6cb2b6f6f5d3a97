"""DuckDB reference queries for the saved-model jobs."""

from panelrisk.plans.inputs_sql import (
    PANEL_CTE,
    TREE_PATHS_CTE,
    SAVED_SPLITS_CTE,
    SAVED_FEATURES,
    auc,
    format_each,
    feature_rows_sql,
    tree_traversal_sql,
    tree_scores_sql,
)

_NETWORK_SCORES_CTE = f"""
layers AS (
    SELECT model_name, layer_no, list({{'kind': activation, 'bias': bias, 'weights': weights}} ORDER BY unit_no)
               AS units
    FROM network_units GROUP BY ALL
),
signals AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM layers)) AS model_name, customer_id, 1 AS layer_no,
           [{format_each("coalesce({0}, 0)", SAVED_FEATURES)}] AS signal
    FROM saved
    UNION ALL
    SELECT model_name, customer_id, layer_no + 1, [
        CASE u.kind WHEN 'relu' THEN greatest(u.bias + list_dot_product(u.weights, signal), 0)
                    WHEN 'tanh' THEN tanh(u.bias + list_dot_product(u.weights, signal))
                    ELSE 1 / (1 + exp(-u.bias - list_dot_product(u.weights, signal))) END
        FOR u IN units
    ]
    FROM signals JOIN layers USING (model_name, layer_no)
),
network_scores AS (
    SELECT model_name, customer_id, signal[1] AS y_hat FROM signals ANTI JOIN layers USING (model_name, layer_no)
)"""

PD_BATCH_SCORING = f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {TREE_PATHS_CTE}
SELECT customer_id, split_name, target, margin, y_hat
FROM saved JOIN {tree_scores_sql("saved_values")} USING (customer_id)
"""

NETWORK_SCORING = f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {_NETWORK_SCORES_CTE}
SELECT model_name, customer_id, split_name, y_hat FROM network_scores JOIN saved USING (customer_id)
"""

_MONTH_ENDS = """(
    SELECT last_day(DATE '2017-10-01' + to_months(CAST(i AS INTEGER))) AS as_of, as_of AS cutoff
    FROM range(6) month_numbers(i)
)"""

MONTHLY_PD_HISTORY = f"""
WITH RECURSIVE {PANEL_CTE}, {TREE_PATHS_CTE},
history AS MATERIALIZED {tree_scores_sql(feature_rows_sql("panel", _MONTH_ENDS), "customer_id, as_of")}
SELECT this.customer_id, this.as_of, this.y_hat, earlier.y_hat AS previous_y_hat, this.y_hat < 0.65 AS accepted
FROM history this
LEFT JOIN history earlier
    ON earlier.customer_id = this.customer_id AND earlier.as_of = last_day(this.as_of - INTERVAL 1 MONTH)
"""

TREE_VS_NETWORK_BENCHMARK = f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {TREE_PATHS_CTE}, {_NETWORK_SCORES_CTE},
scored AS MATERIALIZED (
    SELECT family, model_name, split_name, target, y_hat
    FROM (
        SELECT 'boosted' AS family, 'final' AS model_name, customer_id, y_hat FROM {tree_scores_sql("saved_values")}
        UNION ALL
        SELECT 'network', * FROM network_scores
    ) JOIN saved USING (customer_id)
    WHERE target IS NOT NULL
)
SELECT family, model_name, split_name, count(*) AS labelled, any_value(auc) AS auc,
       avg(-ln(greatest(CASE target WHEN 1 THEN y_hat ELSE 1 - y_hat END, 1e-15))) AS log_loss
FROM scored JOIN {auc("scored", "family, model_name, split_name")} USING (family, model_name, split_name)
GROUP BY ALL
"""

AUC_BY_TREE_COUNT = f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {TREE_PATHS_CTE},
stages AS (SELECT CAST(unnest(range(10, max(tree_no), 10) || [max(tree_no)]) AS INTEGER) AS tree_count FROM leaves),
scored AS (
    SELECT tree_count, split_name, target, sum(leaf_value ORDER BY tree_no) AS margin
    FROM {tree_traversal_sql("saved_values")} JOIN stages ON tree_no <= tree_count JOIN saved USING (customer_id)
    WHERE target IS NOT NULL
    GROUP BY tree_count, split_name, target, customer_id
)
SELECT tree_count, split_name, positives + negatives AS labelled, auc
FROM {auc("scored", "tree_count, split_name", "margin")}
"""

SINGLE_FEATURE_AUC = f"WITH {SAVED_SPLITS_CTE} SELECT * FROM {auc('saved_values', 'split_name, feature', 'x')}"

TREE_NODE_TRAFFIC = f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {TREE_PATHS_CTE},
visits AS (SELECT node_id, customer_id, target FROM {tree_traversal_sql("saved_values")} JOIN saved USING (customer_id))
SELECT node_id, tree_no, CAST((SELECT count(*) FROM paths WHERE paths.node_id = nodes.node_id) AS INTEGER) AS depth,
       is_leaf, count(customer_id) AS customers, count(*) FILTER (target = 1) AS defaults,
       (SELECT count(*) FROM saved) * cover / max(cover) OVER (PARTITION BY tree_no) AS expected_customers
FROM nodes LEFT JOIN visits USING (node_id)
GROUP BY nodes.node_id, tree_no, is_leaf, cover
"""

GAIN_IMPORTANCE = """
SELECT model_name, feature, count(*) AS split_count, avg(gain * cover) AS mean_gain,
       mean_gain / sum(mean_gain) OVER (PARTITION BY model_name) AS importance,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY mean_gain DESC, feature) AS INTEGER)
           AS feature_rank
FROM tree_splits
GROUP BY model_name, feature
"""

SELECTED_FEATURES = f"""
SELECT feature, coalesce(max(importance) FILTER (model_name = 'model_1'), 0) AS importance_1,
       coalesce(max(importance) FILTER (model_name = 'model_2'), 0) AS importance_2,
       max(importance) AS max_importance, max_importance > 0.005 AS selected
FROM ({GAIN_IMPORTANCE})
WHERE model_name IN ('model_1', 'model_2')
GROUP BY feature
"""
