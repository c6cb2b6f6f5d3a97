"""DuckDB SQL reference queries for the exact explanation jobs, valid for trees up to depth six."""

from panelrisk.plans.inputs_sql import (
    TREE_PATHS_CTE,
    PCT_MISSING,
    SAVED_SPLITS_CTE,
    format_each,
    profile_columns_sql,
    tree_scores_sql,
)

# Three-point Gauss-Legendre quadrature on [0, 1], which is exact for polynomials up to degree five.
_QUADRATURE_POINTS = "(0.5 - sqrt(0.15)) AS t1, 0.5 AS t2, (0.5 + sqrt(0.15)) AS t3"
_INTEGRAL = "(5 * all1 / own1 + 8 * all2 / own2 + 5 * all3 / own3) / 18"


def _explained_cte(condition: str = "true") -> str:
    """Build a WITH clause defining ``explained``: saved values matching ``condition``, with their attributions."""
    return f"""
WITH RECURSIVE {SAVED_SPLITS_CTE}, {TREE_PATHS_CTE},
factors AS MATERIALIZED (
    SELECT *, {format_each("passing + t{0} * (passes - passing) AS own{0}", (1, 2, 3))}
    FROM (
        SELECT customer_id, p.node_id, p.feature, product(share) AS passing, {_QUADRATURE_POINTS},
               CAST(bool_and(coalesce(x <= threshold, missing_left) = on_left) AS INTEGER) AS passes
        FROM paths p SEMI JOIN leaves USING (node_id)
        JOIN splits s ON s.node_id = p.split_id
        JOIN saved_values v ON v.feature = p.feature
        WHERE {condition}
        GROUP BY customer_id, p.node_id, p.feature
    )
),
attributions AS (
    SELECT customer_id, feature, sum(leaf_value * (passes - passing) * {_INTEGRAL}) AS attribution
    FROM factors
    JOIN (SELECT customer_id, node_id, {format_each("product(own{0}) AS all{0}", (1, 2, 3))} FROM factors GROUP BY ALL)
        USING (customer_id, node_id)
    JOIN leaves USING (node_id)
    GROUP BY ALL
),
explained AS MATERIALIZED (
    SELECT customer_id, split_name, feature, x, coalesce(attribution, 0) AS attribution, (
        SELECT sum(leaf_value * coalesce(reach, 1))
        FROM leaves LEFT JOIN (SELECT node_id, product(share) AS reach FROM paths GROUP BY ALL) USING (node_id)
    ) AS base_value
    FROM saved_values LEFT JOIN attributions USING (customer_id, feature)
    WHERE {condition}
),
ranking AS (
    SELECT split_name, feature, avg(abs(attribution)) AS mean_abs_attribution,
           CAST(row_number() OVER (PARTITION BY split_name ORDER BY mean_abs_attribution DESC, feature) AS INTEGER)
               AS feature_rank
    FROM explained GROUP BY split_name, feature
)"""


SHAPLEY_VALUES = f"""
{_explained_cte()}
SELECT customer_id, feature, x AS feature_value, attribution, base_value FROM explained
"""

SHAPLEY_IMPORTANCE = f"{_explained_cte()} SELECT * FROM ranking"

TOP_FEATURE_REPORT = f"""
{_explained_cte("split_name = 'train'")}
SELECT feature, feature_rank, mean_abs_attribution, {profile_columns_sql((1, 5, 50, 95, 99))},
       {PCT_MISSING} AS pct_missing
FROM explained JOIN ranking USING (feature)
WHERE feature_rank <= 5
GROUP BY ALL
"""

HOLDOUT_BEESWARM = f"""
{_explained_cte("split_name = 'test2'")},
ranges AS (SELECT feature, quantile_cont(x, 0.05) AS low, quantile_cont(x, 0.95) AS high FROM explained GROUP BY ALL)
SELECT customer_id, feature, feature_rank, x AS feature_value,
       CASE WHEN x IS NOT NULL AND low < high THEN least(greatest((x - low) / (high - low), 0), 1) END AS shade,
       attribution
FROM explained JOIN ranking USING (feature) JOIN ranges USING (feature)
WHERE feature_rank < 20
UNION ALL
SELECT customer_id, 'other', 20, NULL, NULL, sum(attribution)
FROM explained JOIN ranking USING (feature)
WHERE feature_rank >= 20
GROUP BY customer_id
"""

HOLDOUT_WATERFALL = f"""
{_explained_cte("split_name = 'test2'")},
steps AS (
    SELECT *, CAST(least(row_number() OVER largest_first, 10) AS INTEGER) AS step_no
    FROM explained
    WINDOW largest_first AS (PARTITION BY customer_id ORDER BY abs(attribution) DESC, feature)
),
bars AS (
    SELECT customer_id, step_no, CASE WHEN step_no < 10 THEN any_value(feature) ELSE 'other' END AS feature,
           CASE WHEN step_no < 10 THEN any_value(x) END AS feature_value, sum(attribution) AS attribution,
           any_value(base_value) AS base_value
    FROM steps GROUP BY customer_id, step_no
)
SELECT *, base_value + sum(attribution) OVER (PARTITION BY customer_id ORDER BY step_no) AS running_margin FROM bars
"""

DECLINE_REASONS = f"""
{_explained_cte()}
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY attribution DESC, feature) AS INTEGER)
           AS reason_no,
       y_hat, feature, x AS feature_value, attribution
FROM explained JOIN {tree_scores_sql("saved_values")} USING (customer_id)
WHERE y_hat >= 0.65 AND attribution > 1e-9
QUALIFY reason_no <= 5
"""
