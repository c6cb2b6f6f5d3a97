"""Common table expressions and helpers shared by the DuckDB SQL reference queries."""

from __future__ import annotations

from collections.abc import Iterable

MEASURES = "p_1 p_2 b_1 b_2 b_3 b_4 b_15 s_1 s_3 s_4 s_18 d_1 d_2 d_3 d_4 d_5 r_1 r_2 r_3 r_4".split()
CATEGORICALS = "b_30 b_38 d_114 d_116 d_117 d_120 d_126 d_63 d_64 d_66 d_68".split()
CODED_CATEGORICALS = [name for name in CATEGORICALS if name not in ("d_63", "d_64")]
SAVED_FEATURES = """
    p_1_mean p_1_mean_3m p_1_min_6m b_1_mean_3m b_2_min_3m b_3_max b_15_mean_6m b_15_mean_12m s_3_std_3m
    s_4_mean_9m s_18_mean_3m s_18_mean_6m d_1_mean_3m d_1_std_12m d_2_mean d_3_max_6m d_4_mean_9m r_1_max_3m
    r_2_sum s_2_days_since_last_statement d_to_r_ratio b_30_1_0_ever_response_3m b_38_10_0_response_rate_6m
    d_68_6_0_response_rate_12m
""".split()
HORIZONS = (3, 6, 9, 12)


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each value and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def nan_to_null_sql(table: str, columns: Iterable[str]) -> str:
    """Build a query that replaces NaN with null in ``columns``."""
    return f"SELECT * REPLACE ({format_each('CASE WHEN NOT isnan({0}) THEN {0} END AS {0}', columns)}) FROM {table}"


def unpivot_sql(
    table: str, id_columns: str, value_columns: list[str], name_column: str
) -> str:
    """Build a query that unpivots ``value_columns``, with their names in ``name_column`` and values in ``x``."""
    return f"SELECT {id_columns}, unnest({value_columns}) AS {name_column}, unnest([{', '.join(value_columns)}]) AS x FROM {table}"


PANEL_CTE = f"panel AS ({nan_to_null_sql('statements', MEASURES + CODED_CATEGORICALS)})"


def eligible_statements_sql(panel: str = "panel") -> str:
    """Build a subquery for statements with a non-null customer ID, dated on or before the cutoff."""
    return f"(SELECT * FROM {panel} WHERE customer_id IS NOT NULL AND s_2 <= DATE '2018-04-30')"


STATUS_CTE = f"""
status AS (
    SELECT customer_id, count(*) AS statement_count, min(s_2) AS first_date, max(s_2) AS last_date,
           CAST(DATE '2018-03-31' - max(s_2) AS INTEGER) AS days_since_last_statement,
           max(target) FILTER (s_2 = first_day) AS target,
           count(DISTINCT target) = 2 AS disputed,
           bool_or(s_2 BETWEEN DATE '2018-01-01' AND DATE '2018-03-31') AS is_active
    FROM (SELECT *, min(s_2) OVER (PARTITION BY customer_id) AS first_day FROM {eligible_statements_sql()})
    GROUP BY customer_id
)"""

EXPOSURE_CTE = """
exposure AS (
    SELECT customer_id, count(*) AS statement_count, avg(s_18) AS s_avg, avg(b_15) AS b_avg
    FROM panel
    WHERE customer_id IS NOT NULL AND s_2 BETWEEN DATE '2017-10-01' AND DATE '2018-03-31'
    GROUP BY customer_id
)"""


def unpivot_categoricals_sql(
    panel: str = "panel", id_columns: str = "customer_id, s_2"
) -> str:
    """Build a query that unpivots the panel to one row per statement and non-null categorical."""
    code_exprs = ", ".join(
        name if name in CODED_CATEGORICALS else "NULL" for name in CATEGORICALS
    )
    level_exprs = ", ".join(
        f"CAST({name} AS INTEGER) || '_0'" if name in CODED_CATEGORICALS else name
        for name in CATEGORICALS
    )
    return f"""
    SELECT * FROM (
        SELECT {id_columns}, unnest({CATEGORICALS}) AS column_name, unnest([{code_exprs}]) AS code,
               unnest([{level_exprs}]) AS level_text
        FROM {panel}
    ) WHERE level_text IS NOT NULL"""


def vocabulary(panel: str = "panel") -> str:
    """Build the ``vocabulary`` CTE: the panel's categorical levels, indexed within each column."""
    return f"""
vocabulary AS (
    SELECT column_name, level_text,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY min(code), level_text) - 1 AS INTEGER)
               AS level_no,
           column_name || '_' || level_text AS dummy, count(*) AS statement_count
    FROM ({unpivot_categoricals_sql(panel)})
    GROUP BY column_name, level_text
)"""


LIFETIME_COLUMNS = """
    count(x) AS value_count, avg(x) AS mean_value, coalesce(sum(x), 0) AS sum_value, min(x) AS min_value,
    max(x) AS max_value, stddev_samp(x) AS std_value"""


def feature_rows_sql(
    panel: str, dates: str = "(VALUES (DATE '2018-03-31', DATE '2018-04-30'))"
) -> str:
    """Build a subquery of long-format features for the active customers at each (as-of, cutoff) date pair.

    The output columns are ``customer_id``, ``as_of``, ``feature`` and ``x``. Response features are sparse:
    a row exists only if the customer had that categorical level within the feature's window.
    """
    delinquency_risk_columns = [
        name for name in MEASURES + CODED_CATEGORICALS if name[:2] in ("d_", "r_")
    ]
    return f"""(
    WITH seen AS (
        SELECT * FROM {panel} JOIN {dates} dates(as_of, cutoff) ON s_2 <= cutoff
        WHERE customer_id IS NOT NULL
        QUALIFY bool_or(s_2 > as_of - INTERVAL 3 MONTH AND s_2 <= as_of) OVER (PARTITION BY customer_id, as_of)
    ), windowed AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id, as_of, months) AS window_size
        FROM (SELECT *, unnest({list(HORIZONS)}) AS months FROM seen)
        WHERE s_2 > as_of - to_months(months) AND s_2 <= as_of
    ), family_means AS (
        SELECT customer_id, as_of, avg(mean) FILTER (name[1] = 'd') AS d_avg,
               avg(mean) FILTER (name[1] = 'r') AS r_avg
        FROM (
            SELECT customer_id, as_of, name, avg(x) AS mean
            FROM ({unpivot_sql("seen", "customer_id, as_of", delinquency_risk_columns, "name")})
            GROUP BY ALL
        )
        GROUP BY ALL
    ), marks AS (
        SELECT customer_id, as_of, months, window_size, column_name || '_' || level_text AS dummy, count(*) AS marked
        FROM ({unpivot_categoricals_sql("windowed", "customer_id, as_of, months, window_size")})
        GROUP BY ALL
    )
    SELECT customer_id, as_of, measure || '_' || unnest(['mean', 'sum', 'min', 'max', 'std']) AS feature,
           unnest([avg(x), coalesce(sum(x), 0), min(x), max(x), stddev_samp(x)]) AS x
    FROM ({unpivot_sql("seen", "customer_id, as_of", MEASURES, "measure")})
    GROUP BY customer_id, as_of, measure
    UNION ALL
    SELECT customer_id, as_of, measure || '_' || unnest(['mean', 'min', 'max', 'std']) || '_' || months || 'm',
           unnest([avg(x), min(x), max(x), stddev_samp(x)])
    FROM ({unpivot_sql("windowed", "customer_id, as_of, months", MEASURES, "measure")})
    GROUP BY customer_id, as_of, measure, months
    UNION ALL
    SELECT customer_id, as_of, 's_2_days_since_last_statement', as_of - max(s_2) FROM seen GROUP BY 1, 2
    UNION ALL
    SELECT customer_id, as_of, unnest(['d_avg', 'r_avg', 'd_to_r_ratio']),
           unnest([d_avg, r_avg, d_avg / nullif(r_avg, 0)])
    FROM family_means
    UNION ALL
    SELECT customer_id, as_of, dummy || unnest(['_response_rate_', '_ever_response_']) || months || 'm',
           unnest([marked / window_size, 1])
    FROM marks
)"""


SAVED_SPLITS_CTE = f"""
saved AS ({nan_to_null_sql("split_features", SAVED_FEATURES)}),
saved_values AS ({unpivot_sql("saved", "customer_id, split_name, target", SAVED_FEATURES, "feature")})"""

# ``paths`` has one row per scoring model node and ancestor split, with the branch that leads to the node.
TREE_PATHS_CTE = """
splits AS (SELECT * FROM tree_splits WHERE model_name = 'final'),
leaves AS (SELECT * FROM tree_leaves WHERE model_name = 'final'),
nodes AS (
    SELECT node_id, tree_no, cover, false AS is_leaf FROM splits
    UNION ALL
    SELECT node_id, tree_no, cover, true FROM leaves
),
edges AS (
    SELECT n.node_id, s.node_id AS split_id, n.node_id = s.left_id AS on_left, s.feature,
           n.cover / s.cover AS share
    FROM splits s JOIN nodes n ON n.node_id IN (s.left_id, s.right_id) AND n.tree_no = s.tree_no
),
paths AS (
    SELECT * FROM edges
    UNION ALL
    SELECT p.node_id, e.split_id, e.on_left, e.feature, e.share FROM paths p JOIN edges e ON e.node_id = p.split_id
)"""


def tree_traversal_sql(feature_rows: str, keys: str = "customer_id") -> str:
    """Build a subquery with ``keys``, ``node_id``, ``tree_no`` and ``leaf_value`` for each visited tree node."""
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT {keys}, feature, x FROM {feature_rows}
        WHERE feature IN (SELECT feature FROM splits) OR feature = 's_2_days_since_last_statement'
    ), walk AS (
        SELECT {keys}, unnest((SELECT list(node_id) FROM nodes ANTI JOIN edges USING (node_id))) AS node_id
        FROM (SELECT DISTINCT {keys} FROM inputs)
        UNION ALL
        SELECT {keys},
               CASE WHEN coalesce(
                        coalesce(x, CASE WHEN inputs.feature IS NULL THEN 0 END) <= threshold, missing_left
                    ) THEN left_id ELSE right_id END
        FROM walk JOIN splits USING (node_id) LEFT JOIN inputs USING ({keys}, feature)
    )
    SELECT {keys}, node_id, tree_no, leaf_value FROM walk LEFT JOIN leaves USING (node_id)
)"""


def tree_scores_sql(feature_rows: str, keys: str = "customer_id") -> str:
    """Build a subquery that applies the scoring model and returns ``keys``, ``margin`` and ``y_hat``."""
    return f"""(
    SELECT {keys}, sum(leaf_value ORDER BY tree_no) AS margin, 1 / (1 + exp(-margin)) AS y_hat
    FROM {tree_traversal_sql(feature_rows, keys)}
    GROUP BY {keys}
)"""


SCORES_CTE = f"scores AS ({nan_to_null_sql('score_log', ['y_hat'])})"

CURRENT_SCORES_CTE = f"""
{SCORES_CTE},
latest AS (
    SELECT * FROM scores
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scorecard, customer_id
        ORDER BY scored_at DESC, y_hat DESC NULLS LAST, target DESC NULLS LAST, split_name DESC
    )
)"""


def auc(table: str, group_by: str, score_column: str = "y_hat") -> str:
    """Build a subquery with ``positives``, ``negatives`` and ``auc`` per group, using the rank-sum formula."""
    return f"""(
    SELECT {group_by}, count(*) FILTER (usable AND target = 1) AS positives,
           count(*) FILTER (usable AND target = 0) AS negatives,
           (sum(mid_rank) FILTER (usable AND target = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by}, usable ORDER BY {score_column})
                  + (count(*) OVER (PARTITION BY {group_by}, usable, {score_column}) - 1) / 2 AS mid_rank
        FROM (SELECT *, target IS NOT NULL AND {score_column} IS NOT NULL AS usable FROM {table})
    )
    GROUP BY {group_by}
)"""


def profile_columns_sql(percentiles: Iterable[int]) -> str:
    """Build the aggregate expressions for summary statistics of column ``x``."""
    percentile_exprs = format_each(
        "quantile_cont(x, {0} / 100) AS p{0:02d}", percentiles
    )
    return f"""count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           {percentile_exprs}, max(x) AS max_value"""


PCT_MISSING = "100 * (count(*) - count(x)) / count(*)"
