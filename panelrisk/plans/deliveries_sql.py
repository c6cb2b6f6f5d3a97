"""DuckDB SQL reference queries for the delivery jobs."""

from panelrisk.plans.inputs_sql import (
    CATEGORICALS,
    CODED_CATEGORICALS,
    LIFETIME_COLUMNS,
    MEASURES,
    PANEL_CTE,
    TREE_PATHS_CTE,
    format_each,
    feature_rows_sql,
    unpivot_sql,
    tree_scores_sql,
    eligible_statements_sql,
)

_COLUMNS = ["customer_id", "s_2", *MEASURES, *CATEGORICALS, "target"]
_REJECT_REASONS = ("field_count", "no_customer", "bad_date", "bad_number", "bad_target")
_NULL_MARKERS = "('', 'NA', 'NaN', 'N/A', 'null')"
_IS_NUMBER = r"""coalesce(
    regexp_full_match({0}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(try_cast({0} AS DOUBLE)), false)"""

_FIELDS = """
split_lines AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM statement_lines
)"""

_TEXTS = ", ".join(
    f"CASE WHEN fields[{i}] NOT IN {_NULL_MARKERS} THEN fields[{i}] END AS {name}"
    for i, name in enumerate(_COLUMNS, 1)
)

ACCEPTED = f"""
{_FIELDS},
checked AS MATERIALIZED (
    SELECT * EXCLUDE (width), CASE
        WHEN width <> 34 THEN 'field_count'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN (length(s_2) = 10 AND CAST(try_cast(s_2 AS DATE) AS VARCHAR) = s_2) IS NOT TRUE THEN 'bad_date'
        WHEN {format_each(f"{{0}} IS NOT NULL AND NOT {_IS_NUMBER}", MEASURES + CODED_CATEGORICALS, " OR ")} THEN 'bad_number'
        WHEN target NOT IN ('0', '1') THEN 'bad_target'
    END AS fault
    FROM (SELECT file_name, len(fields) AS width, {_TEXTS} FROM split_lines WHERE line_no > 1 AND line_text <> '')
),
accepted AS (
    SELECT * EXCLUDE (fault) REPLACE (
        try_cast(s_2 AS DATE) AS s_2, {format_each("try_cast({0} AS DOUBLE) AS {0}", MEASURES + CODED_CATEGORICALS)},
        try_cast(target AS INTEGER) AS target
    )
    FROM checked WHERE fault IS NULL
)"""

_MERGED = f"""
{PANEL_CTE}, {ACCEPTED},
merged AS (
    SELECT *, CAST(NULL AS VARCHAR) AS source_file FROM panel ANTI JOIN accepted USING (customer_id, s_2)
    UNION ALL
    SELECT DISTINCT * EXCLUDE (file_name), file_name FROM accepted
    QUALIFY file_name = max(file_name) OVER (PARTITION BY customer_id, s_2)
)"""

STATEMENT_CSV_AUDIT = f"""
WITH {ACCEPTED},
outcomes AS (
    SELECT files.file_name, count(checked.file_name) AS data_lines,
           count(checked.file_name) FILTER (fault IS NULL) AS accepted,
           {format_each("count(*) FILTER (fault = '{0}') AS {0}", _REJECT_REASONS)}
    FROM (SELECT DISTINCT file_name FROM statement_lines) files LEFT JOIN checked USING (file_name)
    GROUP BY files.file_name
),
contents AS (
    SELECT file_name, count(DISTINCT customer_id) AS customers, count(*) FILTER (lines > 1) AS repeated_keys,
           CAST(sum(lines) FILTER (s_2 > DATE '2018-04-30') AS BIGINT) AS after_cutoff,
           min(s_2) AS first_date, max(s_2) AS last_date
    FROM (SELECT file_name, customer_id, s_2, count(*) AS lines FROM accepted GROUP BY ALL)
    GROUP BY file_name
)
SELECT outcomes.*, {format_each("coalesce({0}, 0) AS {0}", ["customers", "repeated_keys", "after_cutoff"])},
       first_date, last_date
FROM outcomes LEFT JOIN contents USING (file_name)
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_FIELDS},
headers AS (SELECT * FROM split_lines WHERE line_no = 1),
cells AS (
    SELECT l.file_name, generate_subscripts(l.fields, 1) AS column_no, unnest(l.fields) AS cell
    FROM split_lines l JOIN headers h
        ON l.file_name = h.file_name AND len(l.fields) = len(h.fields) AND l.line_text <> h.line_text
),
counted AS (
    SELECT file_name, column_no, column_name, count(*) FILTER (cell IN {_NULL_MARKERS}) AS missing_count,
           count(*) FILTER ({_IS_NUMBER.format("cell")}) AS number_count,
           count(cell) - missing_count - number_count AS text_count,
           bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AS all_whole
    FROM (SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name FROM headers)
    LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, column_no, column_name
)
SELECT file_name, CAST(column_no AS INTEGER) AS column_no, column_name,
       CASE WHEN column_name = 'customer_id' THEN 'key' WHEN column_name = 's_2' THEN 'date'
            WHEN column_name = 'target' THEN 'label' WHEN column_name IN {CATEGORICALS} THEN 'categorical'
            ELSE 'measure' END AS column_role,
       CASE WHEN text_count > 0 THEN 'string' WHEN all_whole THEN 'bigint' ELSE 'double' END AS inferred_type,
       missing_count, number_count, text_count
FROM counted
"""

STATEMENT_DELIVERY_MERGE = f"WITH {_MERGED} SELECT * FROM merged"

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {_MERGED}
SELECT customer_id, measure,
       CASE WHEN customer_id IN (SELECT customer_id FROM {eligible_statements_sql()}) THEN 'updated' ELSE 'inserted' END
           AS change_kind,
       {LIFETIME_COLUMNS}
FROM ({unpivot_sql(eligible_statements_sql("merged"), "customer_id", MEASURES, "measure")})
WHERE customer_id IN (SELECT customer_id FROM {eligible_statements_sql("accepted")})
GROUP BY customer_id, measure
"""

_DECISION = "CASE WHEN {0}_y_hat < 0.65 THEN 'accepted' WHEN {0}_y_hat >= 0.65 THEN 'declined' ELSE 'unscored' END"

DELIVERY_RESCORING = f"""
WITH RECURSIVE {_MERGED}, {TREE_PATHS_CTE}
SELECT customer_id, earlier.y_hat AS old_y_hat, later.y_hat AS new_y_hat,
       {format_each(_DECISION + " AS {0}_decision", ["old", "new"])}
FROM (SELECT DISTINCT customer_id FROM accepted)
LEFT JOIN {tree_scores_sql(feature_rows_sql("panel"))} earlier USING (customer_id)
LEFT JOIN {tree_scores_sql(feature_rows_sql("merged"))} later USING (customer_id)
"""
