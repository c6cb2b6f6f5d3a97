"""Statement panel filters and customer-level aggregates: recency, label and exposure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    isnotnull,
    lit,
    nullif,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from panelrisk.functions.columns import quoted
from panelrisk.functions.dates import days_between, in_trailing_window
from panelrisk.operators.skew import broadcast_if_small, find_pooled_accounts
from panelrisk.spec import DATE, KEY, LABEL, PanelSpec

# Integer sort key that orders by date, then by label (1, 0, null). Unlike a struct, an integer lets
# Spark compute the minimum with a hash aggregate.
LABEL_ORDER = f"4 * unix_date({DATE}) + coalesce(1 - {LABEL}, 2)"


def up_to_cutoff(statements: DataFrame, cutoff: date) -> DataFrame:
    """Filter to statements with a non-null customer key dated on or before the cutoff."""
    return statements.where(isnotnull(KEY) & (col(DATE) <= cutoff))


def in_last_months(statements: DataFrame, as_of: date, months: int) -> DataFrame:
    """Filter to statements with a non-null customer key dated within the trailing window."""
    return statements.where(
        isnotnull(KEY) & in_trailing_window(col(DATE), lit(as_of), months)
    )


def in_period(statements: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to statements with a non-null customer key dated between ``start`` and ``end``, inclusive."""
    return statements.where(isnotnull(KEY) & col(DATE).between(start, end))


def decode_label(label_order: Column) -> Column:
    """Extract the label from a ``LABEL_ORDER`` value."""
    return nullif(1 - pmod(label_order, lit(4)), lit(-1)).cast("int")


def first_label() -> Column:
    """Build an aggregate expression for the highest label on the earliest statement date, or null if it has none."""
    return decode_label(expr(f"min({LABEL_ORDER})"))


def is_active(spec: PanelSpec) -> Column:
    """Build an aggregate expression that checks for any statement in the shortest trailing window."""
    return bool_or(in_trailing_window(col(DATE), lit(spec.as_of), spec.active_months))


def customer_status(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute each customer's statement count, first and last date, recency, label and active flag up to the cutoff.

    ``disputed`` flags customers with conflicting labels. Spark prunes any aggregates the caller does not select.
    """
    return (
        up_to_cutoff(statements, spec.cutoff)
        .groupBy(KEY)
        .agg(
            count("*").alias("statement_count"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            days_between(lit(spec.as_of), F.max(DATE)).alias(
                "days_since_last_statement"
            ),
            first_label().alias(LABEL),
            expr(f"coalesce(min({LABEL}) < max({LABEL}), false)").alias("disputed"),
            is_active(spec).alias("is_active"),
        )
    )


def active_customers(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the key and label of active customers, the population used for features and scoring."""
    return customer_status(statements, spec).where("is_active").select(KEY, LABEL)


def exposure(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute each customer's average spend and balance over the exposure period used for revenue."""
    return (
        in_period(statements, spec.exposure_start, spec.exposure_end)
        .groupBy(KEY)
        .agg(
            count("*").alias("statement_count"),
            avg(quoted(spec.spend)).alias("s_avg"),
            avg(quoted(spec.balance)).alias("b_avg"),
        )
    )


def sorted_with_date_numbers(statements: DataFrame) -> DataFrame:
    """Sort by customer and date, and add ``date_no``, the 1-based dense rank of each customer's dates.

    Sorting and ranking share one range shuffle. To avoid skew, pooled accounts are also partitioned by date and
    input partition, and their ranks are joined from their distinct dates, whose count is bounded by the date range.
    """
    output_cols = statements.drop("date_no").columns
    partition_cols = [KEY]
    pooled_keys = find_pooled_accounts(statements)
    if pooled_keys:
        dates_df = (
            statements.where(col(KEY).isin(pooled_keys)).select(KEY, DATE).distinct()
        )
        dates_df = dates_df.withColumn(
            "_day", row_number().over(Window.partitionBy(KEY).orderBy(DATE))
        )
        statements = statements.withColumn("_reader", spark_partition_id())
        statements = statements.join(broadcast_if_small(dates_df), [KEY, DATE], "left")
        statements = statements.withColumn(
            "_reader", when(isnotnull("_day"), col("_reader"))
        )
        partition_cols += ["_day", "_reader"]
    date_no = dense_rank().over(Window.partitionBy(*partition_cols).orderBy(DATE))
    ranked_df = statements.repartitionByRange(*partition_cols).withColumn(
        "date_no", date_no
    )
    sorted_df = ranked_df.sortWithinPartitions(*partition_cols, DATE)
    return sorted_df.select(
        *output_cols,
        coalesce("_day", "date_no").alias("date_no") if pooled_keys else "date_no",
    )
