"""Lifetime and trailing statistics of the measures.

All trailing windows end on the same date, so one group-by with conditional aggregates computes every
horizon. Measures are first unpivoted into a single ``value`` column, so the plan has the same few
aggregates, all within whole-stage codegen, whether the panel has 20 measures or 200.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    explode,
    expr,
    inline_outer,
    lit,
    posexplode_outer,
    struct,
)

from panelrisk.functions.columns import constant_array, quoted
from panelrisk.functions.dates import in_trailing_window
from panelrisk.functions.rowwise import ratio, row_mean
from panelrisk.operators.panel import in_last_months, up_to_cutoff
from panelrisk.operators.skew import aggregate_per_customer
from panelrisk.spec import DATE, KEY, PanelSpec

LIFETIME_STATISTICS = ("mean", "sum", "min", "max", "std")
TRAILING_STATISTICS = ("mean", "min", "max", "std")
FAMILY_FEATURES = ("d_avg", "r_avg", "d_to_r_ratio")

_AGGREGATES = {
    "count": "count({0})",
    "mean": "avg({0})",
    "sum": "coalesce(sum({0}), 0D)",
    "min": "min({0})",
    "max": "max({0})",
    # Force zero when all values are equal, since merging partial aggregates can introduce floating-point error.
    "std": "stddev_samp({0}) * int(min({0}) < max({0}))",
}


def window_flag(months: int) -> str:
    """Return the name of the column that flags statements in the last ``months`` months."""
    return f"_in_{months}m"


def with_window_flags(
    statements: DataFrame, as_of: Column, horizons: Sequence[int]
) -> DataFrame:
    """Add a ``window_flag`` column for each horizon."""
    statement_date = col(DATE)
    return statements.withColumns(
        {window_flag(n): in_trailing_window(statement_date, as_of, n) for n in horizons}
    )


def statistic(name: str, value_expr: str, months: int | None = None) -> Column:
    """Build the named aggregate of the SQL expression ``value_expr``, over a flagged window or over all rows."""
    return expr(
        _AGGREGATES[name].format(
            f"IF({window_flag(months)}, {value_expr}, NULL)" if months else value_expr
        )
    )


def stacked(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``value_cols`` to long format, with the column index in ``slot`` and its value in ``value``."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in value_cols)
    return df.selectExpr(
        *id_cols, f"posexplode_outer(array({values_sql})) AS (slot, value)"
    )


def name_slots(df: DataFrame, names: Sequence[str], output_col: str) -> DataFrame:
    """Replace each ``slot`` index with its name. Indices are used upstream as they are cheaper to group and shuffle."""
    named_df = df.withColumn("slot", constant_array(names, "string")[col("slot")])
    return named_df.withColumnRenamed("slot", output_col)


def fill_missing_slots(summary: DataFrame, num_slots: int) -> DataFrame:
    """Add a row of nulls for each slot that is missing from the summary because it had no input."""
    return (
        summary.sparkSession.range(num_slots)
        .selectExpr("int(id) AS slot")
        .join(summary, "slot", "left")
    )


def _lifetime_columns(value_expr: str = "value") -> list[Column]:
    """Build the ``value_count`` and ``<statistic>_value`` aggregate expressions over all values."""
    statistics = [
        statistic(name, value_expr).alias(f"{name}_value")
        for name in LIFETIME_STATISTICS
    ]
    return [statistic("count", value_expr).alias("value_count"), *statistics]


def _trailing_columns(
    spec: PanelSpec, names: Sequence[str], value_expr: str = "value"
) -> list[Column]:
    """Build the ``<statistic>_<n>m`` aggregate expressions for each trailing window."""
    return [
        statistic(name, value_expr, n).alias(f"{name}_{n}m")
        for n in spec.horizons
        for name in names
    ]


def _aggregate_per_measure(
    statements: DataFrame, spec: PanelSpec, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate statements to one row per customer and measure."""

    def aggregate(df: DataFrame) -> DataFrame:
        flagged_df = with_window_flags(df, lit(spec.as_of), spec.horizons)
        unpivoted_df = stacked(
            flagged_df, spec.measures, [KEY, *map(window_flag, spec.horizons)]
        )
        return unpivoted_df.groupBy(KEY, "slot").agg(*aggregates)

    return name_slots(
        aggregate_per_customer(statements, aggregate, len(spec.measures)),
        spec.measures,
        "measure",
    )


def lifetime_statistics(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the count, mean, sum, min, max and standard deviation per customer and measure up to the cutoff."""
    return _aggregate_per_measure(
        up_to_cutoff(statements, spec.cutoff), spec, _lifetime_columns()
    )


def trailing_statistics(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the mean, min, max and standard deviation per active customer and measure in each trailing window."""
    is_active = bool_or(window_flag(spec.active_months)).alias("active")
    recent_df = in_last_months(statements, spec.as_of, max(spec.horizons))
    stats_df = _aggregate_per_measure(
        recent_df, spec, [*_trailing_columns(spec, TRAILING_STATISTICS), is_active]
    )
    return stats_df.where("active").drop("active")


def running_statistics(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute lifetime statistics and trailing means per customer and measure on a streaming DataFrame.

    Measures are unpivoted after the aggregation, so each statement updates a single state store entry
    instead of one per measure.
    """
    summaries = [
        struct(*_lifetime_columns(measure), *_trailing_columns(spec, ["mean"], measure))
        for measure in map(quoted, spec.measures)
    ]
    flagged_df = with_window_flags(
        up_to_cutoff(statements, spec.cutoff), lit(spec.as_of), spec.horizons
    )
    aggregated_df = flagged_df.groupBy(KEY).agg(array(*summaries).alias("summaries"))
    unpivoted_df = aggregated_df.select(
        KEY, posexplode_outer("summaries").alias("slot", "summary")
    )
    return name_slots(
        unpivoted_df.select(KEY, "slot", "summary.*"), spec.measures, "measure"
    )


def family_features(means: Mapping[str, Column], spec: PanelSpec) -> dict[str, Column]:
    """Compute the delinquency and risk averages and their ratio from a customer's column means.

    Each family average is a mean of column means, so sparse and fully populated columns have equal weight.
    """
    delinquency, risk = (
        row_mean([means[name] for name in spec.family(prefix)])
        for prefix in ("d_", "r_")
    )
    return dict(zip(FAMILY_FEATURES, (delinquency, risk, ratio(delinquency, risk))))


def family_columns(spec: PanelSpec) -> tuple[str, ...]:
    """Return the columns whose means are required by ``family_features``."""
    return spec.family("d_") + spec.family("r_")


def explode_as_of_dates(
    statements: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Explode each statement into one row per ``as_of`` date on or after its statement date."""
    exploded_df = statements.withColumn(
        "as_of", explode(constant_array(as_of_dates, "date"))
    )
    return exploded_df.where(col(DATE) <= col("as_of"))


def window_snapshots(
    statements: DataFrame, spec: PanelSpec, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute balance and spend statistics per horizon for the customers active on each ``as_of`` date."""

    def build_window_stats(months: int) -> Column:
        return struct(
            lit(months).alias("months"),
            statistic("count", DATE, months).alias("statement_count"),
            datediff("as_of", F.max(DATE)).alias("days_since_last_statement"),
            *[
                statistic(name, quoted(column), months).alias(f"{role}_{name}")
                for role, column in (("balance", spec.balance), ("spend", spec.spend))
                for name in TRAILING_STATISTICS
            ],
        )

    window_stats = array(*map(build_window_stats, spec.horizons))

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            with_window_flags(
                explode_as_of_dates(df, as_of_dates), col("as_of"), spec.horizons
            )
            .where(window_flag(max(spec.horizons)))
            .groupBy(KEY, "as_of")
            .agg(
                window_stats.alias("windows"),
                bool_or(window_flag(spec.active_months)).alias("active"),
            )
            .where("active")
            .select(KEY, "as_of", inline_outer("windows"))
        )

    return aggregate_per_customer(
        up_to_cutoff(statements, max(as_of_dates)), aggregate, len(as_of_dates)
    )
