"""Aggregate statements into one feature vector per active customer.

Two query plans compute the same features. ``feature_matrix`` builds the full feature set, regardless of its size.
``named_features`` builds only the subset a model needs, in a single aggregation that also supports streaming.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    map_zip_with,
    posexplode_outer,
    signum,
    sort_array,
    try_divide,
)

from panelrisk.functions.columns import constant_array, quoted
from panelrisk.functions.dates import days_between
from panelrisk.operators.encoding import LEVELS_HELD, Vocabulary
from panelrisk.operators.feature_table import FEATURES, FeatureTable
from panelrisk.operators.panel import (
    LABEL_ORDER,
    first_label,
    decode_label,
    up_to_cutoff,
)
from panelrisk.operators.skew import (
    GROUP_BYTES,
    customer_partitions,
    aggregate_per_customer,
    sized_scans,
)
from panelrisk.operators.statistics import (
    FAMILY_FEATURES,
    LIFETIME_STATISTICS,
    TRAILING_STATISTICS,
    family_columns,
    family_features,
    explode_as_of_dates,
    statistic,
    window_flag,
    with_window_flags,
)
from panelrisk.sources.workspace import materialize
from panelrisk.spec import DATE, KEY, LABEL, PanelSpec

RECENCY = f"{DATE}_days_since_last_statement"
RESPONSES = ("response_rate", "ever_response")


def measure_statistics(spec: PanelSpec) -> dict[str, tuple[str, int | None]]:
    """Map each measure feature suffix to its statistic and trailing window in months (None for lifetime)."""
    lifetime = {name: (name, None) for name in LIFETIME_STATISTICS}
    return lifetime | {
        f"{name}_{n}m": (name, n) for n in spec.horizons for name in TRAILING_STATISTICS
    }


def feature_names(spec: PanelSpec, vocabulary: Vocabulary) -> list[str]:
    """Return all feature names in vector order: 21 per measure, 4 customer-level, then 8 per dummy variable."""
    responses = [
        f"{dummy}_{kind}_{n}m"
        for dummy in vocabulary.dummies
        for kind in RESPONSES
        for n in spec.horizons
    ]
    return [*_measure_feature_names(spec), RECENCY, *FAMILY_FEATURES, *responses]


def _measure_feature_names(spec: PanelSpec) -> list[str]:
    return [
        f"{measure}_{suffix}"
        for measure in spec.measures
        for suffix in measure_statistics(spec)
    ]


def _summarise_series(
    statements: DataFrame,
    spec: PanelSpec,
    value_exprs: Sequence[str],
    dummy_slots: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each customer's series by slot index, with one shuffle and no join.

    Each SQL expression in ``value_exprs`` feeds the series whose slot matches its position. A statement also adds
    one row to each series indexed by its ``dummy_slots``. The output array ``series`` is sorted by ``slot``. Each
    element holds ``stats``, in ``measure_statistics`` order, and ``rows``, the row count for each trailing window.
    """
    cells = array(*[F.expr(f"double({expr})") for expr in value_exprs], *dummy_slots)
    stats = array(
        *[
            statistic(name, "value", months)
            for name, months in measure_statistics(spec).values()
        ]
    )
    rows_per_window = array(*[count_if(window_flag(n)) for n in spec.horizons])

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            with_window_flags(df, lit(spec.as_of), spec.horizons)
            .select(KEY, *map(window_flag, spec.horizons), cells.alias("cells"))
            .select("*", posexplode_outer("cells").alias("position", "value"))
            .withColumn(
                "slot",
                F.expr(f"IF(position < {len(value_exprs)}, position, int(value))"),
            )
            .where("slot IS NOT NULL")
            .groupBy(KEY, "slot")
            .agg(stats.alias("stats"), rows_per_window.alias("rows"))
            .groupBy(KEY)
            .agg(
                F.expr("sort_array(collect_list(struct(slot, stats, rows))) AS series")
            )
        )

    return aggregate_per_customer(
        up_to_cutoff(statements, spec.cutoff),
        aggregate,
        len(value_exprs) + LEVELS_HELD * len(dummy_slots),
    )


def _has_statements_in_window(spec: PanelSpec, months: int) -> Column:
    return F.expr(f"series[0].rows[{spec.horizons.index(months)}] > 0")


def _measure_block(spec: PanelSpec) -> Column:
    return F.expr(f"flatten(slice(series.stats, 1, {len(spec.measures)}))")


def _response_block(spec: PanelSpec, first_slot: int, num_dummies: int) -> Column:
    """Build each dummy's response rates followed by its flags, zero-filling dummies the customer never had."""
    window_indices = range(len(spec.horizons))
    response_exprs = [f"s.rows[{i}] / series[0].rows[{i}]" for i in window_indices] + [
        f"sign(s.rows[{i}])" for i in window_indices
    ]
    dummy_series = f"slice(series, {first_slot + 1}, {num_dummies})"
    observed_map = F.expr(
        f"map_from_entries(transform({dummy_series}, s -> (s.slot, array({', '.join(response_exprs)}))))"
    )
    zeros = array_repeat(
        constant_array([0] * len(response_exprs), "double"), num_dummies
    )
    zero_map = map_from_arrays(
        constant_array(range(first_slot, first_slot + num_dummies), "int"), zeros
    )
    merged_map = map_zip_with(
        zero_map,
        observed_map,
        lambda slot, fallback, observed: coalesce(observed, fallback),
    )
    return flatten(sort_array(map_entries(merged_map))["value"])


def measure_matrix(statements: DataFrame, spec: PanelSpec) -> FeatureTable:
    """Compute the lifetime and trailing features of every measure, one row per active customer."""
    series_df = _summarise_series(
        statements, spec, [quoted(name) for name in spec.measures]
    )
    features_df = series_df.where(
        _has_statements_in_window(spec, spec.active_months)
    ).select(KEY, _measure_block(spec).alias(FEATURES))
    return FeatureTable(features_df, tuple(_measure_feature_names(spec)))


def measure_blocks(
    statements: DataFrame, spec: PanelSpec
) -> dict[int | None, FeatureTable]:
    """Return measure feature blocks keyed by trailing window in months, with None for the lifetime block.

    Each block covers the customers with statements in its window. All blocks share a single aggregation.
    """
    with sized_scans(statements):
        series_df = materialize(
            _summarise_series(
                statements, spec, [quoted(name) for name in spec.measures]
            )
        )
    statistics, blocks = measure_statistics(spec), {}
    for months in (None, *spec.horizons):
        suffixes = [
            suffix for suffix, (_, horizon) in statistics.items() if horizon == months
        ]
        slice_lambda = f"stats -> slice(stats, {list(statistics).index(suffixes[0]) + 1}, {len(suffixes)})"
        vector = f"flatten(transform(series.stats, {slice_lambda})) AS {FEATURES}"
        block_df = (
            series_df.where(_has_statements_in_window(spec, months))
            if months
            else series_df
        ).selectExpr(KEY, vector)
        blocks[months] = FeatureTable(
            block_df,
            tuple(f"{name}_{suffix}" for name in spec.measures for suffix in suffixes),
        )
    return blocks


def block_partitions(statements: DataFrame, spec: PanelSpec) -> int | None:
    """Return the partition count of ``measure_blocks``. Using it as the bucket count writes one file per task."""
    return customer_partitions(
        up_to_cutoff(statements, spec.cutoff), len(spec.measures) * GROUP_BYTES
    )


def prune_spec(spec: PanelSpec, features: Sequence[str]) -> PanelSpec:
    """Return a copy of the spec restricted to the source columns of the given features."""
    requested = set(features)
    required_columns = {
        name
        for name in spec.measures
        if requested & {f"{name}_{suffix}" for suffix in measure_statistics(spec)}
    }
    required_columns |= {
        match[1] for name in requested if (match := _parse_response_name(spec, name))
    }
    *averages, ratio = FAMILY_FEATURES
    for average in averages:
        if requested & {average, ratio}:
            required_columns |= set(spec.family(average.removesuffix("avg")))
    roles = "measures", "categoricals", "text_categoricals"
    return replace(
        spec,
        **{
            role: tuple(
                name for name in getattr(spec, role) if name in required_columns
            )
            for role in roles
        },
    )


def feature_matrix(
    statements: DataFrame, spec: PanelSpec, vocabulary: Vocabulary
) -> FeatureTable:
    """Return the key, label and every feature in ``feature_names``, one row per active customer.

    Measures, categorical codes, statement age in days, the label and dummy occurrences are all represented as
    series, so a single group-by aggregates them all.
    """
    columns = list(dict.fromkeys([*spec.measures, *family_columns(spec)]))
    value_exprs = [
        *map(quoted, columns),
        f"datediff(DATE '{spec.as_of}', {DATE})",
        LABEL_ORDER,
    ]
    age_slot = len(columns)
    label_slot = len(columns) + 1
    first_dummy_slot = len(value_exprs)
    series_df = _summarise_series(
        statements, spec, value_exprs, vocabulary.hits(first_dummy_slot)
    )
    series_df = series_df.where(_has_statements_in_window(spec, spec.active_months))

    def get_lifetime_stat(slot: int, name: str) -> Column:
        return F.expr(f"series[{slot}].stats[{LIFETIME_STATISTICS.index(name)}]")

    family_exprs = family_features(
        {name: get_lifetime_stat(slot, "mean") for slot, name in enumerate(columns)},
        spec,
    )
    vector = concat(
        _measure_block(spec),
        array(get_lifetime_stat(age_slot, "min"), *family_exprs.values()),
        _response_block(spec, first_dummy_slot, len(vocabulary.dummies)),
    )
    features_df = series_df.select(
        KEY,
        decode_label(get_lifetime_stat(label_slot, "min")).alias(LABEL),
        vector.alias(FEATURES),
    )
    return FeatureTable(features_df, tuple(feature_names(spec, vocabulary)))


def named_features(
    statements: DataFrame,
    spec: PanelSpec,
    names: Sequence[str],
    extra_aggregates: Sequence[Column] = (),
) -> FeatureTable:
    """Return the key, label, named features and any ``extra_aggregates``, one row per active customer.

    Only the required source columns are read. A dummy's level is parsed from the feature name, so no
    vocabulary is needed.
    """
    as_of_df = up_to_cutoff(statements, spec.cutoff).withColumn(
        "as_of", lit(spec.as_of)
    )
    aggregates = [
        first_label().alias(LABEL),
        *extra_aggregates,
        _named_vector(spec, names),
    ]
    return FeatureTable(
        _aggregate_active(as_of_df, spec, [KEY], aggregates), tuple(names)
    )


def feature_history(
    statements: DataFrame,
    spec: PanelSpec,
    names: Sequence[str],
    as_of_dates: Sequence[date],
) -> FeatureTable:
    """Compute point-in-time values of the named features for the customers active on each ``as_of`` date."""
    vector = _named_vector(spec, names)
    history_df = aggregate_per_customer(
        up_to_cutoff(statements, max(as_of_dates)),
        lambda df: _aggregate_active(
            explode_as_of_dates(df, as_of_dates), spec, [KEY, "as_of"], [vector]
        ),
        len(as_of_dates),
    )
    return FeatureTable(history_df, tuple(names))


def _aggregate_active(
    as_of_df: DataFrame,
    spec: PanelSpec,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    return (
        with_window_flags(as_of_df, col("as_of"), spec.horizons)
        .groupBy(*group_cols)
        .agg(*aggregates, bool_or(window_flag(spec.active_months)).alias("active"))
        .where("active")
        .drop("active")
    )


def _named_vector(spec: PanelSpec, names: Sequence[str]) -> Column:
    """Build an aggregate expression that returns the named features as an array."""
    statistic_args = {
        f"{measure}_{suffix}": (name, quoted(measure), months)
        for measure in spec.measures
        for suffix, (name, months) in measure_statistics(spec).items()
    }
    customer_features = {RECENCY: F.min(days_between(col("as_of"), col(DATE)))}
    if set(names) & set(FAMILY_FEATURES):
        customer_features |= family_features(
            {name: avg(quoted(name)) for name in family_columns(spec)}, spec
        )

    def build_feature(name: str) -> Column:
        if name in statistic_args:
            return statistic(*statistic_args[name])
        return (
            customer_features[name]
            if name in customer_features
            else _response_feature(spec, name)
        )

    return array(*map(build_feature, names)).cast("array<double>").alias(FEATURES)


def _parse_response_name(spec: PanelSpec, name: str) -> re.Match | None:
    column_pattern = "|".join(
        map(re.escape, sorted(spec.categoricals, key=len, reverse=True))
    )
    return re.fullmatch(
        rf"({column_pattern})_(.*)_({'|'.join(RESPONSES)})_(\d+)m", name, re.DOTALL
    )


def _response_feature(spec: PanelSpec, name: str) -> Column:
    """Build an aggregate expression for the response feature named ``<column>_<level>_<kind>_<n>m``."""
    match = _parse_response_name(spec, name)
    if not match or int(match[4]) not in spec.horizons:
        raise ValueError(f"the feature {name!r} cannot be built from this panel")
    column, level_text, kind, months = match.groups()
    level = (
        level_text
        if column in spec.text_categoricals
        else float(level_text.replace("_", "."))
    )
    in_window = col(window_flag(int(months)))
    level_count = count_if(in_window & (col(quoted(column)) == level))
    return (
        try_divide(level_count, count_if(in_window))
        if kind == "response_rate"
        else signum(level_count)
    )
