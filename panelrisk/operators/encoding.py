"""Categorical encoding: vocabulary fitting, one-hot encoding of statements, and per-level statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from panelrisk.functions.columns import (
    column_names,
    constant_array,
    to_sql_literal,
    quoted,
)
from panelrisk.operators.ordered import with_rank
from panelrisk.operators.panel import active_customers, in_last_months, up_to_cutoff
from panelrisk.operators.skew import aggregate_per_customer
from panelrisk.operators.statistics import name_slots, window_flag, with_window_flags
from panelrisk.sources.artifacts import read_manifest, write_manifest
from panelrisk.sources.tables import collect_at_most
from panelrisk.spec import KEY, LABEL, PanelSpec

# Estimated number of distinct levels per customer and categorical column. Only used to size tasks.
LEVELS_HELD = 2


def level_text(level: str | float) -> str:
    """Format a level for use in feature names: strings are unchanged, and the code 6 becomes ``6_0``."""
    return level if isinstance(level, str) else str(level + 0.0).replace(".", "_")


def _explode_levels(
    statements: DataFrame, spec: PanelSpec, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null categorical value, with the column's ``slot`` and its ``code`` or ``text``."""
    structs_sql = ", ".join(
        (
            f"named_struct('code', double(NULL), 'text', {quoted(name)})"
            if name in spec.text_categoricals
            else f"named_struct('code', double({quoted(name)}), 'text', string(NULL))"
        )
        for name in spec.categoricals
    )
    array_sql = (
        f"CAST(array({structs_sql}) AS array<struct<code: double, text: string>>)"
    )
    exploded_df = statements.selectExpr(
        *id_cols, f"posexplode_outer({array_sql}) AS (slot, cell)"
    )
    return exploded_df.select(*id_cols, "slot", "cell.*").where(
        "code IS NOT NULL OR text IS NOT NULL"
    )


def _with_level_names(levels_df: DataFrame, spec: PanelSpec) -> DataFrame:
    text = expr("coalesce(text, replace(string(code), '.', '_'))")
    return name_slots(levels_df, spec.categoricals, "column_name").withColumn(
        "level_text", text
    )


def level_counts(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return every level of each categorical column with its rank, dummy name and statement count."""
    counts_df = (
        _explode_levels(statements, spec).groupBy("slot", "code", "text").count()
    )
    return _with_level_names(
        with_rank(counts_df, ["slot"], ["code", "text"], "rank"), spec
    ).selectExpr(
        "column_name",
        "level_text",
        "int(rank - 1) AS level_no",
        "IF(rank > 1, concat(column_name, '_', level_text), NULL) AS dummy",
        "count AS statement_count",
    )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted levels of each categorical column. All but the lowest (reference) level get a 0/1 dummy."""

    levels: dict[str, list[str] | list[float]]

    @classmethod
    def fit(cls, statements: DataFrame, spec: PanelSpec) -> Vocabulary:
        """Collect the distinct levels of all categorical columns in one scan."""
        levels = {name: [] for name in spec.categoricals}
        for row in collect_at_most(
            _explode_levels(statements, spec).distinct(), "maxLevels", "category levels"
        ):
            levels[spec.categoricals[row.slot]].append(
                row.code if row.text is None else row.text
            )
        return cls({name: sorted(values) for name, values in levels.items()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary that was saved on its own or with a feature matrix."""
        return cls(read_manifest(spark, path)["levels"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary so that later statements are encoded with the same dummies."""
        write_manifest(spark, path, {"levels": self.levels})

    @property
    def dummies(self) -> list[str]:
        """The dummy column names, ordered by source column and then by level."""
        return [
            f"{name}_{level_text(level)}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]

    def hits(self, first_slot: int = 0) -> list[Column]:
        """Return, for each categorical column, the index of the statement's active dummy, or null if there is none."""
        slots = []
        for name, levels in self.levels.items():
            slots.append(_level_index(name, levels[1:], first_slot))
            first_slot += len(levels[1:])
        return slots

    def one_hot(self, statements: DataFrame) -> DataFrame:
        """Replace the categorical columns with dummies. Null, reference and unseen levels encode as all zeros."""
        encoded_levels = [
            (name, level)
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]
        dummy_exprs = [
            f"int({quoted(name)} <=> {to_sql_literal(level)}) AS {quoted(dummy)}"
            for (name, level), dummy in zip(encoded_levels, column_names(self.dummies))
        ]
        return statements.selectExpr("*", *dummy_exprs).drop(*self.levels)

    def dummies_held(self) -> Column:
        """Return an array of the names of the dummies that are 1 for a statement."""
        names = constant_array(self.dummies, "string")
        return array_compact(array(*[names[slot] for slot in self.hits()]))

    def unseen_columns(self) -> Column:
        """Return an array of the names of the columns in which a statement has an out-of-vocabulary level."""
        unseen = [
            when(isnotnull(quoted(name)) & isnull(_level_index(name, levels)), name)
            for name, levels in self.levels.items()
        ]
        return array_compact(array(*unseen))


def _level_index(column: str, levels: Sequence, start: int = 0) -> Column:
    """Return the index of a column's value in ``levels``, counting from ``start``, or null if it is not found."""
    map_entries = ", ".join(
        f"{to_sql_literal(level)}, {index}" for index, level in enumerate(levels, start)
    )
    return expr(f"map({map_entries})[{quoted(column)}]" if levels else "int(NULL)")


def response_rates(
    statements: DataFrame, spec: PanelSpec, vocabulary: Vocabulary
) -> DataFrame:
    """Compute ``rate_<n>m`` and ``ever_<n>m`` over every trailing window for each active customer and dummy.

    Only the levels present in a statement are counted. The zeros are filled in after aggregation.
    """
    total_slot = -1
    slots = array(lit(total_slot), *vocabulary.hits())
    window_counts = struct(
        *[count_if(window_flag(n)).alias(f"in_{n}m") for n in spec.horizons]
    )
    response_exprs = []
    for n in spec.horizons:
        response_exprs.append(
            f"coalesce(counts[slot].in_{n}m, 0) / counts[{total_slot}].in_{n}m AS rate_{n}m"
        )
        response_exprs.append(
            f"int(coalesce(counts[slot].in_{n}m, 0) > 0) AS ever_{n}m"
        )

    def count_levels(df: DataFrame) -> DataFrame:
        return (
            with_window_flags(df, lit(spec.as_of), spec.horizons)
            .withColumn("slot", explode_outer(slots))
            .where("slot IS NOT NULL")
            .groupBy(KEY, "slot")
            .agg(window_counts.alias("counts"))
            .groupBy(KEY)
            .agg(expr("map_from_entries(collect_list(struct(slot, counts))) AS counts"))
        )

    recent_df = in_last_months(statements, spec.as_of, max(spec.horizons))
    return (
        aggregate_per_customer(
            recent_df, count_levels, 1 + LEVELS_HELD * len(vocabulary.levels)
        )
        .where(f"counts[{total_slot}].in_{spec.active_months}m > 0")
        .select(
            KEY,
            "counts",
            posexplode(constant_array(vocabulary.dummies, "string")).alias(
                "slot", "dummy"
            ),
        )
        .selectExpr(KEY, "dummy", *response_exprs)
    )


def level_outcomes(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute each level's default rate among the active customers with that level in the longest window."""

    def get_customer_levels(df: DataFrame) -> DataFrame:
        recent_df = in_last_months(df, spec.as_of, max(spec.horizons))
        return (
            _explode_levels(recent_df, spec, [KEY])
            .distinct()
            .join(active_customers(df, spec), KEY)
        )

    outcomes_df = (
        aggregate_per_customer(
            up_to_cutoff(statements, spec.cutoff),
            get_customer_levels,
            1 + LEVELS_HELD * len(spec.categoricals),
        )
        .groupBy("slot", "code", "text")
        .agg(
            count("*").alias("customers"),
            count(LABEL).alias("labelled"),
            count_if(col(LABEL) == 1).alias("defaults"),
        )
    )
    return _with_level_names(outcomes_df, spec).select(
        "column_name",
        "level_text",
        "customers",
        "labelled",
        "defaults",
        try_divide("defaults", "labelled").alias("default_rate"),
    )
