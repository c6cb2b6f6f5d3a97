"""Customer-level tables with the features packed into one array column.

Spark planning and code generation are slow for thousands of columns, and models need one vector per row anyway.
Features are therefore stored as an array with their names, and expanded to columns or rows only at I/O boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    xxhash64,
)

from panelrisk.functions.columns import column_names, quoted
from panelrisk.operators.statistics import name_slots
from panelrisk.sources.artifacts import (
    read_manifest,
    materialize_bucketed_table,
    materialize_table,
    write_manifest,
)
from panelrisk.spec import KEY, LABEL, SPLIT, TRAIN

FEATURES = "features"


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame of feature vectors together with the feature names.

    ``rows`` has an ``array<double>`` column ``features`` in the order of ``names``. Missing values are null.
    """

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def from_columns(
        cls, df: DataFrame, names: Sequence[str] | None = None
    ) -> FeatureTable:
        """Assemble the named columns into a feature array. Defaults to all columns except key, split and label."""
        if names is None:
            names = [name for name in df.columns if name not in (KEY, SPLIT, LABEL)]
        other_cols = [quoted(name) for name in df.columns if name not in names]
        return cls(
            df.selectExpr(
                *other_cols, _feature_vector_sql([quoted(name) for name in names])
            ),
            tuple(names),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTable:
        """Load a table written by ``store``."""
        return cls(
            spark.read.parquet(f"{path}/rows"),
            tuple(read_manifest(spark, path)["features"]),
        )

    def store(self, path: str, buckets: int | None = None, **metadata) -> FeatureTable:
        """Write the rows, feature names and any extra metadata, and return the materialized table.

        Returned tables that are bucketed by customer into the same number of ``buckets`` join without a shuffle.
        """
        # Disable dictionary encoding: Parquet would build a dictionary of feature values, then discard it as too large.
        options = {"compression": "zstd", "parquet.enable.dictionary": False}
        if buckets:
            materialized_df = materialize_bucketed_table(
                self.rows, f"{path}/rows", buckets, KEY, **options
            )
        else:
            materialized_df = materialize_table(self.rows, f"{path}/rows", **options)
        write_manifest(
            self.rows.sparkSession, path, {"features": self.names, **metadata}
        )
        return FeatureTable(materialized_df, self.names)

    @property
    def other_columns(self) -> list[str]:
        """The non-feature columns, such as key, split and label."""
        return [name for name in self.rows.columns if name != FEATURES]

    def fingerprint(self) -> str:
        """Return a hash of the feature names and all rows that is independent of row order."""
        row_hash = xxhash64(
            *[col(name).cast("string") for name in sorted(self.rows.columns)]
        )
        totals = self.rows.agg(
            count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
        ).first()
        return hashlib.sha256(repr((self.names, *totals)).encode()).hexdigest()

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> FeatureTable:
        """Apply a DataFrame transformation, which must preserve the layout of the feature array."""
        return FeatureTable(transform(self.rows), self.names)

    def where(self, condition: Column | str) -> FeatureTable:
        """Filter the rows by a condition."""
        return FeatureTable(self.rows.where(condition), self.names)

    def split(self, name: str) -> FeatureTable:
        """Return the rows of the named split."""
        return self.where(col(SPLIT) == name)

    def labelled(self) -> FeatureTable:
        """Return the rows with a non-null label."""
        return self.where(isnotnull(LABEL))

    def training_rows(self) -> FeatureTable:
        """Return the labelled rows of the training split, the only rows that may be used for fitting."""
        return self.split(TRAIN).labelled()

    def value(self, name: str) -> Column:
        """Return one feature as a column."""
        return expr(f"{FEATURES}[{self.names.index(name)}]")

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the array indices of the named features. Raises ``ValueError`` if any is missing."""
        index_by_feature = {name: i for i, name in enumerate(self.names)}
        if missing := [name for name in names if name not in index_by_feature]:
            raise ValueError(f"the input lacks the features {missing}")
        return [index_by_feature[name] for name in names]

    def select(self, names: Sequence[str]) -> FeatureTable:
        """Select the named features in the given order."""
        vector_sql = _feature_vector_sql(
            [f"{FEATURES}[{i}]" for i in self.positions(names)]
        )
        return FeatureTable(
            self.rows.selectExpr(*self.other_columns, vector_sql), tuple(names)
        )

    def renamed(self, new_names: Mapping[str, str]) -> FeatureTable:
        """Rename features using a mapping from old to new names."""
        return FeatureTable(
            self.rows, tuple(new_names.get(name, name) for name in self.names)
        )

    def join(
        self, other: FeatureTable, how: Literal["left", "inner"] = "left"
    ) -> FeatureTable:
        """Join on the customer key to append another table's features, incrementing ``blocks_found`` on a match.

        In a left join, unmatched customers get nulls for the appended features.
        """
        if duplicates := set(self.names) & set(other.names):
            raise ValueError(f"both tables have the features {sorted(duplicates)}")
        other_features = coalesce("_block", array_repeat(lit(None), len(other.names)))
        joined_df = self.rows.join(
            other.rows.selectExpr(KEY, f"{FEATURES} AS _block"), KEY, how
        )
        blocks_found = (
            col("blocks_found") if "blocks_found" in joined_df.columns else lit(0)
        )
        joined_df = joined_df.withColumn(
            "blocks_found", blocks_found + isnotnull("_block").cast("int")
        )
        joined_df = joined_df.withColumn(
            FEATURES, concat(FEATURES, other_features)
        ).drop("_block")
        return FeatureTable(joined_df, self.names + other.names)

    def filled(self, fill_value: float = 0.0) -> FeatureTable:
        """Replace null feature values with ``fill_value`` and count the replacements in ``filled_count``."""
        columns = {
            FEATURES: F.transform(
                FEATURES, lambda value: coalesce(value, lit(fill_value))
            ),
            "filled_count": len(self.names) - size(array_compact(FEATURES)),
        }
        return FeatureTable(self.rows.withColumns(columns), self.names)

    def to_columns(self) -> DataFrame:
        """Convert to wide format, with one column per feature."""
        columns = [
            f"{FEATURES}[{i}] AS {quoted(name)}"
            for i, name in enumerate(column_names(self.names))
        ]
        return self.rows.selectExpr(*self.other_columns, *columns)

    def stacked(self) -> DataFrame:
        """Explode to one row per customer and feature, with the array index in ``slot`` and its ``value``."""
        return self.rows.select(
            *self.other_columns, posexplode_outer(FEATURES).alias("slot", "value")
        )

    def to_rows(self) -> DataFrame:
        """Convert to long format: one row per customer and ``feature``, with its ``feature_value``."""
        return name_slots(self.stacked(), self.names, "feature").withColumnRenamed(
            "value", "feature_value"
        )


def _feature_vector_sql(exprs: Sequence[str]) -> str:
    return f"CAST(array({', '.join(exprs)}) AS array<double>) AS {FEATURES}"
