"""Jobs that clean and encode the statement panel and compute per-customer summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrisk.functions.columns import column_names, quoted
from panelrisk.operators.encoding import Vocabulary, level_counts
from panelrisk.operators.panel import (
    customer_status,
    exposure,
    sorted_with_date_numbers,
    up_to_cutoff,
)
from panelrisk.sources.artifacts import materialize_table
from panelrisk.sources.tables import read_panel
from panelrisk.sources.workspace import resolve_output_dir
from panelrisk.spec import DATE, KEY, LABEL


def cutoff_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the statements up to the cutoff, sorted by customer and date, with missing values normalized to null."""
    statements, spec = read_panel(spark, data_dir)
    panel = sorted_with_date_numbers(up_to_cutoff(statements, spec.cutoff))
    return materialize_table(
        panel, f"{resolve_output_dir(spark, 'cutoff_panel', out_dir)}/cutoff_panel"
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical level with its dummy column name and statement count."""
    return level_counts(*read_panel(spark, data_dir))


def one_hot_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the one-hot encoded panel and return each statement's dummies as a ``flags`` array."""
    output_dir = resolve_output_dir(spark, "one_hot_statements", out_dir)
    statements, spec = read_panel(spark, data_dir)
    vocabulary = Vocabulary.fit(statements, spec)
    vocabulary.save(spark, f"{output_dir}/vocabulary")
    encoded = materialize_table(
        vocabulary.one_hot(statements), f"{output_dir}/encoded_panel"
    )
    dummy_columns = ", ".join(map(quoted, column_names(vocabulary.dummies)))
    return encoded.selectExpr(
        KEY, DATE, LABEL, f"CAST(array({dummy_columns}) AS array<int>) AS flags"
    )


def frozen_vocabulary_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode statements after the as-of date with a vocabulary fitted up to that date, and flag unseen levels."""
    vocabulary_path = f"{resolve_output_dir(spark, 'frozen_vocabulary_encoding', out_dir)}/frozen_vocabulary"
    statements, spec = read_panel(spark, data_dir)
    Vocabulary.fit(statements.where(col(DATE) <= spec.as_of), spec).save(
        spark, vocabulary_path
    )
    vocabulary = Vocabulary.load(spark, vocabulary_path)
    return statements.where(col(DATE) > spec.as_of).select(
        KEY,
        DATE,
        vocabulary.dummies_held().alias("dummies"),
        vocabulary.unseen_columns().alias("unseen"),
    )


def statement_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each customer's last statement to the as-of date (negative if the statement is later)."""
    return customer_status(*read_panel(spark, data_dir)).select(
        KEY, "last_date", "days_since_last_statement"
    )


def earliest_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's label from their earliest statement date, and flag conflicting labels."""
    return customer_status(*read_panel(spark, data_dir)).select(
        KEY, "first_date", LABEL, "disputed"
    )


def exposure_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each customer's spend and balance over the window used to calculate revenue."""
    return exposure(*read_panel(spark, data_dir))
