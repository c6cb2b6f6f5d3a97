"""Missing-value handling. Inputs contain both null and NaN, but Spark aggregates only skip nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from panelrisk.functions.columns import quoted, select_columns


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = set(select_columns(df.schema, kind=(DoubleType, FloatType)))
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        ]
    )
