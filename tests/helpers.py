"""Result comparison helpers, test data builders and brute-force reference implementations."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.feature_table import FeatureTable


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, then by the floating-point columns at reduced precision."""
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = column.cast(pa.float32(), safe=False)
        elif pa.types.is_list(column.type):
            exact_keys[name] = pa.array(map(str, column.to_pylist()), pa.string())
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | float_keys).append_column(
        "_position", pa.array(range(len(table)), pa.int64())
    )
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
            "_position"
        ]
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_for_comparison(actual).columns,
        _sort_for_comparison(expected).columns,
    ):
        assert actual_col.type.id == expected_col.type.id, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def pairwise_auc(labels, scores) -> float | None:
    """Compute the AUC by comparing every defaulter with every non-defaulter."""
    labels = np.asarray(labels, float)
    scores = np.asarray(scores, float)
    score_diffs = (
        scores[(labels == 1) & ~np.isnan(scores), None]
        - scores[(labels == 0) & ~np.isnan(scores)]
    )
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_feature_table(
    spark: SparkSession, x: np.ndarray, labels, splits=None
) -> FeatureTable:
    """Build a table from ``x`` with customers ``k0, k1, ...`` and features ``f0, f1, ...``. Splits default to train."""
    columns = {
        "customer_id": [f"k{i}" for i in range(len(x))],
        "split_name": ["train"] * len(x) if splits is None else splits,
        "target": pa.array(labels, from_pandas=True).cast(pa.int32()),
    }
    columns |= {
        f"f{i}": pa.array(values, from_pandas=True) for i, values in enumerate(x.T)
    }
    return FeatureTable.from_columns(spark.createDataFrame(pa.table(columns)))


def make_training_data(num_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels: two features predict by value, one by missingness, one is noise, one constant."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, (num_rows, 5)).astype(float)
    x[rng.random(x.shape) < [0.1, 0, 0.4, 0.1, 0]] = np.nan
    x[:, 4] = 7
    log_odds = np.nan_to_num(x[:, 0]) - 1.5 * (x[:, 1] > 2) + 2 * np.isnan(x[:, 2]) - 3
    return x, (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table from ``data_dir`` into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")
