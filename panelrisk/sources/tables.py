"""Schemas and readers for the lender's tables, each a ``<data_dir>/<table>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from panelrisk.functions.missing import normalize_missing
from panelrisk.session import COLUMNS_SETTING, limit, get_panel_settings, get_panel_spec
from panelrisk.spec import CATEGORICALS, DATE, KEY, LABEL, PanelSpec

# Input statement columns: payment, balance, spend, delinquency and risk measures, then categorical codes.
_MEASURES = "p_1 p_2 b_1 b_2 b_3 b_4 b_15 s_1 s_3 s_4 s_18 d_1 d_2 d_3 d_4 d_5 r_1 r_2 r_3 r_4".split()
_CODED_CATEGORICALS = frozenset(CATEGORICALS) - {"d_63", "d_64"}


def statement_schema(
    columns: Iterable[str], categoricals: Iterable[str] = CATEGORICALS
) -> StructType:
    """Build a statement schema. Categoricals are strings, except for the standard numerically coded ones."""
    types = {
        name: StringType() for name in categoricals if name not in _CODED_CATEGORICALS
    }
    types |= {KEY: StringType(), DATE: DateType(), LABEL: IntegerType()}
    return StructType(
        [StructField(name, types.get(name, DoubleType())) for name in columns]
    )


STATEMENT_SCHEMA = statement_schema([KEY, DATE, *_MEASURES, *CATEGORICALS, LABEL])

# Tables with a fixed schema. The others (statements and split_features) can have any number of numeric columns.
SCHEMAS = {
    "statement_lines": "file_name string, line_no bigint, line_text string",
    "score_log": (
        "customer_id string, scorecard string, split_name string, y_hat double, target int, "
        "scored_at timestamp_ntz"
    ),
    "boost_trials": (
        "entry_id bigint, search_id bigint, trees int, lr double, subsample string, pct_features string, "
        "default_weight int, auc_train double, auc_test1 double, auc_test2 double"
    ),
    "network_trials": (
        "entry_id bigint, search_id bigint, hidden_layers int, nodes int, activation string, dropout string, "
        "batch_size int, auc_train double, auc_test1 double, auc_test2 double"
    ),
    "tree_splits": (
        "node_id bigint, model_name string, tree_no int, feature string, threshold double, "
        "missing_left boolean, left_id bigint, right_id bigint, cover double, gain double"
    ),
    "tree_leaves": "node_id bigint, model_name string, tree_no int, leaf_value double, cover double",
    "network_units": (
        "unit_id bigint, model_name string, layer_no int, unit_no int, activation string, bias double, "
        "weights array<double>"
    ),
}


def get_declared_schema(spark: SparkSession) -> StructType:
    """Return the input statement schema for the session's configured columns, or the standard columns if unset."""
    columns = spark.conf.get(COLUMNS_SETTING, ",".join(STATEMENT_SCHEMA.names))
    return statement_schema(
        columns.split(","), get_panel_settings(spark)["categoricals"]
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and normalize missing values to null."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return normalize_missing(reader.parquet(table_path(data_dir, name)))


def read_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PanelSpec]:
    """Read the statements table and return it with its ``PanelSpec``."""
    statements = read_table(spark, data_dir, "statements")
    return statements, get_panel_spec(spark, statements.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a model or trial list, via Arrow to avoid running a Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit_name: str, description: str) -> list:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if its row count exceeds the named limit."""
    max_rows = limit(df.sparkSession, limit_name)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows:,} {description}; spark.panelrisk.{limit_name} sets this limit"
        )
    return rows
