"""Helpers for selecting and naming columns and building literals from small Python lists."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str | float) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded so they need no escaping."""
    return (
        f"string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"{float(value)!r}D"
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of length, and constant-folded."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def select_columns(
    schema: StructType,
    pattern: str = "",
    contains: str = "",
    kind: type[DataType] | tuple[type[DataType], ...] = DataType,
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return the names of columns that match the regex, substring and data type and are not in ``exclude``."""
    return [
        field.name
        for field in schema
        if re.search(pattern, field.name)
        and contains in field.name
        and isinstance(field.dataType, kind)
        and field.name not in exclude
    ]


def column_names(features: Sequence[str]) -> list[str]:
    """Return a sanitized, unique column name for each feature.

    Feature names include category levels, so they can contain any character or differ only in case, which
    Spark ignores. Such names are sanitized and suffixed with a hash of the original; others are unchanged.
    """
    name_counts = Counter(name.lower() for name in features)

    def sanitize_name(name: str) -> str:
        sanitized = re.sub(r"\W", "_", name, flags=re.ASCII)
        if sanitized == name and name_counts[name.lower()] == 1:
            return name
        return f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"

    return [sanitize_name(name) for name in features]
