"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelrisk.sources.tables import create_local_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document version row size start node root score place kind block bucket copy bytes count item seed path a.b"
).split()


def generate_words(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    return [
        f"{'wéñ語'[word_id % 4]}{word_id:x}"
        for word_id in (rng.randrange(vocabulary) for _ in range(num_words))
    ]


def replace_random_words(
    words: list[str], num_replacements: int, seed: int
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at random positions."""
    positions = set(random.Random(seed).sample(range(len(words)), num_replacements))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus the conflicting columns."""
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or may collide with an operator's internal columns."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))
