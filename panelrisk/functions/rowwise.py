"""Arithmetic across the columns of one row. Missing values are skipped, as aggregates skip them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    exp,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    sort_array,
    try_divide,
    when,
)


def _row_sum(values: Iterable[Column]) -> Column:
    zero = lit(0.0)
    return reduce(add, (coalesce(value, zero) for value in values), zero)


def _count_non_null(values: Sequence[Column]) -> Column:
    return reduce(add, (isnotnull(value).cast("int") for value in values), lit(0))


def row_mean(values: Sequence[Column]) -> Column:
    """The mean of the values that are present; null if none is."""
    return try_divide(_row_sum(values), _count_non_null(values))


def row_variance(values: Sequence[Column]) -> Column:
    """The sample variance of a few values; null below two.

    It is summed from the squared gaps between the sorted values. Rows that hold the same values in other
    columns thus tie exactly, and equal values give exactly 0.
    """
    ascending = sort_array(array(*values))
    gaps = [
        high - low
        for low, high in combinations(
            [get(ascending, i) for i in range(len(values))], 2
        )
    ]
    count = _count_non_null(values)
    return try_divide(_row_sum(gap * gap for gap in gaps), count * (count - 1))


def row_max(values: Sequence[Column]) -> Column:
    """The greatest of the values that are present; null if none is."""
    return greatest(*values, lit(None))


def ratio(numerator: Column, denominator: Column) -> Column:
    """A quotient that is null, never infinite, for a zero denominator."""
    return try_divide(numerator, denominator)


def sigmoid(log_odds: Column) -> Column:
    """The probability that belongs to the log-odds."""
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    """The log-odds of a probability strictly between 0 and 1; null at both ends."""
    return log(try_divide(probability, 1 - probability))


def clip(value: Column, low: float, high: float) -> Column:
    """The value moved into ``low..high``; a missing value stays missing."""
    return when(value < low, low).when(value > high, high).otherwise(value)
