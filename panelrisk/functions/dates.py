"""Calendar arithmetic on statement dates."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, datediff


def months_before(date_col: Column, months: int) -> Column:
    """Subtract calendar months from a date, clamping the day to the length of the resulting month."""
    return add_months(date_col, -months)


def days_between(end: Column, start: Column) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``start`` is later."""
    return datediff(end, start)


def in_trailing_window(date_col: Column, as_of: Column, months: int) -> Column:
    """Check whether a date falls in the trailing window from ``as_of - months`` (exclusive) to ``as_of`` (inclusive)."""
    return (date_col > months_before(as_of, months)) & (date_col <= as_of)


def month_ends(end_date: date, num_months: int) -> list[date]:
    """Return ``num_months`` consecutive month-end dates in ascending order, ending with the month of ``end_date``."""
    last_month = end_date.year * 12 + end_date.month - 1
    months = [
        divmod(month, 12)
        for month in range(last_month - num_months + 1, last_month + 1)
    ]
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    ]
