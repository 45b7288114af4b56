"""Calendar period helpers and date filters.

The filters compare the date column directly with literal bounds. Unlike `year(day) = 2024`, these
predicates are pushed down to the Parquet scan, where they prune partitions and row groups.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def quarter_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return F.trunc(date_col, "quarter")


def first_of_month(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def first_of_quarter(day: date, offset: int = 0) -> date:
    """Return the first day of the calendar quarter containing `day`, shifted by `offset` quarters."""
    return first_of_month(day, 3 * offset - (day.month - 1) % 3)


def in_date_range(date_col: str, start: date, end: date) -> Column:
    """Return true for dates from `start` (inclusive) to `end` (exclusive)."""
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))


def in_last_weeks(date_col: str, as_of: date, weeks: int) -> Column:
    """Return true for dates on or after `as_of` minus `weeks` weeks, with no upper bound."""
    return F.col(date_col) >= F.lit(as_of - timedelta(weeks=weeks))


def in_year(date_col: str, as_of: date) -> Column:
    """Return true for dates in the calendar year of `as_of`."""
    return in_date_range(date_col, date(as_of.year, 1, 1), date(as_of.year + 1, 1, 1))


def in_quarter(date_col: str, as_of: date, offset: int = 0) -> Column:
    """Return true for dates in the calendar quarter of `as_of`, shifted by `offset` quarters."""
    start = first_of_quarter(as_of, offset)
    return in_date_range(date_col, start, first_of_month(start, 3))
