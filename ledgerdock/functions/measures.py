"""Monetary and datetime expressions shared by the reports.

Amounts are summed as DECIMAL and cast to DOUBLE only in a report's last step, so totals do not
depend on row order or partitioning.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def as_double(name: str) -> Column:
    """Cast an exact numeric column to DOUBLE, keeping its name."""
    return F.col(name).cast("double").alias(name)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as an unrounded DOUBLE; null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def in_years(date_col: str, first_year: int, last_year: int) -> Column:
    """Build an inclusive year-range predicate that can be pushed down to the Parquet scan."""
    return F.col(date_col).between(date(first_year, 1, 1), date(last_year, 12, 31))


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; plain `lit` would apply the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def epoch_seconds(time: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds, regardless of the session time zone."""
    return F.timestamp_diff("SECOND", timestamp_ntz_literal(datetime(1970, 1, 1)), time)
