"""Helpers for YYYYMMDD dates, and duration constants in microseconds, the log's time unit."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US


def parse_day(column: str) -> Column:
    """Parse a YYYYMMDD column, returning null unless it is eight digits that form a valid date.

    Unlike ``to_date``, this does not depend on the session's time zone or parser policy.
    """
    iso_date_sql = f"concat_ws('-', substr({column}, 1, 4), substr({column}, 5, 2), substr({column}, 7))"
    return F.expr(
        rf"IF({column} RLIKE r'^(?!0000)[0-9]{{8}}\z', try_cast({iso_date_sql} AS date), NULL)"
    )


def format_day(column: str) -> Column:
    """Format a date column as YYYYMMDD."""
    return F.expr(f"replace(string({column}), '-')")


def week_start(column: str) -> Column:
    """Return the Monday on or before each date in the column."""
    return F.expr(f"date_sub({column}, weekday({column}))")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Test whether a date column is in ``dates``, where ``None`` matches null. Never returns null."""
    date_column = F.col(column)
    is_non_null_match = date_column.isNotNull() & date_column.isin(
        [day for day in dates if day is not None]
    )
    return (
        is_non_null_match | date_column.isNull() if None in dates else is_non_null_match
    )
