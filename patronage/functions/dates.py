"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, extract, lit, month, trunc, year


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return expr(f"INTERVAL {num_days:d} DAYS")


def date_literal(day: date | None) -> Column:
    """Return a date literal.

    ``lit`` rejects years before 1000, which can occur in mistyped purchase dates.
    """
    return lit(day and day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods, rather than calendar days, between two timestamps."""
    return extract(lit("DAY"), end - start).cast("bigint")


def truncate_to_date(timestamp_col: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(truncate_to_date(timestamp_col), "month")


def elapsed_months(start: Column | str, end: Column | str) -> Column:
    """Count calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
