"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import column, timestamp_ntz_literal


def date_key(date_col: str | Column) -> Column:
    """Convert a date to its yyyyMMdd integer key in the date dimension."""
    date_col = column(date_col)
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: str | Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    key = column(key)
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_start(date_col: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column(date_col), "month")


def is_weekend(date_col: str | Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(column(date_col)) >= 5


def explode_date_range(start_date: date | Column, end_date: date | Column) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def interval_since_epoch(timestamp_col: str | Column) -> Column:
    """Return the interval from the Unix epoch to a wall-clock timestamp. Negate it to sort the earliest last."""
    return column(timestamp_col) - timestamp_ntz_literal(datetime(1970, 1, 1))


def time_bucket(timestamp_col: str | Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp. It is non-decreasing over time."""
    return F.floor(
        interval_since_epoch(timestamp_col).cast("bigint") / duration.total_seconds()
    )
