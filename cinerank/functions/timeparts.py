"""Calendar parts of epoch-second timestamps, always in UTC.

Computed with integer arithmetic on the epoch value, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.functions.parsing import col_

SECONDS_PER_DAY = 86400


def utc_day(ts) -> Column:
    """The UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(F.floor(col_(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts) -> Column:
    return F.year(utc_day(ts))


def month_index(date_col) -> Column:
    """Months since 1970-01 for a date, so month differences are integer subtraction."""
    d = col_(date_col)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def floor_to(ts, seconds: int) -> Column:
    """Start of the aligned window of ``seconds`` that holds the epoch value."""
    t = col_(ts)
    return t - F.pmod(t, F.lit(seconds))


def as_timestamp(ts) -> Column:
    return F.timestamp_seconds(col_(ts))
