"""Calendar helpers that never fail on impossible dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(year="year", month="month", day="day") -> Column:
    """The date of (year, month, day), null when the parts form no real date.

    Month 13, 31 April and 29 February of a common year give null instead of
    an error, also under ANSI mode.
    """
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")


def day_of(ts) -> Column:
    """The calendar day of a zoneless timestamp."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")
