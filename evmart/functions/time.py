"""Extract-month arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def _month_start(month: Column) -> Column:
    return F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def month_end_days(month: Column) -> Column:
    """Days since the epoch of the first instant after a ``YYYY-MM`` month, UTC."""
    return F.unix_date(F.add_months(_month_start(month), 1))


def delay_days(month: Column, landed: Column) -> Column:
    """Fractional days from the close of ``month`` to the ``landed`` timestamp."""
    seconds = F.unix_micros(landed) / F.lit(1_000_000.0)
    return (seconds - month_end_days(month) * F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_DAY)


def shift_month(month: Column, months: int | Column) -> Column:
    """The ``YYYY-MM`` text of the calendar month ``months`` after ``month``."""
    n = months if isinstance(months, Column) else F.lit(months)
    return F.date_format(F.add_months(_month_start(month), n), "yyyy-MM")
