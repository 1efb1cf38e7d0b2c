"""Calendar arithmetic on zone-free timestamps.

All helpers use only the wall-clock fields of their inputs, so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours_between(later: Column, earlier: Column) -> Column:
    """Hour boundaries crossed from ``earlier`` to ``later``.

    Both times are first truncated to the whole hour, so 10:59 -> 11:01 is one hour
    and 10:01 -> 10:59 is zero. Returns a bigint.
    """
    return (
        F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint") * 24
        + F.hour(later)
        - F.hour(earlier)
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` on the wall clock (sub-second parts ignored)."""

    def clock(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint") * 86400 + clock(later) - clock(earlier)


def elapsed_hours(later: Column, earlier: Column) -> Column:
    """Whole hours elapsed between two times, rounded toward zero."""
    secs = seconds_between(later, earlier)
    return F.when(secs >= 0, F.floor(secs / 3600)).otherwise(-F.floor(-secs / 3600))


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Month boundaries crossed: 12 x year difference + month difference."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the whole hour, keeping a zone-free timestamp."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def hour_index(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 on the wall clock; used to bucket events in time."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a Python datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
