"""Calendar and clock expressions on wall-clock (TIMESTAMP_NTZ) values.

Every expression here gives the same answer in any session time zone: none
converts through an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_boundaries_crossed(start: Column | str, end: Column | str) -> Column:
    """Whole minutes between the two times truncated to the minute, as bigint.

    10:00:59 to 10:01:01 gives 1; 10:00:01 to 10:00:59 gives 0.
    """
    a, b = _col(start), _col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return (
        days * 1440
        + (F.hour(b) - F.hour(a)).cast("long") * 60
        + (F.minute(b) - F.minute(a)).cast("long")
    )


def day_of_week_num(d: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday, as bigint."""
    return (F.dayofweek(_col(d)) - 1).cast("long")


def day_of_week_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(_col(d).cast("date"), "EEEE")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number, without a year, as bigint."""
    return F.weekofyear(_col(d)).cast("long")


def iso_year(d: Column | str) -> Column:
    """ISO-8601 week-numbering year, as bigint."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d).cast("date")).cast("long")


def is_weekend(d: Column | str) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)


def hour_of(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("long")


def hour_start(ts: Column | str) -> Column:
    """The wall-clock time truncated to the hour, staying TIMESTAMP_NTZ."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 on the wall clock, as bigint.

    Built from calendar fields, so no time zone (and no daylight-saving gap)
    is involved.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * 86_400 + F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    seconds = F.extract(F.lit("SECOND"), t)  # decimal(8,6): seconds with fraction
    return whole * 1_000_000 + (seconds * 1_000_000).cast("long")
