"""Time helpers that do not depend on the session time zone.

Bucketing works on epoch microseconds, so a window start or a UTC day is the
same whatever zone the session renders times in.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}


def duration_micros(width: str | int | dt.timedelta) -> int:
    """'30 minutes', a timedelta or an integer number of microseconds, as microseconds."""
    if isinstance(width, int):
        return width
    if isinstance(width, dt.timedelta):
        return int(width / dt.timedelta(microseconds=1))
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+?)s?\b", width.strip().lower()):
        if unit not in _UNITS:
            raise ValueError(f"unknown time unit in {width!r}")
        total += int(amount) * _UNITS[unit]
    if total <= 0:
        raise ValueError(f"not a positive duration: {width!r}")
    return total


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_time(col: Column | str, width: str | int | dt.timedelta) -> Column:
    """Start of the epoch-aligned bucket of the given width holding the timestamp."""
    w = duration_micros(width)
    us = F.unix_micros(_c(col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def bucket_index(col: Column | str, width: str | int | dt.timedelta) -> Column:
    """Integer index of the epoch-aligned bucket holding the timestamp."""
    w = duration_micros(width)
    return F.floor(F.unix_micros(_c(col)) / F.lit(w)).cast("long")


def utc_date(col: Column | str) -> Column:
    """Calendar date of the timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds with microsecond precision, as a double."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(MICROS_PER_SECOND))


def add_micros(col: Column | str, micros: Column | int) -> Column:
    """Timestamp shifted by a number of microseconds."""
    m = micros if isinstance(micros, Column) else F.lit(micros)
    return F.timestamp_micros(F.unix_micros(_c(col)) + m)


def local_wall_time(col: Column | str, tz: str) -> Column:
    """Wall-clock time in zone `tz` of a UTC instant, as timestamp_ntz.

    The zone is applied by name, so historical offsets (e.g. Seoul's summer time) hold.
    The cast to timestamp_ntz reads the instant in the session zone, which
    `lakeshore.session.configure` pins to UTC.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _c(col).cast("timestamp_ntz"))


def local_date(col: Column | str, tz: str) -> Column:
    """Calendar date in zone `tz` of a UTC instant."""
    return F.to_date(local_wall_time(col, tz))


def local_day_bounds_utc(day: str | dt.date, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants [start, end) covering one calendar day in zone `tz`, as aware datetimes."""
    from zoneinfo import ZoneInfo

    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    zone = ZoneInfo(tz)
    start = dt.datetime.combine(d, dt.time(0), zone).astimezone(dt.timezone.utc)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0), zone).astimezone(dt.timezone.utc)
    return start, end
