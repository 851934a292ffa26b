"""Date and time expressions over station wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBS_TIME = "obs_time_local"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(t: str | Column = OBS_TIME) -> Column:
    """The day of a reading: the date of its wall-clock time."""
    return F.to_date(_col(t))


def utc_date(t: str | Column = "obs_time_utc") -> Column:
    """The UTC date of a point in time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(t)) / 86_400_000_000).cast("int"))


def calendar_parts(t: str | Column = OBS_TIME) -> dict[str, Column]:
    """Integer month, day of month, hour and minute of a wall-clock time."""
    t = _col(t)
    return {
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "hour": F.hour(t).cast("int"),
        "minute": F.minute(t).cast("int"),
    }


def shift_days(d: str | Column, days: int) -> Column:
    """Date plus (or minus, for negative ``days``) whole days."""
    return F.date_add(_col(d), days)


def time_gap_seconds(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` on the wall clock; null when
    either is null. Wall-clock times are compared as they are, so the session
    time zone and its daylight-saving shifts play no part."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / 1_000_000


def date_text(d: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """A date or time written with a datetime pattern."""
    return F.date_format(_col(d), fmt)
