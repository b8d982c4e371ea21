"""Row filters on event tables.

Time filters are written as ranges on the raw ``time`` column (never on a
derived date or slot expression) so that Catalyst pushes them into the
Parquet scan and row groups outside the range are skipped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) \
        else dt.date.fromisoformat(str(value)[:10])


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def ts(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    # Built from text: a Python datetime literal would pass through the local zone.
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def valid_events(df: DataFrame) -> DataFrame:
    """Rows that can be attributed: a known user and a known time."""
    return df.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())


def filter_values(df: DataFrame, column: str, values) -> DataFrame:
    """Equality or ``IN`` on one column (exact text; case and spaces matter)."""
    values = list(values) if isinstance(values, (list, tuple, set)) else [values]
    return df.where(F.col(column).isin(values))


def filter_time_range(df: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Half-open range ``start <= time < end``."""
    return df.where((F.col(time_col) >= ts(start)) & (F.col(time_col) < ts(end)))


def filter_date_range(df: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Whole calendar days ``start``..``end``, both ends included."""
    return filter_time_range(df, as_date(start), as_date(end) + dt.timedelta(days=1), time_col)


def day_ranges(days: list[dt.date]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open time ranges covering sorted whole ``days``; neighbouring days share one."""
    out: list[tuple[dt.datetime, dt.datetime]] = []
    for day in days:
        start = dt.datetime.combine(day, dt.time())
        begin = out.pop()[0] if out and out[-1][1] == start else start
        out.append((begin, start + dt.timedelta(days=1)))
    return out


def filter_days(df: DataFrame, days: list[dt.date], time_col: str = "time") -> DataFrame:
    """Rows of the given calendar days."""
    inside = [(F.col(time_col) >= ts(lo)) & (F.col(time_col) < ts(hi)) for lo, hi in day_ranges(sorted(days))]
    return df.where(reduce(or_, inside, F.lit(False)))


def filter_trailing_days(df: DataFrame, as_of, days: int = 7, time_col: str = "time") -> DataFrame:
    """The ``days`` whole days before ``as_of``'s date (D-days .. D-1); today is excluded."""
    day = as_date(as_of)
    return filter_time_range(df, day - dt.timedelta(days=days), day, time_col)


def slot_floor(moment: dt.datetime, minutes: int = 15) -> dt.datetime:
    """Start of the slot containing ``moment`` (a driver-side constant for plan literals)."""
    moment = as_datetime(moment)
    return moment.replace(minute=moment.minute - moment.minute % minutes, second=0, microsecond=0)


def closed_slot_window(as_of, minutes: int = 15) -> tuple[dt.datetime, dt.datetime]:
    """From yesterday 00:00 up to, not including, the slot that holds ``as_of``."""
    as_of = as_datetime(as_of)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time())
    return start, slot_floor(as_of, minutes)


def filter_closed_slots(df: DataFrame, as_of, minutes: int = 15, time_col: str = "time") -> DataFrame:
    """Rows of the closed slots since yesterday 00:00 (the open slot is left out)."""
    start, end = closed_slot_window(as_of, minutes)
    return filter_time_range(df, start, end, time_col)


def filter_comparison_days(df: DataFrame, as_of, lags=(0, 1, 7), not_before: str = "01:00",
                           time_col: str = "time") -> DataFrame:
    """Rows of day D and the days ``lags`` before it, each from ``not_before`` on.

    The day ranges are OR-ed half-open ranges on ``time``, which Parquet can
    still use for row-group skipping.
    """
    day = as_date(as_of)
    hours, mins = (int(x) for x in not_before.split(":"))
    cond = None
    for lag in lags:
        d = day - dt.timedelta(days=lag)
        lo = dt.datetime.combine(d, dt.time(hours, mins))
        hi = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        c = (F.col(time_col) >= ts(lo)) & (F.col(time_col) < ts(hi))
        cond = c if cond is None else cond | c
    return df.where(cond)


def not_before_time_of_day(time_col: str = "time", not_before: str = "01:00") -> Column:
    """True for rows whose time of day is at or after ``not_before``."""
    hours, mins = (int(x) for x in not_before.split(":"))
    return (F.hour(time_col) * 60 + F.minute(time_col)) >= hours * 60 + mins


def filter_comparison_windows(df: DataFrame, t, minutes: int = 15, lags=(1, 7),
                              time_col: str = "time") -> DataFrame:
    """Rows feeding one check at slot ``t``, tagged with ``role``.

    ``day_0`` is ``[t, t + minutes)``; ``day_<lag>`` is ``[t - minutes, t + 2*minutes)``
    moved back ``lag`` days (a 45-minute window for 15-minute slots).
    """
    t = slot_floor(as_datetime(t), minutes)
    step = dt.timedelta(minutes=minutes)
    ranges = [("day_0", t, t + step)]
    for lag in lags:
        back = dt.timedelta(days=lag)
        ranges.append((f"day_{lag}", t - step - back, t + 2 * step - back))
    role = None
    for name, lo, hi in ranges:
        inside = (F.col(time_col) >= ts(lo)) & (F.col(time_col) < ts(hi))
        role = F.when(inside, F.lit(name)) if role is None else role.when(inside, F.lit(name))
    return df.withColumn("role", role).where(F.col("role").isNotNull())
