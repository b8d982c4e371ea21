"""Filters and reshaping operators on built rows."""

from __future__ import annotations

import datetime as dt

from eventpulse.operators import filters, reshape
from eventpulse.sources.tables import FEED_SCHEMA


def _feed(spark, times):
    return spark.createDataFrame([(t, i, "view", "iOS", 1) for i, t in enumerate(times)], FEED_SCHEMA)


def test_trailing_days_and_closed_slots(spark):
    as_of = dt.datetime(2024, 4, 26, 20, 40)
    times = [dt.datetime(2024, 4, 18, 23, 59), dt.datetime(2024, 4, 19, 0, 0), dt.datetime(2024, 4, 25, 23, 59),
             dt.datetime(2024, 4, 26, 0, 0), dt.datetime(2024, 4, 26, 20, 29), dt.datetime(2024, 4, 26, 20, 30),
             dt.datetime(2024, 4, 24, 23, 59), dt.datetime(2024, 4, 25, 0, 0), None]
    df = _feed(spark, times)
    got = sorted(r.time for r in filters.filter_trailing_days(df, as_of).collect())
    assert got[0] == dt.datetime(2024, 4, 19, 0, 0) and got[-1] == dt.datetime(2024, 4, 25, 23, 59)
    closed = sorted(r.time for r in filters.filter_closed_slots(df, as_of).collect())
    assert closed == [dt.datetime(2024, 4, 25, 0, 0), dt.datetime(2024, 4, 25, 23, 59),
                      dt.datetime(2024, 4, 26, 0, 0), dt.datetime(2024, 4, 26, 20, 29)]


def test_comparison_days_and_windows(spark):
    d = dt.datetime(2024, 4, 20)
    times = [d + dt.timedelta(hours=0, minutes=59), d + dt.timedelta(hours=1),
             d - dt.timedelta(days=1) + dt.timedelta(hours=5), d - dt.timedelta(days=2) + dt.timedelta(hours=5),
             d - dt.timedelta(days=7) + dt.timedelta(hours=23, minutes=59)]
    got = sorted(r.time for r in filters.filter_comparison_days(_feed(spark, times), d.date()).collect())
    assert got == sorted([times[1], times[2], times[4]])

    t = dt.datetime(2024, 4, 20, 10, 0)
    day, m = dt.timedelta(days=1), dt.timedelta(minutes=1)
    times = [t, t + 15 * m - m / 60, t + 15 * m, t - day - 15 * m, t - day + 30 * m - m / 60, t - day + 30 * m,
             t - 7 * day - 16 * m, t - 7 * day]
    tagged = {r.time: r.role for r in filters.filter_comparison_windows(_feed(spark, times), t).collect()}
    assert tagged == {times[0]: "day_0", times[1]: "day_0", times[3]: "day_1", times[4]: "day_1",
                      times[7]: "day_7"}


def test_pivot_periods(spark):
    long = spark.createDataFrame([("dau", "latest", 5.0), ("dau", "prev", 4.0), ("likes", "latest", 2.0)],
                                 "metric string, period string, value double")
    got = {r.metric: (r.latest, r.prev) for r in reshape.pivot_periods(long, "metric", "period",
                                                                        ["latest", "prev"]).collect()}
    assert got == {"dau": (5.0, 4.0), "likes": (2.0, None)}
