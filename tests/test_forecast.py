"""The likes forecast against a plain least-squares fit."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from eventpulse import jobs
from eventpulse.plans import forecast


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_equals_least_squares(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    feed = pd.read_parquet(f"{folder}/feed_actions.parquet").dropna(subset=["user_id", "time"])
    feed = feed[(feed.time >= "2024-04-01") & (feed.time < "2024-04-29")]
    feed["week"] = (feed.time - pd.Timestamp("2024-04-01")).dt.days // 7
    weeks = feed.assign(views=feed.action == "view", likes=feed.action == "like", ios=feed.os == "iOS", active_days=feed.time.dt.date)
    weeks = weeks.groupby(["user_id", "week"]).agg(
        {"views": "sum", "likes": "sum", "active_days": "nunique", "ios": "max"}).astype(float)
    label = [weeks.likes.get((user, week + 1), 0.0) for user, week in weeks.index]
    x = np.column_stack([np.ones(len(weeks)), weeks])
    known = weeks.index.get_level_values("week") < 3
    fit = np.linalg.lstsq(x[known], np.array(label)[known], rcond=None)[0]
    want = {user: (*row, value) for (user, _), row, value in zip(weeks.index[~known], x[~known, 1:], x[~known] @ fit)}
    got = {r.user_id: tuple(r)[1:] for r in jobs.weekly_likes_forecast(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all(got[user] == pytest.approx(want[user], rel=1e-6, abs=1e-6) for user in want)


def test_forecast_without_earlier_weeks_is_zero(spark):
    feed = spark.sql("SELECT 1L AS user_id, timestamp_ntz'2024-04-23 10:00:00' AS time, 'like' AS action, 'iOS' AS os")
    row, = forecast.weekly_likes_forecast(feed, jobs.SPAN_START, jobs.SPAN_END).collect()
    assert tuple(row) == (1, 0, 1, 1, 1, 0.0)
