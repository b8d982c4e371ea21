"""Series windows and rounding compared with pandas/numpy on generated inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.functions.columns import round2
from eventpulse.operators import windows

T0 = dt.datetime(2024, 4, 20)


def _series(spark, values):
    rows = [("m", T0 + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, slot timestamp_ntz, value double")


values_st = st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                     min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values_st)
def test_centered_mean_matches_pandas_rolling(spark, values):
    got = [r.smoothed for r in windows.centered_mean(_series(spark, values)).orderBy("slot").collect()]
    want = pd.Series([np.nan if v is None else v for v in values], dtype="float64") \
        .rolling(4, min_periods=1, center=True).mean()
    for g, w in zip(got, want):
        if np.isnan(w):
            assert g is None
        else:
            assert abs(g - w) <= 1e-9 * max(1.0, abs(w))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50))
def test_round2_matches_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [float(np.round(x, 2)) for x in xs]
