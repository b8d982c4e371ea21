"""Shared fixtures: one local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from eventpulse.session import build_session

TABLES = ["feed_actions", "message_actions", "alerts_log", "metric_catalog", "monitor_checks",
          "experiments", "model_rows"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eventpulse-test-"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(df_rows, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df_rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6):
    """Compare a Spark result with DuckDB running ``sql`` over the same tables (as a bag)."""
    columns = df.columns
    got = rows_of([r.asDict() for r in df.collect()], columns, digits)
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    want_raw = [dict(zip(names, r)) for r in rel.fetchall()]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = rows_of(want_raw, columns, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs duckdb {w}"
