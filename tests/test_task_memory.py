"""Groups are built from a task's share of the events, never from a whole input file."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from eventpulse import session
from eventpulse.plans import ingest, metrics, seasonal
from eventpulse.sources.tables import SCHEMAS

START, END = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 29)


@pytest.mark.parametrize("grouped", [
    lambda feed, msgs: metrics.sliced_slot_metrics(feed, START, END),
    lambda feed, msgs: metrics.slot_activity(feed, msgs, START, END),
    lambda feed, msgs: seasonal.user_slot_rows(feed, msgs),
    lambda feed, msgs: ingest.classify_rows(feed, START, END, ingest.FEED_ACTIONS),
], ids=["slot metrics", "slot activity", "seasonal windows", "load check"])
def test_events_are_dealt_out_before_they_are_grouped(spark, tmp_path, grouped):
    tables = []
    for name in ("feed_actions", "message_actions"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / name))
        tables.append(spark.read.schema(SCHEMAS[name]).parquet(str(tmp_path / name)))
    plan = grouped(*tables)._jdf.queryExecution().sparkPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "FileScan" in line]
    assert scans
    for scan in scans:
        above = next(line for line in reversed(plan[:scan]) if "Aggregate" in line or "Exchange" in line)
        assert "Exchange" in above


@pytest.mark.parametrize("grouped, steps", [
    (lambda feed, msgs, catalog: metrics.catalog_slot_metrics(feed, msgs, catalog, START, END), 2),
    (lambda feed, msgs, catalog: seasonal.level_window_totals(seasonal.user_slots(feed, msgs)), 4),
], ids=["slot metrics", "baseline windows"])
def test_a_tasks_share_stays_the_same_in_large_tables(spark, tmp_path, monkeypatch, grouped, steps):
    tables = []
    for name in ("feed_actions", "message_actions", "metric_catalog"):
        spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / name))
        tables.append(spark.read.schema(SCHEMAS[name]).parquet(str(tmp_path / name)))
    # Files of some hundred bytes are then large.
    monkeypatch.setattr(session, "PARTITION_BYTES", 1)
    sizes = [sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet")) for name in ("feed_actions", "message_actions")]
    plan = grouped(*tables)._jdf.queryExecution().sparkPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert sorted(dealt) == sorted(sizes * (steps // 2))
