"""Seasonal monitor: each 15-minute value against 45-minute baselines one and seven
days earlier, with a corridor rule, a per-check cooldown and an append-only log.

Scale notes.  Baselines need distinct users over 45-minute windows, so they
are computed from (slot, level, user) rows, which follow from one row per (slot,
user); the events are dealt over all tasks by both.  A user row adds
to a window's distinct count only if the user's previous present slot is
before the window start, so user rows are aggregated once per slot and only
slot totals are copied to the windows.  The cooldown is a sequential rule; it is evaluated per check over
*clusters* of candidates (a new cluster starts whenever the gap to the previous
candidate reaches the cooldown), so no task ever holds more than one burst of
consecutive candidates of one check.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.columns import epoch_seconds, slot_floor_expr, symmetric_deviation, time_slot
from eventpulse.operators.filters import (
    as_datetime,
    day_ranges,
    not_before_time_of_day,
    slot_floor,
    ts,
)
from eventpulse.plans.metrics import (
    COUNTERS,
    FEED,
    MESSAGES,
    METRICS,
    OS_LEVELS,
    event_counts,
    level_rows,
    level_totals,
    metrics_long,
    spread,
    user_counts,
)
from eventpulse.session import cut_lineage
from eventpulse.sources.sinks import as_alert_log_rows

CHECK_KEY = ["slice", "group_level", "metric"]
ROLES = ("day_0", "day_1", "day_7")


def last_complete_slot(feed: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """One row: the slot before the one holding the newest event seen by ``as_of``.

    Events from the day before ``as_of``'s date up to ``as_of`` count; later
    rows (clock faults included) are ignored.  Null when there are none.
    """
    as_of = as_datetime(as_of)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time())
    rows = feed.where((F.col("time") >= ts(start)) & (F.col("time") <= ts(as_of)))
    newest = rows.agg(F.max("time").alias("m"))
    return newest.select(
        (slot_floor_expr("m", minutes) - F.expr(f"INTERVAL {minutes} MINUTES")).alias("slot"))


def user_slots(feed: DataFrame, msgs: DataFrame, ranges=None, minutes: int = 15,
               not_before: str = "01:00", levels=OS_LEVELS) -> dict[str, DataFrame]:
    """Per source table: one row per (slot, user) with the user's counters at every level side by side.

    Rows before ``not_before`` in the day are ignored; ``ranges`` (a list of
    half-open time ranges) limits what is read, and is pushed to the scan.
    """
    parts = {}
    for source, events in ((FEED, feed), (MESSAGES, msgs)):
        rows = events
        if ranges is not None:
            rows = rows.where(reduce(or_, [(F.col("time") >= ts(lo)) & (F.col("time") < ts(hi)) for lo, hi in ranges],
                                     F.lit(False)))
        rows = rows.where(F.col("user_id").isNotNull() & F.col("time").isNotNull()
                          & not_before_time_of_day("time", not_before))
        rows = event_counts(rows, source).select(time_slot("time", minutes).alias("slot"), "user_id", "os", *COUNTERS)
        parts[source] = user_counts(spread(rows, "slot", "user_id"), ["slot"], True, levels)
    return parts


def user_slot_rows(feed: DataFrame, msgs: DataFrame, ranges=None, minutes: int = 15,
                   not_before: str = "01:00", levels=OS_LEVELS) -> DataFrame:
    """One row per (source table, slot, level, user) with the user's rows, likes, views; see ``user_slots``."""
    parts = [level_rows(users, ["slot", "user_id"], COUNTERS, True, levels).withColumn("source_table", F.lit(source))
             for source, users in user_slots(feed, msgs, ranges, minutes, not_before, levels).items()]
    return parts[0].unionByName(parts[1])


def seasonal_ranges(start, end, minutes: int = 15, lags=(1, 7)):
    """The event-time ranges that feed checks of slots ``start``..``end``."""
    step = dt.timedelta(minutes=minutes)
    return [(start, end + step)] + [
        (start - dt.timedelta(days=lag) - step, end + 2 * step - dt.timedelta(days=lag)) for lag in lags]


def slot_window_totals(user_slots: DataFrame, minutes: int = 15, window_slots: int = 3) -> DataFrame:
    """Totals of every slot (kind ``slot``) and of every window of slots (kind ``window``), by its first slot.

    ``user_slots`` has a row per (source table, slot, level, user); see ``new_users``
    for how users are counted.
    """
    level = ["source_table", "slice", "group_level"]
    named = user_slots.withColumnsRenamed({c: f"{c}_0" for c in COUNTERS})
    slots = new_users(named, level, 1, minutes, window_slots)
    return window_copies(slots.withColumnsRenamed({f"{c}_0": c for c in [*_new(window_slots), *COUNTERS]}),
                         minutes, window_slots)


def level_window_totals(users: dict[str, DataFrame], minutes: int = 15, window_slots: int = 3,
                        levels=OS_LEVELS) -> DataFrame:
    """``slot_window_totals`` from the rows of ``user_slots``, where a user's levels share one row."""
    parts = []
    for source, rows in users.items():
        slots = new_users(rows, [], 1 + len(levels), minutes, window_slots)
        parts.append(level_rows(slots, ["slot"], [*_new(window_slots), *COUNTERS], True, levels)
                     .withColumn("source_table", F.lit(source)))
    return window_copies(reduce(DataFrame.unionByName, parts), minutes, window_slots)


def _new(window_slots: int) -> list[str]:
    return [f"new_{k}" for k in range(window_slots)]


def new_users(rows: DataFrame, keys: list[str], levels: int, minutes: int, window_slots: int) -> DataFrame:
    """Per (keys, slot) and numbered level: summed counters, and the users new to windows that hold the slot.

    A user's row at slot ``j`` adds a new user to the window that starts ``k``
    slots earlier only if the user's previous present slot lies before that
    start (one look back over each user's slots).  So each slot and level gets one
    count per ``k``, and a window's distinct users are the count for 0 of its
    first slot, plus the count for 1 of its second, and so on.
    """
    own = Window.partitionBy("user_id", *keys).orderBy("_minute")
    minute = F.unix_date(F.to_date("slot")) * 1440 + F.hour("slot") * 60 + F.minute("slot")
    # The total is present in every row of a user, other levels only in some.
    before = {f"_gap_{i}": F.col("_minute") - (F.lag("_minute").over(own) if i == 0 else F.last(
        F.when(F.col(f"rows_{i}") > 0, F.col("_minute")), ignorenulls=True).over(
            own.rowsBetween(Window.unboundedPreceding, -1))) for i in range(levels)}
    sums = []
    for i in range(levels):
        gap = F.col(f"_gap_{i}")
        sums += [F.count_if((F.col(f"rows_{i}") > 0) & (gap.isNull() | (gap > k * minutes))).alias(f"{name}_{i}")
                 for k, name in enumerate(_new(window_slots))]
        sums += [F.sum(f"{c}_{i}").alias(f"{c}_{i}") for c in COUNTERS]
    return spread(rows, "user_id", *keys).withColumn("_minute", minute).withColumns(before).groupBy(*keys, "slot").agg(*sums)


def window_copies(slots: DataFrame, minutes: int, window_slots: int) -> DataFrame:
    """Each slot's totals, counted for the slot itself and for every window that holds it."""
    level = ["source_table", "slice", "group_level"]
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(k * minutes).alias("shift"),
                               F.col(f"new_{k}").alias("users"))
                      for kind, k in [("slot", 0), *(("window", k) for k in range(window_slots))]])
    return (slots.withColumn("_p", F.explode(parts))
            .withColumn("start", F.col("slot") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("_p.shift")))
            .groupBy(*level, F.col("_p.kind").alias("kind"), "start").agg(
                F.sum("_p.users").alias("users"), F.sum("rows").alias("rows"),
                F.sum("likes").alias("likes"), F.sum("views").alias("views")))


def seasonal_values(totals: DataFrame, start, end, minutes: int = 15, lags=(1, 7)) -> DataFrame:
    """Per target slot ``t`` in ``[start, end]``, level, metric and role, the metric value.

    ``day_0`` is the slot ``[t, t + minutes)``.  ``day_<lag>`` is the window
    starting one slot before ``t``, moved back ``lag`` days, with distinct
    users counted over the whole window; all lags share the windows of
    ``totals``.  Windows without rows are absent here; callers fill counts with 0.
    """
    start, end = slot_floor(as_datetime(start), minutes), slot_floor(as_datetime(end), minutes)
    # A slot total is the day_0 value of that slot; a window starting at ``a``
    # is the day_<lag> baseline of the slot ``a + minutes + lag days``.
    roles = F.when(F.col("kind") == "slot", F.array(F.struct(F.lit("day_0").alias("role"), F.lit(0).alias("mins")))) \
        .otherwise(F.array(*[F.struct(F.lit(f"day_{lag}").alias("role"), F.lit(lag * 24 * 60 + minutes).alias("mins"))
                             for lag in lags]))
    targeted = (totals.withColumn("_r", F.explode(roles))
                .withColumn("time", F.col("start") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_r.mins")))
                .where((F.col("time") >= ts(start)) & (F.col("time") <= ts(end)))
                .withColumn("role", F.col("_r.role")))
    return metrics_long(targeted, list(METRICS.values())).select(
        "time", "role", "slice", "group_level", "metric", "source_table", "value")


def seasonal_baselines(feed: DataFrame, msgs: DataFrame, catalog: DataFrame, checks: DataFrame,
                       start, end, minutes: int = 15, lags=(1, 7), not_before: str = "01:00",
                       totals: DataFrame | None = None) -> DataFrame:
    """For every check and slot ``t`` from ``start`` to ``end``: ``day_0_value`` and the
    scaled ``day_<lag>_value`` baselines.

    Every (check, slot) pair is present: the slot spine is generated from the
    check catalog with ``sequence`` (no join), and empty windows give 0 for
    counts and null for ratios.  ``totals`` are those of ``slot_window_totals``,
    by default computed from the events.
    """
    start, end = slot_floor(as_datetime(start), minutes), slot_floor(as_datetime(end), minutes)
    cat = catalog.select("metric", "source_table", "scaled_baseline")
    chk = checks.select(*CHECK_KEY)
    if totals is None:
        ranges = seasonal_ranges(start, end, minutes, lags)
        totals = level_window_totals(user_slots(feed, msgs, ranges, minutes, not_before), minutes)
    values = seasonal_values(totals, start, end, minutes, lags)
    values = values.join(cat, ["metric", "source_table"], "inner")
    window_slots = 3.0
    scaled = F.when((F.col("role") != "day_0") & F.col("scaled_baseline"),
                    F.col("value") / window_slots).otherwise(F.col("value"))
    wide = (values.withColumn("value", scaled)
            .groupBy("time", *CHECK_KEY)
            .agg(*[F.max(F.when(F.col("role") == r, F.col("value"))).alias(f"{r}_value")
                   for r in ("day_0", *[f"day_{lag}" for lag in lags])]))
    spine = (chk.join(cat, "metric", "inner")
             .withColumn("time", F.explode(F.sequence(ts(start), ts(end),
                                                      F.expr(f"INTERVAL {minutes} MINUTES")))))
    counts = [name for name, m in METRICS.items() if m.is_count]
    is_count = F.col("metric").isin(counts)
    out = spine.join(wide, ["time", *CHECK_KEY], "left")
    value_cols = ["day_0_value", *[f"day_{lag}_value" for lag in lags]]
    for c in value_cols:
        out = out.withColumn(c, F.when(is_count, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)))
    return out.select("time", *CHECK_KEY, *value_cols)


def seasonal_anomaly(baselines: DataFrame, checks: DataFrame) -> DataFrame:
    """Mark alert candidates: the value leaves the corridor of its two baselines and
    differs from both by at least the check's threshold (``1 - min/max``)."""
    thr = checks.select(*CHECK_KEY, "threshold")
    b = baselines.join(thr, CHECK_KEY, "inner")
    d1 = symmetric_deviation("day_0_value", "day_1_value")
    d7 = symmetric_deviation("day_0_value", "day_7_value")
    b = b.withColumn("day_1_diff", d1).withColumn("day_7_diff", d7)
    inside = F.col("day_1_value").isNotNull() & F.col("day_7_value").isNotNull() & \
        F.col("day_0_value").between(F.least("day_1_value", "day_7_value"), F.greatest("day_1_value", "day_7_value"))
    candidate = (F.when(inside, F.lit(0))
                 .when((F.col("day_1_diff") >= F.col("threshold")) & (F.col("day_7_diff") >= F.col("threshold")),
                       F.lit(1))
                 .otherwise(F.lit(0)))
    return b.withColumn("is_candidate", candidate).drop("threshold")


def alert_incidents(anomalies: DataFrame, checks: DataFrame) -> DataFrame:
    """Alert candidates of each check joined into incidents, for a review of past trouble.

    A candidate goes on with the incident of the one before it in the same
    direction unless the check's cooldown has passed between them.
    """
    series = [*CHECK_KEY, "direction"]
    own = Window.partitionBy(*series).orderBy("time")
    up = F.col("day_0_value") > F.greatest("day_1_value", "day_7_value")
    seconds = epoch_seconds("time")
    found = (anomalies.where(F.col("is_candidate") == 1).join(checks.select(*CHECK_KEY, "cooldown_hours"), CHECK_KEY)
             .withColumn("direction", F.when(up, "up").otherwise("down"))
             .withColumn("_gap", seconds - F.lag(seconds).over(own))
             .withColumn("_new", F.when(F.col("_gap") < F.col("cooldown_hours") * 3600, 0).otherwise(1))
             .withColumn("_incident", F.sum("_new").over(own)))
    return found.groupBy(*series, "_incident").agg(
        F.min("time").alias("started"), F.max("time").alias("last_slot"), F.count(F.lit(1)).alias("slots"),
        F.max(F.least("day_1_diff", "day_7_diff")).alias("worst_diff")).drop("_incident")


def last_logged(log: DataFrame) -> DataFrame:
    """Per check key in the log: latest fired time, latest checked time, distinct check times.

    Repeated log rows change nothing; a key that never fired gets a null
    ``last_fired`` (never an epoch placeholder).
    """
    return log.groupBy(*CHECK_KEY).agg(
        F.max(F.when(F.col("is_alert") == 1, F.col("time"))).alias("last_fired"),
        F.max("time").alias("last_checked"),
        F.count_distinct("time").alias("checks"))


def _fold(times: Column, start_last: Column, cooldown_s: Column, legacy: bool) -> Column:
    """Fire flags for sorted candidate times (seconds), given the last fired time before them."""
    init = F.struct(start_last.alias("last"), F.array().cast("array<int>").alias("fired"))

    def step(acc, t):
        gap = t - acc["last"]
        if legacy:
            blocked = acc["last"].isNotNull() & (F.pmod(gap, F.lit(86400)) < cooldown_s)
        else:
            blocked = acc["last"].isNotNull() & (gap >= 0) & (gap < cooldown_s)
        return F.when(blocked, F.struct(acc["last"].alias("last"),
                                        F.array_append(acc["fired"], F.lit(0)).alias("fired"))) \
            .otherwise(F.struct(t.alias("last"), F.array_append(acc["fired"], F.lit(1)).alias("fired")))

    return F.aggregate(times, init, step)["fired"]


def alert_cooldown(candidates: DataFrame, log: DataFrame, checks: DataFrame,
                   legacy: bool = False) -> DataFrame:
    """Decide which candidates fire: none within ``cooldown_hours`` of the last fired
    alert of the same check (from the log or an earlier fired candidate).

    Candidates are the ``is_candidate = 1`` rows later than the key's latest
    logged time.  Suppressed candidates do not extend the cooldown; exactly
    ``cooldown_hours`` later fires.  ``legacy=True`` measures the gap modulo 24
    hours, as the old monitor did (25 hours later is suppressed); that rule
    cannot be split at gaps, so it folds over all of a key's candidates.
    """
    hist = last_logged(log).select(*CHECK_KEY, "last_fired", "last_checked")
    cd = checks.select(*CHECK_KEY, (F.col("cooldown_hours") * 3600).alias("cooldown_s"))
    cand = (candidates.where(F.col("is_candidate") == 1)
            .join(hist, CHECK_KEY, "left")
            .where(F.col("last_checked").isNull() | (F.col("time") > F.col("last_checked")))
            .join(cd, CHECK_KEY, "inner")
            .select(*CHECK_KEY, "time", epoch_seconds("time").alias("t"),
                    epoch_seconds("last_fired").alias("h"), "cooldown_s"))
    if legacy:
        group = [*CHECK_KEY]
        cand = cand.withColumn("_cluster", F.lit(0))
    else:
        w = Window.partitionBy(*CHECK_KEY).orderBy("t")
        gap = F.col("t") - F.lag("t").over(w)
        new_cluster = F.when(gap.isNull() | (gap >= F.col("cooldown_s")), 1).otherwise(0)
        cand = cand.withColumn("_new", new_cluster) \
            .withColumn("_cluster", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        group = [*CHECK_KEY, "_cluster"]
    grouped = cand.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("t", "time"))).alias("cands"),
        F.first("h").alias("h"), F.first("cooldown_s").alias("cooldown_s"),
        F.min("_cluster").alias("_first"))
    # Only the first cluster of a key can be blocked by the logged history; later
    # clusters start at least one cooldown after every earlier candidate.
    start_last = F.when(F.col("_first") <= 1, F.col("h")) if not legacy else F.col("h")
    times = F.transform("cands", lambda c: c["t"])
    fired = grouped.withColumn("fired", _fold(times, start_last, F.col("cooldown_s"), legacy))
    out = fired.select(*CHECK_KEY, F.explode(F.arrays_zip("cands", "fired")).alias("z"))
    return out.select(F.col("z.cands.time").alias("time"), *CHECK_KEY, F.col("z.fired").alias("fired"))


MONITOR_COLUMNS = ["time", "day_0_value", "day_1_value", "day_7_value", "day_1_diff", "day_7_diff",
                   "slice", "group_level", "metric", "metric_name", "is_alert"]


def seasonal_monitor_backtest(feed: DataFrame, msgs: DataFrame, catalog: DataFrame, checks: DataFrame,
                              log: DataFrame, start, end, minutes: int = 15,
                              legacy_cooldown: bool = False, totals: DataFrame | None = None) -> DataFrame:
    """Check every slot after each key's latest logged slot up to ``end``, with cooldown,
    exactly as a live run at every slot in order (each seeing the rows logged before it)
    would.  ``start`` bounds keys that were never logged.  Null numbers are written as 0.
    """
    base = seasonal_baselines(feed, msgs, catalog, checks, start, end, minutes, totals=totals)
    scored = seasonal_anomaly(base, checks)
    hist = last_logged(log).select(*CHECK_KEY, "last_checked")
    pending = (scored.join(hist, CHECK_KEY, "left")
               .where(F.col("last_checked").isNull() | (F.col("time") > F.col("last_checked")))
               .drop("last_checked"))
    # Checks x slots rows, read by the cooldown and by the final join: materialise
    # them once in the checkpoint folder instead of recomputing the event scans.
    pending = cut_lineage(pending, "seasonal-pending")
    decided = alert_cooldown(pending, log, checks, legacy=legacy_cooldown)
    names = catalog.select("metric", "metric_name")
    out = (pending.join(decided, ["time", *CHECK_KEY], "left")
           .join(names, "metric", "left")
           .withColumn("is_alert", F.coalesce(F.col("fired"), F.lit(0))))
    return as_alert_log_rows(out)


def seasonal_monitor_run(feed: DataFrame, msgs: DataFrame, catalog: DataFrame, checks: DataFrame,
                         log: DataFrame, slot, minutes: int = 15) -> DataFrame:
    """Check every monitor check on one slot, as a live run does.

    A candidate fires unless the log holds a fired alert of its key within the
    cooldown before the slot.  One row per check; null numbers are written as 0.
    """
    slot = slot_floor(as_datetime(slot), minutes)
    base = seasonal_baselines(feed, msgs, catalog, checks, slot, slot, minutes)
    scored = seasonal_anomaly(base, checks)
    cd = checks.select(*CHECK_KEY, (F.col("cooldown_hours") * 3600).alias("cooldown_s"))
    gap = epoch_seconds(ts(slot)) - epoch_seconds("time")
    recent = (log.where(F.col("is_alert") == 1).join(cd, CHECK_KEY, "inner")
              .where((gap >= 0) & (gap < F.col("cooldown_s")))
              .select(*CHECK_KEY).distinct().withColumn("blocked", F.lit(True)))
    names = catalog.select("metric", "metric_name")
    out = (scored.join(recent, CHECK_KEY, "left").join(names, "metric", "left")
           .withColumn("is_alert", ((F.col("is_candidate") == 1) & F.col("blocked").isNull()).cast("int")))
    return as_alert_log_rows(out)


def alert_context_series(alerts: DataFrame, feed: DataFrame, msgs: DataFrame, catalog: DataFrame,
                         minutes: int = 15, lags=(1, 7), not_before: str = "01:00",
                         levels=OS_LEVELS) -> DataFrame:
    """For each fired alert at ``t`` on day D, its check's metric per slot on D (up to
    ``t``) and on the lagged days (whole days), from ``not_before`` on, unscaled.

    Slot metrics are computed once for all alerts and joined on
    (check key, date).  Only the days that some alert needs are read.
    """
    fired = alerts.where(F.col("is_alert") == 1).select(
        F.col("time").alias("alert_time"), *CHECK_KEY)
    fired = cut_lineage(fired, "fired-alerts")
    offsets = F.array(*[F.lit(x) for x in (0, *lags)])
    wanted = (fired.withColumn("day_offset", F.explode(offsets))
              .withColumn("date", F.date_sub(F.to_date("alert_time"), F.col("day_offset"))))
    # At most one row per calendar day.
    days = sorted(r["date"] for r in wanted.select("date").distinct().collect())
    parts = [level_totals(users, ["slot"], True, levels).withColumn("source_table", F.lit(source))
             for source, users in user_slots(feed, msgs, day_ranges(days), minutes, not_before, levels).items()]
    totals = parts[0].unionByName(parts[1])
    series = (metrics_long(totals, list(METRICS.values()))
              .join(catalog.select("metric", "source_table"), ["metric", "source_table"], "inner")
              .withColumn("date", F.to_date("slot")))
    joined = wanted.join(series, [*CHECK_KEY, "date"], "inner").where(
        (F.col("day_offset") != 0) | (F.col("slot") <= F.col("alert_time")))
    return joined.select("alert_time", *CHECK_KEY, "slot", F.col("day_offset").cast("int"), "value")


def route_alerts(alerts: DataFrame, catalog: DataFrame, checks: DataFrame) -> DataFrame:
    """Notification rows for fired alerts: names, owners, chart link and message text."""
    fired = alerts.where(F.col("is_alert") == 1)
    cat = catalog.select("metric", F.col("metric_name").alias("_name"), "owner",
                                            "chart_total", "chart_sliced")
    owners = checks.select(*CHECK_KEY, "slice_owner")
    out = fired.join(cat, "metric", "left").join(owners, CHECK_KEY, "left")
    pct = lambda c: F.format_number(F.col(c) * 100, 2)
    message = F.format_string(
        "Alert: %s (%s) at %s is %s, %s%% off one day earlier and %s%% off seven days earlier",
        F.coalesce(F.col("_name"), F.col("metric")), F.col("group_level"),
        F.date_format("time", "yyyy-MM-dd HH:mm"), F.format_number("day_0_value", 2),
        pct("day_1_diff"), pct("day_7_diff"))
    return out.select(
        "time", *CHECK_KEY, F.col("_name").alias("metric_name"), "owner", "slice_owner",
        F.when(F.col("slice") == "total", F.col("chart_total")).otherwise(F.col("chart_sliced")).alias("chart_url"),
        message.alias("message"))
