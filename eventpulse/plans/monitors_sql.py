"""Reference SQL (DuckDB dialect) for the slot metric, monitor and seasonal jobs.

Each statement states what the matching job in ``eventpulse.jobs`` returns on
the stored tables; the tests run both and compare.  The live window is
2024-04-25 00:00 up to the slot holding 2024-04-26 20:40; the span is April
1-28, 2024.
"""


def _activity(lo: str, hi: str, legacy: bool = False) -> str:
    weight = "CASE WHEN feed_rows > 0 AND messages > 0 THEN 2 ELSE 1 END" if legacy else "1"
    return f"""
WITH ev AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS slot, user_id, 1 AS feed_rows,
         CASE WHEN action = 'like' THEN 1 ELSE 0 END AS likes,
         CASE WHEN action = 'view' THEN 1 ELSE 0 END AS views, 0 AS messages
  FROM feed_actions WHERE user_id IS NOT NULL AND time >= TIMESTAMP '{lo}' AND time < TIMESTAMP '{hi}'
  UNION ALL
  SELECT time_bucket(INTERVAL 15 MINUTE, time), user_id, 0, 0, 0, 1
  FROM message_actions WHERE user_id IS NOT NULL AND time >= TIMESTAMP '{lo}' AND time < TIMESTAMP '{hi}'),
u AS (SELECT slot, user_id, SUM(feed_rows) AS feed_rows, SUM(likes) AS likes, SUM(views) AS views,
             SUM(messages) AS messages FROM ev GROUP BY slot, user_id),
s AS (SELECT slot,
             CAST(SUM({weight} * CASE WHEN feed_rows > 0 THEN 1 ELSE 0 END) AS BIGINT) AS feed_users,
             CAST(SUM({weight} * likes) AS BIGINT) AS likes,
             CAST(SUM({weight} * views) AS BIGINT) AS views,
             CAST(SUM({weight} * CASE WHEN messages > 0 THEN 1 ELSE 0 END) AS BIGINT) AS msg_users,
             CAST(SUM({weight} * messages) AS BIGINT) AS messages
      FROM u GROUP BY slot)
SELECT slot, strftime(slot, '%H:%M') AS hh_mm, feed_users, likes, views, msg_users, messages,
       round_even(100 * (100.0 * likes / NULLIF(views, 0)), 0) / 100 AS ctr_pct
FROM s
"""


LIVE_LO, LIVE_HI = "2024-04-25 00:00:00", "2024-04-26 20:30:00"
SPAN_LO, SPAN_HI = "2024-04-01 00:00:00", "2024-04-29 00:00:00"

SLOT_ACTIVITY = _activity(LIVE_LO, LIVE_HI)
SLOT_ACTIVITY_LEGACY = _activity(LIVE_LO, LIVE_HI, legacy=True)
STREAM_SLOT_METRICS = _activity(SPAN_LO, SPAN_HI)

_METRICS6 = ["feed_users", "likes", "views", "msg_users", "messages", "ctr_pct"]


def _long(activity: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT slot, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM a" for m in _METRICS6)
    return f"WITH a AS ({activity}) {parts}"


SLOT_METRICS_LONG = _long(SLOT_ACTIVITY)

PREVIOUS_SLOT_CHANGE = f"""
WITH l AS ({SLOT_METRICS_LONG})
SELECT slot, metric, value,
       1 - value / NULLIF(LAG(value) OVER (PARTITION BY metric ORDER BY slot), 0) AS change
FROM l
"""

CENTERED_MEAN = f"""
WITH l AS ({SLOT_METRICS_LONG})
SELECT slot, metric,
       AVG(value) OVER (PARTITION BY metric ORDER BY slot ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS smoothed
FROM l
"""


def _quartiles(long_sql: str) -> str:
    frame = "OVER (PARTITION BY metric ORDER BY slot ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"
    return f"""
WITH l AS ({long_sql})
SELECT slot, metric, value,
       CASE WHEN COUNT(value) {frame} = 4 THEN quantile_cont(value, 0.25) {frame} END AS q25,
       CASE WHEN COUNT(value) {frame} = 4 THEN quantile_cont(value, 0.75) {frame} END AS q75
FROM l
"""


ROLLING_QUARTILES = f"SELECT slot, metric, q25, q75 FROM ({_quartiles(SLOT_METRICS_LONG)})"


def _iqr(long_sql: str) -> str:
    w = "OVER (PARTITION BY metric ORDER BY slot ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
    return f"""
WITH q AS ({_quartiles(long_sql)}),
b AS (SELECT slot, metric, value, q25 - 3.5 * (q75 - q25) AS lo, q75 + 3.5 * (q75 - q25) AS hi FROM q),
s AS (SELECT slot, metric, value, AVG(lo) {w} AS lower, AVG(hi) {w} AS upper,
             1 - value / NULLIF(LAG(value) OVER (PARTITION BY metric ORDER BY slot), 0) AS change FROM b)
SELECT metric, slot, value, lower, upper,
       CAST(COALESCE(value < lower OR value > upper, FALSE) AS INTEGER) AS is_alert, change
FROM s
"""


IQR_SLOT_MONITOR = _iqr(SLOT_METRICS_LONG)
IQR_SLOT_BACKTEST = _iqr(_long(STREAM_SLOT_METRICS))

DAY_OVER_DAY_SLOT_MONITOR = f"""
WITH l AS ({_long(STREAM_SLOT_METRICS)})
SELECT a.metric, a.slot, a.value, b.value AS value_day_before,
       CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL
            THEN 1 - least(a.value, b.value) / NULLIF(greatest(a.value, b.value), 0) END AS deviation,
       CAST(COALESCE(1 - least(a.value, b.value) / NULLIF(greatest(a.value, b.value), 0) > 0.1, FALSE)
            AS INTEGER) AS is_alert
FROM l a JOIN l b ON a.metric = b.metric AND b.slot = a.slot - INTERVAL 1 DAY
"""


def _leveled(bucket: str, lo: str, hi: str, sliced: bool, extra_where: str = "") -> str:
    """User-level rows per (source, bucket, slice, level) with rows, likes, views."""
    levels = ("SELECT 'total' AS slice, 'total' AS group_level, * FROM r "
              "UNION ALL SELECT 'os', os, * FROM r WHERE os IN ('iOS', 'Android')") if sliced else \
        "SELECT 'total' AS slice, 'total' AS group_level, * FROM r"
    return f"""
r AS (
  SELECT 'feed_actions' AS source_table, {bucket} AS bucket, user_id, os, 1 AS nrows,
         CASE WHEN action = 'like' THEN 1 ELSE 0 END AS likes, CASE WHEN action = 'view' THEN 1 ELSE 0 END AS views
  FROM feed_actions WHERE user_id IS NOT NULL AND time >= TIMESTAMP '{lo}' AND time < TIMESTAMP '{hi}' {extra_where}
  UNION ALL
  SELECT 'message_actions', {bucket}, user_id, os, 1, 0, 0
  FROM message_actions WHERE user_id IS NOT NULL AND time >= TIMESTAMP '{lo}' AND time < TIMESTAMP '{hi}' {extra_where}),
lv AS ({levels})"""


_UNPIVOT9 = """
SELECT *, 'users_feed' AS metric, CAST(users AS DOUBLE) AS value FROM t WHERE source_table = 'feed_actions'
UNION ALL SELECT *, 'likes', CAST(likes AS DOUBLE) FROM t WHERE source_table = 'feed_actions'
UNION ALL SELECT *, 'views', CAST(views AS DOUBLE) FROM t WHERE source_table = 'feed_actions'
UNION ALL SELECT *, 'ctr', likes / NULLIF(views, 0) FROM t WHERE source_table = 'feed_actions'
UNION ALL SELECT *, 'lpu', likes / NULLIF(users, 0) FROM t WHERE source_table = 'feed_actions'
UNION ALL SELECT *, 'vpu', views / NULLIF(users, 0) FROM t WHERE source_table = 'feed_actions'
UNION ALL SELECT *, 'users_msg', CAST(users AS DOUBLE) FROM t WHERE source_table = 'message_actions'
UNION ALL SELECT *, 'messages', CAST(nrows AS DOUBLE) FROM t WHERE source_table = 'message_actions'
UNION ALL SELECT *, 'mpu', nrows / NULLIF(users, 0) FROM t WHERE source_table = 'message_actions'
"""


def _catalog_metrics(bucket: str, lo: str, hi: str, sliced: bool) -> str:
    return f"""
WITH {_leveled(bucket, lo, hi, sliced)},
t AS (SELECT source_table, bucket, slice, group_level, COUNT(DISTINCT user_id) AS users,
             SUM(nrows) AS nrows, SUM(likes) AS likes, SUM(views) AS views
      FROM lv GROUP BY ALL),
m AS ({_UNPIVOT9})
SELECT m.* FROM m JOIN metric_catalog c ON c.metric = m.metric AND c.source_table = m.source_table
"""


CATALOG_SLOT_METRICS = (
    f"SELECT bucket AS slot, metric, value FROM ({_catalog_metrics('time_bucket(INTERVAL 15 MINUTE, time)', SPAN_LO, SPAN_HI, False)})")
DAILY_SLICED_METRICS = (
    f"SELECT bucket AS date, slice, group_level, metric, value FROM ({_catalog_metrics('CAST(time AS DATE)', SPAN_LO, SPAN_HI, True)})")

SLICED_SLOT_METRICS = f"""
WITH r AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS slot, user_id, os, action FROM feed_actions
           WHERE user_id IS NOT NULL AND time >= TIMESTAMP '{SPAN_LO}' AND time < TIMESTAMP '{SPAN_HI}'),
lv AS (SELECT 'total' AS group_level, * FROM r UNION ALL SELECT os, * FROM r WHERE os IN ('iOS', 'Android'))
SELECT slot, group_level, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users_feed,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       COUNT(*) FILTER (WHERE action = 'like') / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM lv GROUP BY slot, group_level
"""

SLOT_OFFSET_VALUES = f"""
WITH s AS ({CATALOG_SLOT_METRICS})
SELECT a.slot, a.metric, a.value, b.value AS value_1d, c.value AS value_7d
FROM s a
LEFT JOIN s b ON b.metric = a.metric AND b.slot = a.slot - INTERVAL 1 DAY
LEFT JOIN s c ON c.metric = a.metric AND c.slot = a.slot - INTERVAL 7 DAY
"""

LAST_COMPLETE_SLOT = """
SELECT time_bucket(INTERVAL 15 MINUTE, MAX(time)) - INTERVAL 15 MINUTE AS slot
FROM feed_actions WHERE time >= TIMESTAMP '2024-04-25' AND time <= TIMESTAMP '2024-04-26 20:40:00'
"""

SEASONAL_LO, SEASONAL_HI = "2024-04-08 00:00:00", "2024-04-28 23:45:00"

SEASONAL_BASELINES = f"""
WITH {_leveled('time_bucket(INTERVAL 15 MINUTE, time)', '2024-03-31 23:45:00', '2024-04-29 00:15:00', True,
               "AND hour(time) >= 1")},
ul AS (SELECT source_table, bucket AS slot, slice, group_level, user_id, SUM(nrows) AS nrows,
              SUM(likes) AS likes, SUM(views) AS views FROM lv GROUP BY ALL),
shifts AS (SELECT * FROM (VALUES ('day_0', 0), ('day_1', 1440 - 15), ('day_1', 1440), ('day_1', 1440 + 15),
                                 ('day_7', 10080 - 15), ('day_7', 10080), ('day_7', 10080 + 15)) v(role, mins)),
fed AS (SELECT ul.*, s.role, ul.slot + to_minutes(s.mins) AS t FROM ul, shifts s),
t AS (SELECT source_table, t AS bucket, role, slice, group_level, COUNT(DISTINCT user_id) AS users,
             SUM(nrows) AS nrows, SUM(likes) AS likes, SUM(views) AS views
      FROM fed WHERE t BETWEEN TIMESTAMP '{SEASONAL_LO}' AND TIMESTAMP '{SEASONAL_HI}' GROUP BY ALL),
m AS ({_UNPIVOT9}),
v AS (SELECT m.bucket AS time, m.slice, m.group_level, m.metric, m.role,
             CASE WHEN m.role <> 'day_0' AND c.scaled_baseline THEN m.value / 3.0 ELSE m.value END AS value
      FROM m JOIN metric_catalog c ON c.metric = m.metric AND c.source_table = m.source_table),
w AS (SELECT time, slice, group_level, metric,
             MAX(value) FILTER (WHERE role = 'day_0') AS d0, MAX(value) FILTER (WHERE role = 'day_1') AS d1,
             MAX(value) FILTER (WHERE role = 'day_7') AS d7 FROM v GROUP BY ALL),
spine AS (SELECT k.slice, k.group_level, k.metric, g.generate_series AS time
          FROM monitor_checks k JOIN metric_catalog c ON c.metric = k.metric,
               generate_series(TIMESTAMP '{SEASONAL_LO}', TIMESTAMP '{SEASONAL_HI}', INTERVAL 15 MINUTE) g)
SELECT s.time, s.slice, s.group_level, s.metric,
       CASE WHEN s.metric IN ('users_feed', 'likes', 'views', 'users_msg', 'messages') THEN COALESCE(d0, 0) ELSE d0 END AS day_0_value,
       CASE WHEN s.metric IN ('users_feed', 'likes', 'views', 'users_msg', 'messages') THEN COALESCE(d1, 0) ELSE d1 END AS day_1_value,
       CASE WHEN s.metric IN ('users_feed', 'likes', 'views', 'users_msg', 'messages') THEN COALESCE(d7, 0) ELSE d7 END AS day_7_value
FROM spine s LEFT JOIN w USING (time, slice, group_level, metric)
"""

SEASONAL_ANOMALY = f"""
WITH b AS ({SEASONAL_BASELINES}),
d AS (SELECT b.*, k.threshold,
             CASE WHEN day_0_value IS NOT NULL AND day_1_value IS NOT NULL
                  THEN 1 - least(day_0_value, day_1_value) / NULLIF(greatest(day_0_value, day_1_value), 0) END AS day_1_diff,
             CASE WHEN day_0_value IS NOT NULL AND day_7_value IS NOT NULL
                  THEN 1 - least(day_0_value, day_7_value) / NULLIF(greatest(day_0_value, day_7_value), 0) END AS day_7_diff
      FROM b JOIN monitor_checks k USING (slice, group_level, metric))
SELECT time, slice, group_level, metric, day_1_diff, day_7_diff,
       CASE WHEN day_0_value BETWEEN least(day_1_value, day_7_value) AND greatest(day_1_value, day_7_value) THEN 0
            WHEN day_1_diff >= threshold AND day_7_diff >= threshold THEN 1 ELSE 0 END AS is_candidate
FROM d
"""

LAST_FIRED_ALERT = """
SELECT slice, group_level, metric, MAX(time) FILTER (WHERE is_alert = 1) AS last_fired,
       MAX(time) AS last_checked, CAST(COUNT(DISTINCT time) AS BIGINT) AS checks
FROM alerts_log GROUP BY slice, group_level, metric
"""
