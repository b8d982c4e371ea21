"""Reference SQL (DuckDB dialect) for the daily report jobs over the stored tables.

Each statement states what the matching job in ``eventpulse.jobs`` returns for
its default schedule; the tests run both and compare.  ``round_even(100*x, 0)/100``
is the SQL spelling of ``rint(100*x)/100``.
"""

DAILY_FEED_REPORT = """
SELECT CAST(time AS DATE) AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       round_even(100 * (100.0 * COUNT(*) FILTER (WHERE action = 'like')
                         / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0)), 0) / 100 AS ctr_pct
FROM feed_actions
WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2024-04-22' AND time < TIMESTAMP '2024-04-29'
GROUP BY 1
"""

DAILY_MESSAGE_REPORT = """
SELECT CAST(time AS DATE) AS date,
       CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
       round_even(100 * (COUNT(*) / NULLIF(COUNT(DISTINCT user_id), 0)), 0) / 100 AS mpu
FROM message_actions
WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2024-04-22' AND time < TIMESTAMP '2024-04-29'
GROUP BY 1
"""

_PRODUCT_DAYS = """
WITH f AS (
  SELECT CAST(time AS DATE) AS date, user_id, action FROM feed_actions
  WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2024-04-22' AND time < TIMESTAMP '2024-04-29'),
m AS (
  SELECT CAST(time AS DATE) AS date, user_id FROM message_actions
  WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2024-04-22' AND time < TIMESTAMP '2024-04-29'),
days AS (SELECT date FROM f UNION SELECT date FROM m),
fd AS (SELECT date, COUNT(*) FILTER (WHERE action = 'like') AS likes,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(DISTINCT user_id) AS dau_feed FROM f GROUP BY 1),
md AS (SELECT date, COUNT(*) AS messages, COUNT(DISTINCT user_id) AS dau_msg FROM m GROUP BY 1),
bd AS (SELECT f.date, COUNT(DISTINCT f.user_id) AS dau_both
       FROM (SELECT DISTINCT date, user_id FROM f) f
       JOIN (SELECT DISTINCT date, user_id FROM m) m USING (date, user_id) GROUP BY 1),
r AS (
  SELECT d.date,
         CAST(COALESCE(likes, 0) AS BIGINT) AS likes, CAST(COALESCE(views, 0) AS BIGINT) AS views,
         CAST(COALESCE(dau_feed, 0) AS BIGINT) AS dau_feed, CAST(COALESCE(dau_msg, 0) AS BIGINT) AS dau_msg,
         CAST(COALESCE(dau_both, 0) AS BIGINT) AS dau_both, CAST(COALESCE(messages, 0) AS BIGINT) AS messages
  FROM days d LEFT JOIN fd USING (date) LEFT JOIN md USING (date) LEFT JOIN bd USING (date))
SELECT date, likes, views,
       round_even(100 * (100.0 * likes / NULLIF(views, 0)), 0) / 100 AS ctr_pct,
       dau_feed, dau_msg, dau_both, likes + views AS actions,
       round_even(100 * (likes / NULLIF(dau_feed, 0)), 0) / 100 AS lpu,
       round_even(100 * (views / NULLIF(dau_feed, 0)), 0) / 100 AS vpu,
       messages,
       round_even(100 * (messages / NULLIF(dau_msg, 0)), 0) / 100 AS mpu
FROM r
"""

DAILY_PRODUCT_REPORT = _PRODUCT_DAYS

DAILY_PRODUCT_REPORT_LEGACY = (
    "SELECT * FROM (" + _PRODUCT_DAYS + ") WHERE likes > 0 AND views > 0 AND messages > 0 AND dau_both > 0"
)

SHARED_USERS_DAILY = """
SELECT f.date, CAST(COUNT(*) AS BIGINT) AS users_both
FROM (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions
      WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2024-04-01' AND time < TIMESTAMP '2024-04-29') f
JOIN (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM message_actions
      WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2024-04-01' AND time < TIMESTAMP '2024-04-29') m
  USING (date, user_id)
GROUP BY 1
"""


def _comparison(report_sql: str, metrics: list[str]) -> str:
    unions = " UNION ALL ".join(
        f"SELECT date, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM rep" for m in metrics)
    return f"""
WITH rep AS ({report_sql}),
long AS ({unions}),
l AS (SELECT MAX(date) AS d FROM rep),
p AS (
  SELECT metric,
         MAX(value) FILTER (WHERE date = l.d) AS latest,
         MAX(value) FILTER (WHERE date = l.d - INTERVAL 1 DAY) AS x1,
         MAX(value) FILTER (WHERE date = l.d - INTERVAL 6 DAY) AS x6
  FROM long, l GROUP BY metric)
SELECT metric, latest,
       round_even(100 * ((x1 - latest) * 100 / NULLIF(x1, 0)), 0) / 100 AS prev_day_pct,
       round_even(100 * ((x6 - latest) * 100 / NULLIF(x6, 0)), 0) / 100 AS six_days_pct
FROM p
"""


FEED_PERIOD_COMPARISON = _comparison(DAILY_FEED_REPORT, ["dau", "likes", "views", "ctr_pct"])
PRODUCT_PERIOD_COMPARISON = _comparison(
    _PRODUCT_DAYS, ["dau_feed", "dau_msg", "dau_both", "actions", "lpu", "vpu", "messages", "mpu"])

SCAN_EVENTS = """
SELECT time, user_id, action FROM feed_actions
WHERE time >= TIMESTAMP '2024-04-22' AND time < TIMESTAMP '2024-04-29'
"""

PREVIEW_DAY = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY time NULLS FIRST, user_id NULLS FIRST, action NULLS FIRST,
                                         os NULLS FIRST, exp_group NULLS FIRST) AS INTEGER) AS n,
       time, user_id, action, os, exp_group
FROM feed_actions WHERE time >= TIMESTAMP '2024-04-22' AND time < TIMESTAMP '2024-04-23'
ORDER BY n LIMIT 10
"""

SPAN_PRODUCT_REPORT = _PRODUCT_DAYS.replace("TIMESTAMP '2024-04-22'", "TIMESTAMP '2024-04-01'")

# A user counts for each date from which it looks back on a day with a row of theirs.
ROLLING_ACTIVE_USERS = """
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2024-04-01', DATE '2024-04-28', INTERVAL 1 DAY)) AS DATE) AS date),
active AS (
  SELECT DISTINCT 'feed' AS product, CAST(time AS DATE) AS day, user_id FROM feed_actions
  WHERE user_id IS NOT NULL AND time >= '2024-04-01' AND time < '2024-04-29'
  UNION ALL
  SELECT DISTINCT 'messenger', CAST(time AS DATE), user_id FROM message_actions
  WHERE user_id IS NOT NULL AND time >= '2024-04-01' AND time < '2024-04-29'),
users AS (
  SELECT date, length, user_id, bool_or(product = 'feed') AS feed, bool_or(product = 'messenger') AS messenger
  FROM days CROSS JOIN (VALUES (1), (7), (28)) lengths(length)
  JOIN active ON day <= date AND day > date - length
  GROUP BY date, length, user_id),
counts AS (
  SELECT date, length, unnest(['feed', 'messenger', 'any', 'both']) AS product,
    unnest([count(*) FILTER (feed), count(*) FILTER (messenger), count(*), count(*) FILTER (feed AND messenger)]) AS n
  FROM users GROUP BY date, length),
products AS (SELECT unnest(['feed', 'messenger', 'any', 'both']) AS product),
wide AS (
  SELECT date, product, coalesce(max(n) FILTER (length = 1), 0) AS dau,
    coalesce(max(n) FILTER (length = 7), 0) AS wau, coalesce(max(n) FILTER (length = 28), 0) AS mau
  FROM days CROSS JOIN products LEFT JOIN counts USING (date, product) GROUP BY date, product)
SELECT *, dau / nullif(mau, 0) AS stickiness FROM wide
"""

RETENTION_COHORTS = """
WITH active AS (
  SELECT DISTINCT 'feed' AS product, CAST(time AS DATE) AS date, user_id FROM feed_actions
  WHERE user_id IS NOT NULL AND time >= '2024-04-01' AND time < '2024-04-29'
  UNION ALL
  SELECT DISTINCT 'messenger', CAST(time AS DATE), user_id FROM message_actions
  WHERE user_id IS NOT NULL AND time >= '2024-04-01' AND time < '2024-04-29'),
firsts AS (SELECT product, user_id, min(date) AS cohort_date FROM active GROUP BY product, user_id),
sizes AS (SELECT product, cohort_date, count(*) AS cohort_users FROM firsts GROUP BY product, cohort_date),
grid AS (
  SELECT *, CAST(unnest(range(date_diff('day', cohort_date, DATE '2024-04-28') + 1)) AS INTEGER) AS day_offset FROM sizes),
returned AS (
  SELECT product, cohort_date, date_diff('day', cohort_date, date) AS day_offset, count(*) AS n
  FROM active JOIN firsts USING (product, user_id) GROUP BY ALL)
SELECT product, cohort_date, day_offset, cohort_users, coalesce(n, 0) AS active_users,
  coalesce(n, 0) / cohort_users AS retention
FROM grid LEFT JOIN returned USING (product, cohort_date, day_offset)
"""
