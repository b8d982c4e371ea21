"""Reference SQL (DuckDB dialect): rows per reason of the load checks."""


def _reasons(table: str, columns: str, action_rule: bool) -> str:
    action = ("WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action' "
              if action_rule else "")
    return f"""
WITH g AS (SELECT {columns}, COUNT(*) AS copies FROM {table} GROUP BY ALL),
r AS (SELECT *, CASE WHEN user_id IS NULL THEN 'null_user' WHEN time IS NULL THEN 'null_time'
                     WHEN time < TIMESTAMP '2024-04-01' OR time >= TIMESTAMP '2024-04-29' THEN 'bad_time'
                     {action}ELSE 'ok' END AS reason FROM g)
SELECT reason, CAST(SUM(n) AS BIGINT) AS rows FROM (
  SELECT reason, CASE WHEN reason = 'ok' THEN 1 ELSE copies END AS n FROM r
  UNION ALL SELECT 'repeat', copies - 1 FROM r WHERE reason = 'ok' AND copies > 1)
GROUP BY reason HAVING SUM(n) > 0
"""


FEED_INGEST_CHECK = _reasons("feed_actions", "time, user_id, action, os, exp_group", True)
MESSAGE_INGEST_CHECK = _reasons("message_actions", "time, user_id, receiver_id, os", False)
