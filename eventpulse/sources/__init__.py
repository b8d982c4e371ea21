"""Table schemas, readers, ad-hoc SQL and sinks."""

from eventpulse.sources.tables import (
    ALERTS_LOG_SCHEMA,
    EXPERIMENTS_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_CATALOG_SCHEMA,
    MODEL_ROWS_SCHEMA,
    MONITOR_CHECKS_SCHEMA,
    read_table,
    scan_events,
    sql_query,
)

__all__ = [
    "ALERTS_LOG_SCHEMA", "EXPERIMENTS_SCHEMA", "FEED_SCHEMA", "MESSAGE_SCHEMA",
    "METRIC_CATALOG_SCHEMA", "MODEL_ROWS_SCHEMA", "MONITOR_CHECKS_SCHEMA",
    "read_table", "scan_events", "sql_query",
]
