"""Every job with a SQL statement of what it returns, compared with DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from eventpulse import jobs
from eventpulse.plans import experiments_sql, ingest_sql, monitors_sql, reports_sql
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.preview_day, reports_sql.PREVIEW_DAY),
    (jobs.rolling_active_users, reports_sql.ROLLING_ACTIVE_USERS),
    (jobs.retention_cohorts, reports_sql.RETENTION_COHORTS),
    (jobs.slot_activity, monitors_sql.SLOT_ACTIVITY),
    (jobs.slot_activity_legacy, monitors_sql.SLOT_ACTIVITY_LEGACY),
    (jobs.slot_metrics_long, monitors_sql.SLOT_METRICS_LONG),
    (jobs.previous_slot_change, monitors_sql.PREVIOUS_SLOT_CHANGE),
    (jobs.centered_mean, monitors_sql.CENTERED_MEAN),
    (jobs.rolling_quartiles, monitors_sql.ROLLING_QUARTILES),
    (jobs.iqr_slot_monitor, monitors_sql.IQR_SLOT_MONITOR),
    (jobs.iqr_slot_backtest, monitors_sql.IQR_SLOT_BACKTEST),
    (jobs.day_over_day_slot_monitor, monitors_sql.DAY_OVER_DAY_SLOT_MONITOR),
    (jobs.catalog_slot_metrics, monitors_sql.CATALOG_SLOT_METRICS),
    (jobs.sliced_slot_metrics, monitors_sql.SLICED_SLOT_METRICS),
    (jobs.daily_sliced_metrics, monitors_sql.DAILY_SLICED_METRICS),
    (jobs.slot_offset_values, monitors_sql.SLOT_OFFSET_VALUES),
    (jobs.last_complete_slot, monitors_sql.LAST_COMPLETE_SLOT),
    (jobs.seasonal_baselines, monitors_sql.SEASONAL_BASELINES),
    (jobs.seasonal_anomaly, monitors_sql.SEASONAL_ANOMALY),
    (jobs.last_fired_alert, monitors_sql.LAST_FIRED_ALERT),
    (jobs.experiment_units, experiments_sql.EXPERIMENT_UNITS),
    (jobs.welch_ttest, experiments_sql.WELCH_TTEST),
    (jobs.mann_whitney, experiments_sql.MANN_WHITNEY),
    (jobs.smoothed_ctr, experiments_sql.SMOOTHED_CTR),
    (jobs.arm_global_ctr, experiments_sql.ARM_GLOBAL_CTR),
    (jobs.arm_mean_user_ctr, experiments_sql.ARM_MEAN_USER_CTR),
    (jobs.linearized_likes, experiments_sql.LINEARIZED_LIKES),
    (jobs.ctr_histogram, experiments_sql.CTR_HISTOGRAM),
    (jobs.linearized_histogram, experiments_sql.LINEARIZED_HISTOGRAM),
    (jobs.feed_actions_ingest_check, ingest_sql.FEED_INGEST_CHECK),
    (jobs.message_actions_ingest_check, ingest_sql.MESSAGE_INGEST_CHECK),
    (jobs.stream_slot_metrics, monitors_sql.STREAM_SLOT_METRICS),
    (jobs.stream_sliced_slot_metrics, monitors_sql.SLICED_SLOT_METRICS),
    (jobs.stream_daily_kpis, reports_sql.SPAN_PRODUCT_REPORT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", [
    (jobs.daily_product_report, reports_sql.DAILY_PRODUCT_REPORT),
    (jobs.retention_cohorts, reports_sql.RETENTION_COHORTS),
    (jobs.slot_activity, monitors_sql.SLOT_ACTIVITY),
    (jobs.experiment_units, experiments_sql.EXPERIMENT_UNITS),
    (jobs.feed_actions_ingest_check, ingest_sql.FEED_INGEST_CHECK),
    (jobs.message_actions_ingest_check, ingest_sql.MESSAGE_INGEST_CHECK),
    (jobs.seasonal_anomaly, monitors_sql.SEASONAL_ANOMALY),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables_match_reference_sql(spark, job, sql):
    """The small copy with extra nulls, repeated rows and repeated keys."""
    import os
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    assert_matches_sql(job(spark, odd), sql, odd)
