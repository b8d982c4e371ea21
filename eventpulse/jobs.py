"""Ready-to-run jobs: each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame.

The schedule below is the one these jobs run for over the stored event span
(four weeks of April 2024): reports for 2024-04-29, the live monitor at
2024-04-26 20:40 and the experiments listed in the ``experiments`` table.
Pass other values to the functions in ``eventpulse.plans`` for other runs.
Jobs that write (reports, logs, CSV exports, ingest tables) write into a new
folder under ``spark.checkpoint.dir`` and return what they wrote.  Monitor jobs
take ``log_path`` and stream jobs take ``output`` to continue a lasting alert log
or a stopped stream instead.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.operators import windows
from eventpulse.operators.filters import closed_slot_window
from eventpulse.operators.histogram import shared_edge_histogram
from eventpulse.operators.joins import join_time_offset
from eventpulse.plans import (
    audience,
    experiments,
    forecast,
    hypothesis_tests,
    ingest,
    metrics,
    monitors,
    reports,
    resampling,
    seasonal,
    validation,
)
from eventpulse.session import cut_lineage, run_folder
from eventpulse.streaming import alerts as stream_alerts_mod
from eventpulse.streaming import ingest as stream_ingest
from eventpulse.streaming import slots as stream_slots
from eventpulse.streaming.sources import EndMarker, read_table_stream, run_available, run_batches
from eventpulse.sources.sinks import (
    append_alert_log,
    export_csv,
    latest_export,
    publish_export,
    table_exists,
    write_table,
)
from eventpulse.sources.tables import read_table, scan_events
from eventpulse.sources.tables import sql_query as sources_sql_query

# Report date of the daily jobs: they cover the seven days before it.
REPORT_AS_OF = dt.date(2024, 4, 29)
# Wall-clock time of the live monitoring run.
LIVE_AS_OF = dt.datetime(2024, 4, 26, 20, 40)
# First and last day of the stored event span.
SPAN_START = dt.date(2024, 4, 1)
SPAN_END = dt.date(2024, 4, 28)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def _msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions")


# --- daily reports ---------------------------------------------------------

def daily_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed KPIs per day for the week before the report date, stored as a table."""
    report = reports.daily_feed_report(_feed(spark, data_dir), REPORT_AS_OF)
    return write_table(report, run_folder(spark, "daily_feed_report"))


def daily_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messenger KPIs per day for the week before the report date."""
    return reports.daily_message_report(_msgs(spark, data_dir), REPORT_AS_OF)


def daily_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint eleven-metric report, stored as a table and exported as CSV."""
    report = reports.daily_product_report(_feed(spark, data_dir), _msgs(spark, data_dir), REPORT_AS_OF)
    folder = run_folder(spark, "daily_product_report")
    stored = write_table(report, f"{folder}/table")
    export_csv(stored, f"{folder}/csv/report_date={reports.report_date_of(REPORT_AS_OF)}",
               reports.PRODUCT_REPORT_COLUMNS)
    return stored


def daily_product_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint report keeping only days with likes, views, messages and shared users."""
    return reports.daily_product_report(_feed(spark, data_dir), _msgs(spark, data_dir), REPORT_AS_OF,
                                        legacy=True)


def shared_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in both products, per day of the span."""
    return reports.shared_users_daily(_feed(spark, data_dir), _msgs(spark, data_dir), SPAN_START, SPAN_END)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active users over one, seven and 28 days for every day, product and both, with stickiness."""
    daily = audience.daily_audience(_feed(spark, data_dir), _msgs(spark, data_dir), SPAN_START, SPAN_END)
    return audience.rolling_active_users(cut_lineage(daily, "daily-audience"), SPAN_START, SPAN_END)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new users who were active on every later day, per product."""
    return audience.retention_cohorts(_feed(spark, data_dir), _msgs(spark, data_dir), SPAN_START, SPAN_END)


def weekly_likes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected likes in the coming week for every user of the last one."""
    return forecast.weekly_likes_forecast(_feed(spark, data_dir), SPAN_START, SPAN_END)


def feed_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest feed KPIs against one and six days earlier."""
    daily = reports.daily_feed_report(_feed(spark, data_dir), REPORT_AS_OF)
    return reports.period_comparison(daily, reports.FEED_COMPARISON_METRICS).drop("report_date")


def product_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest joint-report metrics against one and six days earlier."""
    daily = reports.daily_product_report(_feed(spark, data_dir), _msgs(spark, data_dir), REPORT_AS_OF)
    return reports.period_comparison(daily, reports.PRODUCT_COMPARISON_METRICS).drop("report_date")


def report_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display lines of the daily feed report message."""
    daily = reports.daily_feed_report(_feed(spark, data_dir), REPORT_AS_OF)
    return reports.report_message_text(reports.period_comparison(daily, reports.FEED_COMPARISON_METRICS))


def product_report_csv_export(spark: SparkSession, data_dir: str, exports: str | None = None) -> DataFrame:
    """Export the joint report as CSV and read the newest export of its date back as text.

    ``exports`` names the folder that holds all exports (a new one by default).
    """
    report = reports.daily_product_report(_feed(spark, data_dir), _msgs(spark, data_dir), REPORT_AS_OF)
    root, name = exports or run_folder(spark, "product_report_csv"), f"report_date={reports.report_date_of(REPORT_AS_OF)}"
    publish_export(report, root, name, reports.PRODUCT_REPORT_COLUMNS)
    return latest_export(spark, root, name, reports.PRODUCT_REPORT_COLUMNS)


# --- sources ---------------------------------------------------------------

def scan_feed_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three columns of the feed table for the last report week, rows as stored."""
    return scan_events(spark, data_dir, "feed_actions", ["time", "user_id", "action"],
                       dt.date(2024, 4, 22), dt.date(2024, 4, 28))


# --- slot metrics and monitors --------------------------------------------

def _live_window():
    return closed_slot_window(LIVE_AS_OF)


def _span():
    return SPAN_START, SPAN_END + dt.timedelta(days=1)


def _live_activity(spark, data_dir, legacy=False):
    start, end = _live_window()
    return metrics.slot_activity(_feed(spark, data_dir), _msgs(spark, data_dir), start, end, legacy=legacy)


def _span_activity(spark, data_dir):
    start, end = _span()
    return metrics.slot_activity(_feed(spark, data_dir), _msgs(spark, data_dir), start, end)


def slot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per closed slot since yesterday, each user counted once per product."""
    return _live_activity(spark, data_dir)


def slot_activity_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per closed slot with the old double counting of two-product users."""
    return _live_activity(spark, data_dir, legacy=True)


def slot_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent slot activity as one series per metric."""
    return monitors.slot_metrics_long(_live_activity(spark, data_dir))


def previous_slot_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every recent slot metric against the previous present slot."""
    long = monitors.slot_metrics_long(_live_activity(spark, data_dir))
    return windows.previous_slot_change(long).select("slot", "metric", "value", "change")


def rolling_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the previous four values of every recent slot series."""
    long = monitors.slot_metrics_long(_live_activity(spark, data_dir))
    return windows.rolling_quartiles(long, 4).select("slot", "metric", "q25", "q75")


def centered_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred four-row display smoothing of every recent slot series."""
    long = monitors.slot_metrics_long(_live_activity(spark, data_dir))
    return windows.centered_mean(long, 4).select("slot", "metric", "smoothed")


def iqr_slot_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile-band monitor over the recent slots; alert texts are stored beside it."""
    folder = run_folder(spark, "iqr_monitor")
    rows = write_table(monitors.iqr_anomaly(monitors.slot_metrics_long(_live_activity(spark, data_dir))),
                       f"{folder}/checks")
    write_table(monitors.iqr_alert_messages(rows), f"{folder}/messages")
    return rows


def iqr_slot_monitor_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interquartile monitor with the old swapped, centred band."""
    return monitors.iqr_anomaly(monitors.slot_metrics_long(_live_activity(spark, data_dir)), legacy=True)


def iqr_slot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile monitor over every slot of the span."""
    return monitors.iqr_anomaly(monitors.slot_metrics_long(_span_activity(spark, data_dir)))


def day_over_day_slot_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot's activity metrics against the same slot a day earlier (threshold 0.1)."""
    return monitors.day_over_day_anomaly(monitors.slot_metrics_long(_span_activity(spark, data_dir)), 0.1)


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "metric_catalog")


def catalog_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine catalog metrics per slot of the span, all traffic."""
    start, end = _span()
    return metrics.catalog_slot_metrics(_feed(spark, data_dir), _msgs(spark, data_dir),
                                        _catalog(spark, data_dir), start, end)


def sliced_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed metrics per slot for all traffic and each OS level."""
    start, end = _span()
    return metrics.sliced_slot_metrics(_feed(spark, data_dir), start, end)


def daily_sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalog metrics per day for all traffic and each OS level."""
    return metrics.daily_sliced_metrics(_feed(spark, data_dir), _msgs(spark, data_dir),
                                        _catalog(spark, data_dir), SPAN_START, SPAN_END)


def slot_offset_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog slot metrics paired with the same slot one and seven days earlier."""
    series = catalog_slot_metrics(spark, data_dir)
    return join_time_offset(series, ["metric"], {"value_1d": "1 day", "value_7d": "7 days"}) \
        .select("slot", "metric", "value", "value_1d", "value_7d")


def last_complete_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot a live run at the scheduled time checks."""
    return seasonal.last_complete_slot(_feed(spark, data_dir), LIVE_AS_OF)


# --- seasonal monitor ------------------------------------------------------

# Slots the seasonal monitor covers: from the first day with a full week of
# history to the last slot of the span.
SEASONAL_START = dt.datetime(2024, 4, 8, 0, 0)
SEASONAL_END = dt.datetime(2024, 4, 28, 23, 45)


def _seasonal_inputs(spark, data_dir):
    return (_feed(spark, data_dir), _msgs(spark, data_dir), _catalog(spark, data_dir),
            read_table(spark, data_dir, "monitor_checks"))


def _log(spark, data_dir):
    return read_table(spark, data_dir, "alerts_log")


def _working_log(spark, data_dir, log_path=None) -> tuple[str, DataFrame]:
    """The alert log that a run appends to, and its rows so far.

    It begins as a copy of the stored log, which stays untouched: in a new folder
    for this run, or at ``log_path``, where later runs go on with it.
    """
    path = log_path or f"{run_folder(spark, 'alerts_log')}/alerts_log"
    if not table_exists(spark, path):
        write_table(_log(spark, data_dir), path)
    return path, spark.read.schema(_log(spark, data_dir).schema).parquet(path)


def seasonal_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value and 45-minute baselines one and seven days back, per check and slot."""
    feed, msgs, catalog, checks = _seasonal_inputs(spark, data_dir)
    return seasonal.seasonal_baselines(feed, msgs, catalog, checks, SEASONAL_START, SEASONAL_END)


def seasonal_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridor-and-threshold alert candidates per check and slot."""
    feed, msgs, catalog, checks = _seasonal_inputs(spark, data_dir)
    base = seasonal.seasonal_baselines(feed, msgs, catalog, checks, SEASONAL_START, SEASONAL_END)
    return seasonal.seasonal_anomaly(base, checks).select(
        "time", *seasonal.CHECK_KEY, "day_1_diff", "day_7_diff", "is_candidate")


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past trouble by check: start, end, direction and worst deviation of every incident."""
    feed, msgs, catalog, checks = _seasonal_inputs(spark, data_dir)
    base = seasonal.seasonal_baselines(feed, msgs, catalog, checks, SEASONAL_START, SEASONAL_END)
    return seasonal.alert_incidents(seasonal.seasonal_anomaly(base, checks), checks)


def _cooldown(spark, data_dir, legacy):
    feed, msgs, catalog, checks = _seasonal_inputs(spark, data_dir)
    base = seasonal.seasonal_baselines(feed, msgs, catalog, checks, SEASONAL_START, SEASONAL_END)
    return seasonal.alert_cooldown(seasonal.seasonal_anomaly(base, checks), _log(spark, data_dir), checks,
                                   legacy=legacy)


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which candidates after the logged history fire under the three-hour cooldown."""
    return _cooldown(spark, data_dir, legacy=False)


def alert_cooldown_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cooldown with elapsed time wrapping at 24 hours, as historic logs were made."""
    return _cooldown(spark, data_dir, legacy=True)


def seasonal_monitor_run(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The live run at the scheduled time: check all checks on the last complete slot and
    append them to the alert log; a check already logged at that slot isn't logged again."""
    feed, msgs, catalog, checks = _seasonal_inputs(spark, data_dir)
    slot = seasonal.last_complete_slot(feed, LIVE_AS_OF).first()["slot"]
    log_path, log = _working_log(spark, data_dir, log_path)
    folder = run_folder(spark, "seasonal_run")
    # Without any recent feed event there is no slot to check, and the run logs nothing.
    checked = seasonal.seasonal_monitor_run(feed, msgs, catalog, checks, log, slot or LIVE_AS_OF)
    rows = write_table(checked.where(F.lit(slot is not None)), f"{folder}/checks")
    added = append_alert_log(rows, log_path)
    # Notification rows of the alerts that this run has logged, for the delivery service.
    write_table(seasonal.route_alerts(added, catalog, checks), f"{folder}/notifications")
    return rows


def _backtest(spark, data_dir, log=None):
    feed, msgs, catalog, checks = _seasonal_inputs(spark, data_dir)
    return seasonal.seasonal_monitor_backtest(feed, msgs, catalog, checks,
                                              _log(spark, data_dir) if log is None else log,
                                              SEASONAL_START, SEASONAL_END)


def seasonal_monitor_backtest(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Resume the monitor after each check's last logged slot and check every slot to the
    end of the data; the rows are appended to the alert log."""
    log_path, log = _working_log(spark, data_dir, log_path)
    rows = write_table(_backtest(spark, data_dir, log), f"{run_folder(spark, 'seasonal_backtest')}/checks")
    append_alert_log(rows, log_path)
    return rows


def overlapping_monitor_runs(spark: SparkSession, data_dir: str, log_path: str | None = None,
                             notifications: str | None = None) -> DataFrame:
    """Run the monitor twice at the same time on one log, as a late and a retried run do.

    Returns the rows that both have added to the log.  ``notifications`` names the
    table that gets the notification of each fired alert, from one run only; each
    run writes a partition of its own, as Spark can't append twice at once.
    """
    log_path, log = _working_log(spark, data_dir, log_path)
    log = cut_lineage(log, "log-before")
    passed_on = notifications or f"{run_folder(spark, 'overlapping_runs')}/notifications"

    def run(number: int) -> None:
        rows = write_table(_backtest(spark, data_dir, log), f"{run_folder(spark, 'seasonal_backtest')}/checks")
        added = append_alert_log(rows, log_path)
        write_table(seasonal.route_alerts(added, *_seasonal_inputs(spark, data_dir)[2:]), f"{passed_on}/run={number}")

    with ThreadPoolExecutor(2) as runs:
        list(runs.map(run, range(2)))
    after = spark.read.schema(log.schema).parquet(log_path)
    return after.join(log, ["time", *seasonal.CHECK_KEY], "left_anti").select(*seasonal.MONITOR_COLUMNS)


def alert_log_append(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The whole alert log after appending the backtest's checks, no key twice."""
    log_path, log = _working_log(spark, data_dir, log_path)
    append_alert_log(_backtest(spark, data_dir, log), log_path)
    return spark.read.schema(_log(spark, data_dir).schema).parquet(log_path)


def last_fired_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fired and checked time, and number of checks, per key of the alert log."""
    return seasonal.last_logged(_log(spark, data_dir))


def alert_context_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series (alert day, one and seven days before) for each fired backtest alert."""
    feed, msgs, catalog, _ = _seasonal_inputs(spark, data_dir)
    return seasonal.alert_context_series(_backtest(spark, data_dir), feed, msgs, catalog)


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification rows for the fired backtest alerts."""
    _, _, catalog, checks = _seasonal_inputs(spark, data_dir)
    return seasonal.route_alerts(_backtest(spark, data_dir), catalog, checks)


def seasonal_run_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notifications one live seasonal run sends: a routed row per check that fired."""
    _, _, catalog, checks = _seasonal_inputs(spark, data_dir)
    sent = seasonal.route_alerts(seasonal_monitor_run(spark, data_dir), catalog, checks)
    return sent.withColumn("message", F.concat_ws(" | ", "message", "chart_url", "owner", "slice_owner"))


# --- experiments -------------------------------------------------------------

# The experiment whose arms the bootstrap jobs compare.
MAIN_EXPERIMENT_ID = 12
AA_REPLICATES, AA_DRAWS = 10_000, 500
BOOTSTRAP_REPLICATES = 2_000
SEED = 0


def _experiments(spark, data_dir):
    return read_table(spark, data_dir, "experiments")


def _units(spark, data_dir, only=None):
    """The unit table, stored once per job: every test reads it several times, and
    rebuilding it would rescan the feed for each read.  ``only`` selects experiments,
    so that just their dates are read."""
    chosen = _experiments(spark, data_dir) if only is None else _experiments(spark, data_dir).where(only)
    return cut_lineage(experiments.experiment_units(_feed(spark, data_dir), chosen), "experiment-units")


def experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, views and CTR per experiment arm and user."""
    return _units(spark, data_dir)


def _arm_values(spark, data_dir, only=None):
    armed = experiments.with_arm(_units(spark, data_dir, only), _experiments(spark, data_dir))
    return armed.withColumnRenamed("ctr", "value")


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of per-user CTR, control against treatment, per experiment."""
    return hypothesis_tests.welch_ttest(_arm_values(spark, data_dir), ["experiment_id"]).select(
        "experiment_id", "n_control", "n_treatment", "mean_control", "mean_treatment", "t", "df", "p_value")


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of per-user CTR, control against treatment, per experiment."""
    return hypothesis_tests.mann_whitney(_arm_values(spark, data_dir), ["experiment_id"])


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-unit CTR smoothed toward the global CTR of its arm."""
    return experiments.smoothed_ctr(_units(spark, data_dir))


def arm_global_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global CTR of control, treatment and both pooled, per experiment."""
    return experiments.arm_global_ctr(_units(spark, data_dir), _experiments(spark, data_dir))


def arm_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, likes, views and global CTR per experiment arm and day."""
    return experiments.arm_daily_ctr(_feed(spark, data_dir), _experiments(spark, data_dir))


def arm_mean_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median per-user CTR beside the global CTR, per arm."""
    return experiments.arm_mean_user_ctr(_units(spark, data_dir))


def bucketed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR of fifty stable user buckets per arm."""
    return experiments.bucketed_ctr(_units(spark, data_dir)).select(
        "experiment_id", "exp_group", "bucket", "users", "likes", "views", "bucket_ctr")


def bucketed_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tests on the bucket CTRs of each A/B experiment."""
    return experiments.bucketed_ab_test(_units(spark, data_dir), _experiments(spark, data_dir))


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-unit linearized likes against the control arm's global CTR."""
    return experiments.linearized_likes(_units(spark, data_dir), _experiments(spark, data_dir))


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user CTR histogram by arm with shared edges."""
    return experiments.ctr_histogram(_units(spark, data_dir), _experiments(spark, data_dir))


def linearized_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearized-likes histogram by arm for the A/B experiments."""
    return experiments.linearized_histogram(_units(spark, data_dir), _experiments(spark, data_dir))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The A/B analysis, stored as a table keyed by experiment, variant and test."""
    report = experiments.experiment_report(_units(spark, data_dir), _experiments(spark, data_dir))
    return write_table(report, run_folder(spark, "experiment_report"))


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per arm and in both, events without an arm, and a test for equal arms, per experiment."""
    return experiments.experiment_split_check(_units(spark, data_dir), _feed(spark, data_dir), _experiments(spark, data_dir))


def experiment_progress(spark: SparkSession, data_dir: str, totals_path: str | None = None) -> DataFrame:
    """Follow running A/B experiments: add new days to the stored user totals, then test the
    arms on all data so far, date by date.

    ``totals_path`` names the stored totals to go on from (a new folder by default). Only days
    that aren't stored yet are read from the feed, so run a day once its events are complete.
    """
    path = totals_path or run_folder(spark, "experiment-user-days")
    catalog = _experiments(spark, data_dir)
    done = None
    if table_exists(spark, path):
        done = cut_lineage(spark.read.parquet(path).select("experiment_id", "date").distinct(), "stored-days")
    new = experiments.user_day_totals(_feed(spark, data_dir), catalog, done)
    new.write.mode("append").parquet(path)
    return experiments.experiment_progress(spark.read.schema(new.schema).parquet(path), catalog)


def prior_adjusted_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test of each A/B experiment adjusted for every user's behaviour before it began."""
    return experiments.prior_adjusted_ttest(
        _units(spark, data_dir, F.col("kind") == "ab"), _feed(spark, data_dir), _experiments(spark, data_dir))


def _aa_experiment_ids(spark, data_dir):
    """Ids of the A/A experiments, in order: rows of the small experiment catalog."""
    return sorted(r["experiment_id"] for r in _experiments(spark, data_dir).where("kind = 'aa'").collect())


def _aa_values(spark, data_dir, experiment_id):
    return _arm_values(spark, data_dir, F.col("experiment_id") == experiment_id).select("user_id", "arm", "value")


def _aa_pvalues(spark, data_dir):
    """Replicates of the first A/A experiment; ``aa_test_run`` covers each of them."""
    first = next(iter(_aa_experiment_ids(spark, data_dir)), None)
    return resampling.aa_resample_ttests(spark, _aa_values(spark, data_dir, first), AA_REPLICATES, AA_DRAWS, SEED)


def aa_resample_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten thousand t-tests on 500 units drawn with replacement from each A/A arm."""
    return _aa_pvalues(spark, data_dir)


def aa_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of A/A resampled t-tests rejecting at 5%."""
    return resampling.false_positive_rate(_aa_pvalues(spark, data_dir))


def aa_pvalue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of the A/A resampled p-values."""
    return resampling.pvalue_histogram(spark, _aa_pvalues(spark, data_dir))


def aa_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The A/A job, one row per A/A experiment: store all replicate p-values, then report
    unit counts and the rate."""
    out = spark.createDataFrame([], "experiment_id int, n_control long, n_treatment long, replicates long, fpr_pct double")
    for experiment_id in _aa_experiment_ids(spark, data_dir):
        values = _aa_values(spark, data_dir, experiment_id)
        pvalues = write_table(resampling.aa_resample_ttests(spark, values, AA_REPLICATES, AA_DRAWS, SEED),
                              run_folder(spark, f"aa_pvalues_{experiment_id}"))
        counts = values.where(F.col("value").isNotNull()).agg(
            F.count_if(F.col("arm") == "control").alias("n_control"),
            F.count_if(F.col("arm") == "treatment").alias("n_treatment"))
        key = F.lit(experiment_id)
        out = out.unionByName(counts.withColumn("experiment_id", key).join(
            resampling.false_positive_rate(pvalues).withColumn("experiment_id", key), "experiment_id"))
    return out


def _main_units(spark, data_dir):
    return _units(spark, data_dir, F.col("experiment_id") == MAIN_EXPERIMENT_ID)


def _main_arms(spark, data_dir):
    row = _experiments(spark, data_dir).where(F.col("experiment_id") == MAIN_EXPERIMENT_ID).first()
    return row["control_group"], row["treatment_group"]


def poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two thousand Poisson-bootstrap CTRs of each arm of the main A/B experiment."""
    return resampling.poisson_bootstrap(_main_units(spark, data_dir), BOOTSTRAP_REPLICATES, SEED)


def bootstrap_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment minus control bootstrap CTR per replicate."""
    control, treatment = _main_arms(spark, data_dir)
    reps = resampling.poisson_bootstrap(_main_units(spark, data_dir), BOOTSTRAP_REPLICATES, SEED)
    return resampling.bootstrap_difference(reps, control, treatment)


def bootstrap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histogram of both arms' bootstrap CTRs, shared edges."""
    reps = resampling.poisson_bootstrap(_main_units(spark, data_dir), BOOTSTRAP_REPLICATES, SEED)
    # The histogram reads the replicates twice.
    reps = cut_lineage(reps, "replicates").withColumn("_all", F.lit(1))
    return shared_edge_histogram(reps, ["_all"], ["exp_group"], "ctr", 50, count_name="replicates").drop("_all")


def bootstrap_ctr_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% percentile interval of the bootstrap CTR difference and its share above zero."""
    control, treatment = _main_arms(spark, data_dir)
    units = _main_units(spark, data_dir)
    diffs = resampling.bootstrap_difference(
        resampling.poisson_bootstrap(units, BOOTSTRAP_REPLICATES, SEED), control, treatment)
    g = experiments.arm_totals(units)
    point = g.agg((F.max(F.when(F.col("exp_group") == treatment, F.col("global_ctr")))
                   - F.max(F.when(F.col("exp_group") == control, F.col("global_ctr")))).alias("point"))
    return resampling.bootstrap_interval(diffs, point)


# --- model evaluation ---------------------------------------------------------

FOLDS = 5


def _model_rows(spark, data_dir):
    return read_table(spark, data_dir, "model_rows")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of near-equal size over the distinct model rows."""
    return validation.kfold_assign(_model_rows(spark, data_dir), FOLDS, SEED)


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds balanced on the row mask."""
    return validation.stratified_kfold_assign(_model_rows(spark, data_dir), "in_subset", FOLDS, SEED)


def cv_score_on_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold linear regression fitted on all training rows, scored on masked test rows."""
    return validation.cross_validate(_model_rows(spark, data_dir), FOLDS, SEED, "in_subset", "test")


def cv_fit_on_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold linear regression fitted on masked training rows, scored on all test rows."""
    return validation.cross_validate(_model_rows(spark, data_dir), FOLDS, SEED, "in_subset", "train")


# --- ingest -------------------------------------------------------------------

LOAD_START = dt.datetime(2024, 4, 1)
LOAD_END = dt.datetime(2024, 4, 29)


def feed_actions_ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed load into clean and quarantine tables; rows per reason."""
    folder = run_folder(spark, "feed_ingest")
    return ingest.ingest(_feed(spark, data_dir), LOAD_START, LOAD_END, f"{folder}/clean",
                         f"{folder}/quarantine", ingest.FEED_ACTIONS)


def message_actions_ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the messenger load into clean and quarantine tables; rows per reason."""
    folder = run_folder(spark, "message_ingest")
    return ingest.ingest(_msgs(spark, data_dir), LOAD_START, LOAD_END, f"{folder}/clean",
                         f"{folder}/quarantine", None)


def preview_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten feed events of 2024-04-22 in a total order."""
    return reports.preview_day(_feed(spark, data_dir), dt.date(2024, 4, 22), 10)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ad-hoc parameterised statement over the event tables: feed actions per OS
    for one day, with the day bound as a parameter."""
    return sources_sql_query(
        spark, data_dir,
        "SELECT os, action, count(*) AS events FROM feed_actions "
        "WHERE time >= CAST(:day AS TIMESTAMP_NTZ) AND time < CAST(:day AS TIMESTAMP_NTZ) + INTERVAL 1 DAY "
        "GROUP BY os, action", {"day": "2024-04-22 00:00:00"})


# --- streaming -----------------------------------------------------------------

LATENESS = "3 days"


def _run_stream(spark: SparkSession, name: str, end, build, output: str | None, finished: bool) -> DataFrame:
    """Run a stream over all available input; return the sink's rows.

    If the span's input is ``finished``, signal its end and run again from the same
    checkpoint, so that every window closes.  With the ``output`` folder of an
    earlier call the stream goes on from its saved progress.
    """
    folder = output or run_folder(spark, name)
    marker = EndMarker(spark, f"{folder}/end_marker")
    df = build(marker.stream())
    run_available(df, f"{folder}/out", f"{folder}/checkpoint")
    if finished:
        marker.close(end, LATENESS)
        run_available(df, f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.schema(df.schema).parquet(f"{folder}/out")


def stream_slot_metrics(spark: SparkSession, data_dir: str, output: str | None = None,
                        finished: bool = True) -> DataFrame:
    """Slot activity of the whole span from both tables read as streams."""
    feed, msgs = read_table_stream(spark, data_dir, "feed_actions"), read_table_stream(spark, data_dir,
                                                                                        "message_actions")
    start, end = _span()
    return _run_stream(spark, "stream_slot_metrics", end, lambda marker: stream_slots.stream_slot_metrics(
        feed, msgs, marker, start, end, LATENESS), output, finished)


def stream_sliced_slot_metrics(spark: SparkSession, data_dir: str, output: str | None = None,
                               finished: bool = True) -> DataFrame:
    """Feed metrics per slot and OS level from the feed table read as a stream."""
    feed = read_table_stream(spark, data_dir, "feed_actions")
    start, end = _span()
    return _run_stream(spark, "stream_sliced_slot_metrics", end, lambda marker: stream_slots.stream_sliced_slot_metrics(
        feed, marker, start, end, LATENESS), output, finished)


def stream_daily_kpis(spark: SparkSession, data_dir: str, output: str | None = None,
                      finished: bool = True) -> DataFrame:
    """The joint daily metrics of every day of the span, from both tables as streams."""
    feed, msgs = read_table_stream(spark, data_dir, "feed_actions"), read_table_stream(spark, data_dir,
                                                                                        "message_actions")
    start, end = _span()
    return _run_stream(spark, "stream_daily_kpis", end, lambda marker: stream_slots.stream_daily_kpis(
        feed, msgs, marker, start, end, LATENESS), output, finished)


def stream_alerts(spark: SparkSession, data_dir: str, output: str | None = None,
                  finished: bool = True) -> DataFrame:
    """The seasonal monitor driven by both event streams; returns the rows it added to
    the alert log, those of earlier calls with the same ``output`` included."""
    feed, msgs, catalog, checks = _seasonal_inputs(spark, data_dir)
    folder = output or run_folder(spark, "stream_alerts")
    log_path, _ = _working_log(spark, data_dir, f"{folder}/alerts_log")
    alerter = stream_alerts_mod.SlotAlerter(spark, feed, msgs, catalog, checks, f"{folder}/slot_users",
                                            log_path, SEASONAL_START)
    marker = EndMarker(spark, f"{folder}/end_marker")
    start, end = _span()
    closed = stream_alerts_mod.stream_user_slots(
        read_table_stream(spark, data_dir, "feed_actions"), read_table_stream(spark, data_dir, "message_actions"),
        marker.stream(), start - dt.timedelta(days=8), end, LATENESS)
    run_batches(closed, alerter, f"{folder}/checkpoint")
    if finished:
        marker.close(end, LATENESS)
        run_batches(closed, alerter, f"{folder}/checkpoint")
        alerter.check_until(SEASONAL_END)
    before = _log(spark, data_dir).select(*seasonal.CHECK_KEY, "time").distinct()
    after = spark.read.schema(_log(spark, data_dir).schema).parquet(log_path)
    return after.join(before, ["time", *seasonal.CHECK_KEY], "left_anti").select(*seasonal.MONITOR_COLUMNS)


def stream_iqr_alerts(spark: SparkSession, data_dir: str, output: str | None = None,
                      finished: bool = True) -> DataFrame:
    """The interquartile monitor driven by both event streams; returns all alerts it has stored."""
    folder = output or run_folder(spark, "stream_iqr_alerts")
    alerter = stream_alerts_mod.BandAlerter(spark, f"{folder}/slots", f"{folder}/alerts")
    marker = EndMarker(spark, f"{folder}/end_marker")
    start, end = _span()
    closed = stream_slots.stream_slot_metrics(
        read_table_stream(spark, data_dir, "feed_actions"), read_table_stream(spark, data_dir, "message_actions"),
        marker.stream(), start, end, LATENESS)
    run_batches(closed, alerter, f"{folder}/checkpoint")
    if finished:
        marker.close(end, LATENESS)
        run_batches(closed, alerter, f"{folder}/checkpoint")
    stored = "metric string, slot timestamp_ntz, value double, lower double, upper double, change double, message string"
    if not table_exists(spark, f"{folder}/alerts"):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(f"{folder}/alerts").select(*stream_alerts_mod.BAND_ALERT_COLUMNS)


def feed_stream_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the raw feed into a clean date-partitioned table; returns the clean table."""
    folder = output or run_folder(spark, "feed_stream_ingest")
    handler = stream_ingest.FeedIngester(spark, f"{folder}/clean", f"{folder}/quarantine", LOAD_START, LOAD_END,
                                         ingest.FEED_ACTIONS)
    run_batches(read_table_stream(spark, data_dir, "feed_actions"), handler, f"{folder}/checkpoint", keeps_state=False)
    columns = [*_feed(spark, data_dir).schema.fields, T.StructField("date", T.DateType())]
    return spark.read.schema(T.StructType(columns)).parquet(f"{folder}/clean").select(
        "time", "user_id", "action", "os", "exp_group", "date")


# --- report charts and message text ------------------------------------------------------------------

CHARTED_METRICS = ["dau_feed", "dau_msg", "dau_both", "actions", "lpu", "vpu", "messages", "mpu"]


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values of the joint report's charted metrics, one per row."""
    daily = reports.daily_product_report(_feed(spark, data_dir), _msgs(spark, data_dir), REPORT_AS_OF)
    values = daily.select("date", *[F.col(c).cast("double").alias(c) for c in CHARTED_METRICS])
    return values.unpivot(["date"], CHARTED_METRICS, "metric", "value").select("metric", "date", "value")


def product_report_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display lines of the joint feed and messenger report message."""
    daily = reports.daily_product_report(_feed(spark, data_dir), _msgs(spark, data_dir), REPORT_AS_OF)
    comparison = reports.period_comparison(daily, reports.PRODUCT_COMPARISON_METRICS)
    return reports.report_message_text(comparison, "Feed and messenger report")


def iqr_alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert text for each activity metric whose newest recent slot leaves its band."""
    return monitors.iqr_alert_messages(monitors.iqr_anomaly(monitors.slot_metrics_long(_live_activity(spark, data_dir))))
