"""Fraud alert queries over the transaction history, and backtests of the alert rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.times import DAY, HOUR
from shelfwatch.jobs.backfill import AlertTable, compute_final_alerts
from shelfwatch.operators.windows import HOPPING, TUMBLING, WindowRule
from shelfwatch.plans import alerts, backtests, clock_reports, records
from shelfwatch.plans.accounts import account_transactions
from shelfwatch.plans.event_time import (
    transaction_timeline,
    materialize_rejections,
    timed_rejections,
)
from shelfwatch.queries.ingestion import RECORD_TEXT_EXPRS
from shelfwatch.queries.workspace import Workspace, transactions
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.tables import read_events

ACCOUNT_RULE = WindowRule(size=5 * DAY, hop=12 * HOUR, threshold=10)
FAILURE_RULE = WindowRule(size=5 * DAY, hop=12 * HOUR, threshold=5)

SWEEP_WINDOW_SHAPES = (
    (10, 10),
    (10, 2),
    (20, 20),
    (20, 10),
    (20, 2),
    (60, 60),
    (60, 10),
)
SWEEP_THRESHOLDS = (5, 10, 20)
SWEEP_GRACE_PERIODS = (0, 2, 10, 60, 600)


def hopping_fraud_alerts(
    spark: SparkSession, data_dir: str, rule: WindowRule = HOPPING
) -> DataFrame:
    """Flag items with 10 or more rejections in a closed 20-second window with a 2-second hop."""
    return alerts.fraud_alerts(transactions(spark, data_dir), rule)


def tumbling_fraud_alerts(
    spark: SparkSession, data_dir: str, rule: WindowRule = TUMBLING
) -> DataFrame:
    """Flag items with 10 or more rejections in a closed 20-second tumbling window."""
    return alerts.fraud_alerts(transactions(spark, data_dir), rule)


def assign_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's event time, window assignment time and stream time."""
    return transaction_timeline(transactions(spark, data_dir))


def hopping_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per item and hopping window, and flag whether each count is final."""
    return alerts.window_counts(
        *timed_rejections(transactions(spark, data_dir)), HOPPING
    )


def late_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejections that arrived after some or all of their hopping windows had closed."""
    rejections_df, _ = timed_rejections(transactions(spark, data_dir))
    return alerts.late(rejections_df, HOPPING)


def pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts that have reached the threshold in windows that are still open."""
    rejections_df, clock, _ = materialize_rejections(transactions(spark, data_dir))
    return alerts.pending(rejections_df, clock, HOPPING)


def processing_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hopping alerts by arrival time, for producers with unreliable clocks."""
    return alerts.arrival_time_alerts(transactions(spark, data_dir), HOPPING)


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tumbling and hopping detections per item to show what tumbling windows miss."""
    return alerts.compare_window_coverage(
        *timed_rejections(transactions(spark, data_dir)), HOPPING
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping hopping alerts from each burst into a single incident."""
    return alerts.merge_alerts_into_incidents(hopping_fraud_alerts(spark, data_dir))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected transactions that contributed to the hopping alerts."""
    rejections_df, clock = timed_rejections(
        transactions(spark, data_dir), "quantity", "price", "stock"
    )
    return alerts.evidence(rejections_df, clock, HOPPING)


def alert_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each hopping alert's delay past its window end, as only rejections close windows."""
    rejections_df, clock = timed_rejections(transactions(spark, data_dir), "logged_at")
    alerts_df = alerts.describe_windows(
        alerts.closed_bursts(rejections_df, clock, HOPPING), HOPPING
    )
    return clock_reports.with_alert_delay(alerts_df, rejections_df, HOPPING)


def clock_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejections whose timestamps made subsequent ones late, exposing fast producer clocks."""
    rejections_df, _ = timed_rejections(transactions(spark, data_dir), "logged_at")
    return clock_reports.find_clock_jumps_causing_lateness(rejections_df, HOPPING)


def publish_alert_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the hopping alerts as keyed JSON records, which omit the window bounds."""
    encoded_df = records.encode_records(
        hopping_fraud_alerts(spark, data_dir), records.ALERT_LAYOUT, []
    )
    return (
        Workspace(spark, "alert-records", folder)
        .write(encoded_df, "records")
        .selectExpr(*RECORD_TEXT_EXPRS)
    )


def backfill_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the live alerts, backfill them from the full history and return the changes."""
    history_df = transactions(spark, data_dir)
    alert_table = AlertTable(spark, Workspace(spark, "backfill", folder).output)
    final_alerts_df, _ = run_concurrently(
        spark,
        lambda: materialize(compute_final_alerts(history_df, HOPPING)),
        lambda: alert_table.store(alerts.fraud_alerts(history_df, HOPPING)),
    )
    return alert_table.backfill(final_alerts_df)


def account_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ledger and alert logic to account balances to flag repeated overdraft attempts."""
    alerts_df = alerts.fraud_alerts(
        account_transactions(read_events(spark, data_dir)), ACCOUNT_RULE
    )
    return alerts_df.withColumnRenamed("item_id", "user_id").drop("message")


def failed_event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with 5 or more errors in 5 days, using burst detection without a ledger."""
    events_df = read_events(spark, data_dir)
    is_error = F.col("event_type") == "error"
    return alerts.failure_bursts(events_df, "user_id", "ts", is_error, FAILURE_RULE)


def missed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every burst of 10 rejections in any 20 seconds, and the window types that detect it."""
    rejections_df = backtests.timestamped_rejections(transactions(spark, data_dir))
    return backtests.find_sliding_window_bursts(rejections_df, HOPPING)


def window_phase_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each window type's detections are to window alignment."""
    rejections_df = backtests.timestamped_rejections(transactions(spark, data_dir))
    return backtests.phase_sensitivity(rejections_df, HOPPING)


def window_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest several window sizes, hops and thresholds."""
    rejections_df = backtests.timestamped_rejections(transactions(spark, data_dir))
    return backtests.parameter_sweep(
        rejections_df, SWEEP_WINDOW_SHAPES, SWEEP_THRESHOLDS
    )


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how many late rejections and alerts a longer grace period would recover."""
    rejections_df, clock = timed_rejections(transactions(spark, data_dir))
    return backtests.grace_sweep(rejections_df, clock, HOPPING, SWEEP_GRACE_PERIODS)
