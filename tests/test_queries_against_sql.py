"""Test that every query expressible in SQL exactly matches its reference SQL result."""

import pytest

from shelfwatch.queries import alerts, ingestion, ledger, reports, sql, streams
from tests.support.frames import assert_rows_equal

QUERIES = [
    ingestion.validate_requests,
    ingestion.convert_wire_times,
    ledger.inventory_ledger,
    ledger.inventory_changelog,
    ledger.inventory_snapshot,
    ledger.rejected_transactions,
    ledger.keyed_fold,
    ledger.ledger_run_metrics,
    ledger.incremental_ledger_load,
    alerts.assign_event_times,
    alerts.hopping_fraud_alerts,
    alerts.tumbling_fraud_alerts,
    alerts.hopping_rejection_counts,
    alerts.late_rejections,
    alerts.pending_alerts,
    alerts.processing_time_alerts,
    alerts.window_coverage,
    alerts.alert_incidents,
    alerts.alert_evidence,
    alerts.alert_delays,
    alerts.clock_jumps,
    alerts.publish_alert_records,
    alerts.backfill_alerts,
    alerts.account_fraud_alerts,
    alerts.failed_event_bursts,
    alerts.missed_bursts,
    alerts.window_phase_sensitivity,
    alerts.window_parameter_sweep,
    alerts.grace_period_sweep,
    reports.top_rejected_items,
    reports.rejection_anomalies,
    reports.daily_stock_balance,
    reports.daily_inventory_value,
    reports.stock_at_request,
    reports.stockout_periods,
    reports.item_fill_rates,
    reports.rejection_recovery,
    reports.item_attribute_history,
    reports.retry_impact,
    reports.coordinated_item_groups,
    streams.resume_ledger,
    streams.resume_fraud_alerts,
    streams.tumbling_rejection_counts,
    streams.stream_early_alerts,
    streams.stream_rejection_sessions,
    streams.stream_stockout_escalations,
]


def assert_query_matches_sql(query, spark, data):
    expected_columns, expected_rows = data.sql(sql.load(query.__name__))
    result_df = query(spark, data.path)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(query, spark, data):
    assert_query_matches_sql(query, spark, data)


def test_streaming_keyed_fold_matches_batch_sql(spark, data):
    _, expected_rows = data.sql(sql.load("keyed_fold"))
    assert_rows_equal(streams.stream_keyed_fold(spark, data.path), expected_rows)


@pytest.mark.data("sf0.01", "empty")
@pytest.mark.parametrize(
    "query",
    [
        ledger.inventory_changelog,
        alerts.hopping_fraud_alerts,
        reports.rejection_recovery,
    ],
)
def test_core_query_matches_sql_on_typical_and_empty_tables(query, spark, data):
    assert_query_matches_sql(query, spark, data)
