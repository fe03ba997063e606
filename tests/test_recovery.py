"""Check that restarts, failures and redeliveries cause no data loss or duplicates."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwatch.functions.keys import decode_key
from shelfwatch.jobs.backfill import AlertTable, compute_final_alerts
from shelfwatch.jobs.ledger_runs import load_new_transactions
from shelfwatch.operators.fold import fold
from shelfwatch.operators.rules import StepRule
from shelfwatch.operators.segments import plan_segments
from shelfwatch.operators.windows import HOPPING, TUMBLING, WindowRule
from shelfwatch.plans import alerts, ledger, records
from shelfwatch.sources.batch_log import BatchLog
from shelfwatch.sources.tables import RECORD_SCHEMA
from shelfwatch.sources.topics import ALERTS_TOPIC, INVENTORY_TOPIC, REJECTIONS_TOPIC
from shelfwatch.streaming.application import Application, InventoryTableJob
from shelfwatch.streaming.consumers import FeedConsumer
from shelfwatch.streaming.fold import FoldJob
from shelfwatch.streaming.ledger import LedgerJob
from shelfwatch.streaming.monitors import (
    EarlyAlertJob,
    RejectionSessionJob,
    StockoutEscalationJob,
)
from shelfwatch.streaming.windows import AlertJob, RunningCountsJob
from tests.support.deployment import SAMPLE_TRANSACTIONS, list_paths_recursively
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
    collect_sorted_tuples,
)
from tests.support.scenarios import (
    add,
    timestamp_at,
    make_oversized_shipments,
    history,
    make_shipping_request,
    format_alert_windows,
)


def test_application_recovers_from_failure_at_each_step(site, traffic, log, fail_once):
    application = Application(*site.places, HOPPING)
    application.run(site.deliver(log.filter("log_offset < 20")))
    stream = site.deliver(log.filter("log_offset > 15"))
    for step in ("ledger", "stock/changes", "reports"):
        fail_once(f"{step}/batch=1")
        if step == "stock/changes":
            fail_once(f"{ALERTS_TOPIC}/batch=1")
        with pytest.raises(StreamingQueryException, match="staged failure"):
            application.run(stream)
    application.run(stream)

    def read_decoded_topic(topic, layout):
        return records.decode_records(application.topics.read(topic), layout)

    expected = collect_rows(alerts.fraud_alerts(traffic, HOPPING))
    ledger_df = ledger.decide(traffic)
    assert {alert["item_id"] for alert in expected} == {1, 2}
    assert_rows_equal(application.tracker.alerts.read(), expected)
    assert_rows_equal(
        read_decoded_topic(ALERTS_TOPIC, records.ALERT_LAYOUT).select(
            "item_id", "message"
        ),
        expected,
    )
    updates = collect_sorted_tuples(
        read_decoded_topic(INVENTORY_TOPIC, records.INVENTORY_LAYOUT),
        "log_offset",
        "stock",
    )
    assert updates == collect_sorted_tuples(ledger_df, "seq", "stock_after")
    rejections = collect_sorted_tuples(
        read_decoded_topic(REJECTIONS_TOPIC, records.TRANSACTION_LAYOUT), "log_offset"
    )
    assert rejections == collect_sorted_tuples(ledger.rejections(ledger_df), "seq")
    assert application.updates_passed() == len(SAMPLE_TRANSACTIONS)


def test_task_retries_do_not_affect_output_or_metrics(spark, small_segments, tmp_path):
    def increment_or_fail(count, row_id):
        if row_id % 5 == 4 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged failure")
        return count + 1

    df = spark.range(30)
    count_rule = StepRule(["id"], "bigint", 0, increment_or_fail)
    log = BatchLog(spark, str(tmp_path))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        numbered_df = fold(df, plan_segments(df, [], ["id"]), number=count_rule)
        log.append(numbered_df, 0, row_count="count(*)")
    assert collect_sorted_tuples(log.read(), "id", "number") == [
        (n, n + 1) for n in range(30)
    ]
    assert log.figures(0) == {"row_count": 30}


def test_topic_partitioned_by_item_produces_same_inventory(site, traffic, log):
    offset_window = Window.partitionBy("record_key").orderBy("log_offset")
    partitioned_df = log.withColumns(
        {
            "is_early": F.col("log_offset") < 20,
            "log_partition": decode_key("record_key"),
            "log_offset": F.row_number().over(offset_window).cast("bigint"),
        }
    )
    job = InventoryTableJob(*site.places)
    for batch_filter in ("is_early", "not is_early"):
        job.run(site.deliver(partitioned_df.filter(batch_filter)))
    expected = collect_rows(ledger.current_inventory(traffic))
    assert_rows_equal(job.table.read().drop("last_offset"), expected)
    assert job.updates_passed() == len(SAMPLE_TRANSACTIONS)


def test_invalid_records_are_quarantined_with_raw_bytes_and_reason(spark, site):
    # Synthetic test records, including the truncated value.
    key = bytes(8)
    time_field = '"time":"01-01-2024 01:00:00"'
    cases = [
        (key, b'{"transactionRequest":"ADD"}', "missing_time"),
        (b"short", b"{}", "bad_key"),
        (key, None, "empty"),
        (key, b'{"itemId":', "malformed"),
        (None, f"{{{time_field}}}".encode(), "missing_item"),
        (
            key,
            f'{{{time_field},"transactionRequest":"SHIPPING"}}'.encode(),
            "quantity_required",
        ),
        (key, b"{}", "out_of_order"),
        (key, b'{"transactionRequest":"ADD"}', None),
    ]
    rows = [
        {
            "log_offset": offset,
            "record_key": key,
            "record_value": value,
            "reason": reason,
        }
        for offset, (key, value, reason) in enumerate(cases)
    ]
    application = Application(*site.places, TUMBLING)
    log = create_df(spark, rows * 2, RECORD_SCHEMA)
    application.run(site.deliver(log.filter("log_offset != 6")))
    application.run(site.deliver(log))
    assert_rows_equal(application.quarantine.read(), rows[:-1])
    assert collect_sorted_tuples(
        application.ledger.rows.read(), "seq", "window_time"
    ) == [(7, timestamp_at(3_600))]


def test_mid_burst_restarts_and_empty_batches_do_not_affect_alerts(site, traffic):
    rule = WindowRule(size=20, hop=3, grace=4, threshold=9)
    for start, end in ((0, 1), (1, 9), (9, 9), (9, 24), (24, 99)):
        job = AlertJob(*site.places, rule)
        job.run(site.deliver(traffic.filter(f"seq >= {start} and seq < {end}")))
    assert_rows_equal(
        job.tracker.alerts.read(), collect_rows(alerts.fraud_alerts(traffic, rule))
    )


def test_new_window_rule_applies_to_in_progress_burst(spark, site, fail_once):
    transactions_df = history(
        spark,
        [
            *make_oversized_shipments(1, 12, 0),
            *make_oversized_shipments(2, 12, 15),
            make_shipping_request(3, 1, 90),
        ],
    )
    fail_once("open_windows/batch=0")
    with pytest.raises(StreamingQueryException, match="staged failure"):
        AlertJob(*site.places, TUMBLING).run(
            site.deliver(transactions_df.filter("seq < 19"))
        )
    job = AlertJob(*site.places, HOPPING)
    job.run(site.deliver(transactions_df.filter("seq >= 19")))
    # The first batch advances stream time to 21, so the first hopping window is [2, 22).
    expected = {1: "0:12 2:10", 2: "6:11 8:12 10:12 12:12 14:12 16:11"}
    assert format_alert_windows(job.tracker.alerts.read()) == expected


def test_restart_without_new_input_writes_nothing(site, traffic):
    job = LedgerJob(*site.places)
    stream = site.deliver(traffic)
    job.run(stream)
    paths_before = list_paths_recursively(job.output)
    job.run(stream)
    assert list_paths_recursively(job.output) == paths_before


def test_existing_output_without_checkpoint_raises(spark, site, traffic, tmp_path):
    job = LedgerJob(*site.places)
    stream = site.deliver(traffic)
    job.run(stream)
    with pytest.raises(ValueError, match="knows nothing"):
        LedgerJob(spark, job.output, f"{tmp_path}/elsewhere").run(stream)


def test_consumer_keeps_late_records_and_drops_duplicates(site, log):
    consumer = FeedConsumer(*site.places, records.TRANSACTION_LAYOUT)
    for offset_filter in ("in (0, 2, 9)", "between 12 and 20", "> 8", ">= 0"):
        consumer.run(site.deliver(log.filter(f"log_offset {offset_filter}")))
    assert collect_sorted_tuples(
        consumer.outcomes(), "log_offset"
    ) == collect_sorted_tuples(log, "log_offset")


def test_early_alert_is_emitted_in_same_batch_as_tenth_rejection(spark, site):
    transactions_df = history(spark, make_oversized_shipments(1, 15, 0))
    job = EarlyAlertJob(*site.places, TUMBLING)
    for batch_filter in ("seq < 9", "seq = 9", "seq > 9"):
        job.run(site.deliver(transactions_df.filter(batch_filter)))
    assert collect_sorted_tuples(
        job.alerts.read(with_batch=True), "batch", "trigger_seq"
    ) == [(1, 9)]


def test_early_alerts_match_final_alerts_when_hop_does_not_divide_window_size(
    spark, site
):
    rule = WindowRule(size=10, hop=3, threshold=4)
    transactions_df = history(
        spark,
        [
            *make_oversized_shipments(1, 30, 0, pace=2.9),
            *make_oversized_shipments(1, 9, 500, pace=0),
        ],
    )
    job = EarlyAlertJob(*site.places, rule)
    job.run(site.deliver(transactions_df))
    assert_rows_equal(
        job.alerts.read().select("window_start"),
        collect_rows(compute_final_alerts(transactions_df, rule)),
    )


def test_streaming_fold_retains_state_for_idle_and_null_keys(spark, site):
    transactions_df = history(
        spark, [add(1, 5), add(None, 7), add(2, 1), add(1, 1), add(None, 1)]
    )
    sum_rule = StepRule(
        ["quantity"], "bigint", 0, lambda total, quantity: total + quantity
    )
    job = FoldJob(*site.places, ["item_id"], ["seq"], sum_rule)
    for batch_filter in ("seq < 2", "seq = 2", "seq > 2"):
        job.run(site.deliver(transactions_df.filter(batch_filter)))
    assert collect_sorted_tuples(job.folded.read(), "seq", "state") == list(
        enumerate([5, 7, 1, 6, 8])
    )


def test_events_for_other_items_trigger_escalation_of_idle_item(spark, site):
    transactions_df = history(
        spark,
        [
            add(1, 5),
            make_shipping_request(1, 5, 10),
            add(2, 1, 3_610),
            add(2, 1, 3_611),
        ],
    )
    job = StockoutEscalationJob(*site.places)
    for batch_filter in ("seq < 3", "seq = 3"):
        job.run(site.deliver(transactions_df.filter(batch_filter)))
    assert collect_sorted_tuples(
        job.reports.read(with_batch=True), "batch", "due_at"
    ) == [(1, timestamp_at(3_610))]


def test_interrupted_load_completes_before_loading_new_rows(site, traffic, fail_once):
    _, output_dir, checkpoint_dir = site.places
    load_new_transactions(traffic.filter("seq < 5"), output_dir, checkpoint_dir)
    fail_once("stock/changes/batch=1")
    with pytest.raises(OSError, match="staged failure"):
        load_new_transactions(traffic.filter("seq < 12"), output_dir, checkpoint_dir)
    for _ in range(2):
        stored_ledger = load_new_transactions(traffic, output_dir, checkpoint_dir)
    assert stored_ledger.rows.next_batch() == 3
    assert_rows_equal(
        stored_ledger.rows.read().drop("log_date"), collect_rows(ledger.decide(traffic))
    )


def test_backfill_writes_final_alerts_and_is_idempotent(spark, traffic, tmp_path):
    table = AlertTable(spark, str(tmp_path))
    final_alerts_df = compute_final_alerts(traffic, HOPPING)
    table.store(alerts.fraud_alerts(traffic, HOPPING))
    assert (
        len(set(collect_sorted_tuples(table.backfill(final_alerts_df), "correction")))
        > 1
    )
    assert_rows_equal(
        table.table.read().drop("alert_date"), collect_rows(final_alerts_df)
    )
    paths_before = list_paths_recursively(tmp_path)
    assert set(
        collect_sorted_tuples(table.backfill(final_alerts_df), "correction")
    ) == {("unchanged",)}
    assert list_paths_recursively(tmp_path) == paths_before


def test_ledger_job_quarantines_out_of_order_rows_and_drops_duplicates(spark, site):
    transactions_df = history(
        spark,
        [
            add(1, 1),
            make_shipping_request(1, None),
            add(1, 50),
            add(1, 2),
            make_shipping_request(1, 3),
        ],
    )
    job = LedgerJob(*site.places)
    first_batch_df = transactions_df.filter("seq in (0, 1, 3)")
    for batch_df in (
        first_batch_df.union(first_batch_df),
        transactions_df,
        transactions_df,
    ):
        job.run(site.deliver(batch_df))
    assert collect_sorted_tuples(job.ledger.rows.read(), "seq", "stock_after") == [
        (0, 1),
        (3, 3),
        (4, 0),
    ]
    expected_quarantine = [(1, None, "quantity_required"), (2, 50, "out_of_order")]
    assert (
        collect_sorted_tuples(job.quarantine.read(), "seq", "quantity", "reason")
        == expected_quarantine
    )


def test_incremental_load_quarantines_new_row_below_high_water_mark(
    spark, site, traffic
):
    _, output_dir, checkpoint_dir = site.places
    for source_df in (traffic.filter("seq != 3"), traffic, traffic):
        load_new_transactions(source_df, output_dir, checkpoint_dir)
    quarantine_df = BatchLog(spark, f"{output_dir}/quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "seq", "reason") == [
        (3, "out_of_order")
    ]


def test_streaming_step_can_mutate_state_in_place(spark, site):
    def update_state(state, quantity):
        state["total"] += quantity
        state["seen"].append(quantity)
        return state

    state_type = "struct<total: bigint, seen: array<bigint>>"
    rule = StepRule(["quantity"], state_type, {"total": 0, "seen": []}, update_state)
    transactions_df = history(spark, [add(1, 10), add(2, 1), add(1, 10), add(2, 1)])
    job = FoldJob(*site.places, ["item_id"], ["seq"], rule)
    for batch_filter in ("seq < 3", "seq = 3"):
        job.run(site.deliver(transactions_df.filter(batch_filter)))
    states = collect_sorted_tuples(
        job.folded.read().select("seq", "state.*"), "seq", "total", "seen"
    )
    assert states == [(0, 10, [10]), (1, 1, [1]), (2, 20, [10, 10]), (3, 2, [1, 1])]


def test_late_row_brings_expired_session_up_to_threshold(spark, site):
    rows = [
        *make_oversized_shipments(1, 9, 0),
        *make_oversized_shipments(2, 10, 0, pace=0.5),
        add(3, 1, 29),
        make_shipping_request(1, 1, 28),
        make_shipping_request(2, 1, 6),
    ]
    transactions_df = history(spark, rows)
    job = RejectionSessionJob(*site.places)
    for batch_filter in ("seq < 20", "seq >= 20"):
        job.run(site.deliver(transactions_df.filter(batch_filter)))
    job.finish()
    assert collect_sorted_tuples(job.standing(), "item_id", "rejected_count") == [
        (1, 10),
        (2, 11),
    ]
    assert collect_sorted_tuples(
        job.withdrawals.read(), "item_id", "rejected_count"
    ) == [(2, 10)]


def test_late_restock_retracts_escalation(spark, site):
    transactions_df = history(
        spark,
        [
            add(1, 5),
            make_shipping_request(1, 5, 10),
            add(2, 1, 3_700),
            add(1, 1, 3_600),
        ],
    )
    job = StockoutEscalationJob(*site.places)
    for batch_filter in ("seq < 3", "seq = 3"):
        job.run(site.deliver(transactions_df.filter(batch_filter)))
    assert job.reports.read().count() == 1 and job.standing().isEmpty()


def test_closed_windows_are_written_once_and_old_window_state_is_pruned(spark, site):
    transactions_df = history(spark, make_oversized_shipments(1, 8, 0, pace=10))
    job = RunningCountsJob(*site.places, TUMBLING)
    for batch_filter in ("seq < 3", "seq = 3", "seq in (4, 5)", "seq > 5"):
        job.run(site.deliver(transactions_df.filter(batch_filter)))
    assert format_alert_windows(job.counts()) == {1: "0:2 20:2 40:2 60:2"}
    assert format_alert_windows(spark.read.parquet(f"{job.output}/closed_counts")) == {
        1: "0:2 20:2 40:2"
    }
    assert len(list(Path(job.progress, "open_windows").glob("batch=*"))) == 2
