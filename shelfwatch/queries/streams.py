"""Queries that run the application and its monitors on stored tables replayed as streams."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.keys import decode_key
from shelfwatch.functions.times import WireClock
from shelfwatch.jobs.corrections import Corrections
from shelfwatch.jobs.end_to_end import process_calls
from shelfwatch.jobs.inventory_mirror import InventoryMirror
from shelfwatch.operators.partitions import UNPARTITIONED_KEY
from shelfwatch.operators.windows import HOPPING, TUMBLING, WindowRule
from shelfwatch.plans import records, shelves
from shelfwatch.queries.workspace import Workspace, transactions
from shelfwatch.sources.calls import merge_calls
from shelfwatch.sources.replay import Replay, split_by_range
from shelfwatch.sources.tables import read_table, stream_table
from shelfwatch.sources.topics import (
    ALERTS_TOPIC,
    INVENTORY_TOPIC,
    REJECTIONS_TOPIC,
    TRANSACTIONS_TOPIC,
    FolderTopics,
    Topics,
)
from shelfwatch.streaming.admission import BadRecordError
from shelfwatch.streaming.application import (
    Application,
    InventoryTableJob,
    run_application,
    start_on_topics,
)
from shelfwatch.streaming.fold import FoldJob
from shelfwatch.streaming.ledger import LedgerJob
from shelfwatch.streaming.monitors import (
    EarlyAlertJob,
    RejectionSessionJob,
    StockoutEscalationJob,
)
from shelfwatch.streaming.windows import AlertJob, DualWindowJob, RunningCountsJob

# The stored log has 12-hour timestamps. Publish 24-hour ones to avoid further information loss.
LOG_CLOCK = WireClock.HALF_DAY_IN_FULL_DAY_OUT


def _build_application(
    workspace: Workspace, rule: WindowRule | None, **options
) -> Application:
    paths = workspace.output, workspace.progress
    return Application(workspace.spark, *paths, rule, wire_clock=LOG_CLOCK, **options)


def _run_on_log(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[WindowRule | None],
    folder: str | None,
) -> Application:
    """Replay the raw log in one batch per rule, restarting the application with each rule."""
    workspace = Workspace(spark, "application", folder)
    paths = workspace.inbox, workspace.output, workspace.progress
    for _, rule in zip(
        workspace.replay_records(data_dir, "transaction_log", len(rules)), rules
    ):
        application = run_application(spark, *paths, rule, wire_clock=LOG_CLOCK)
    return application


def hopping_fraud_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the application with hopping windows, restarting once, and return its alerts."""
    return _run_on_log(
        spark, data_dir, [HOPPING, HOPPING], folder
    ).tracker.alerts.read()


def tumbling_fraud_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the application with tumbling windows, restarting once, and return its alerts."""
    return _run_on_log(
        spark, data_dir, [TUMBLING, TUMBLING], folder
    ).tracker.alerts.read()


def switch_window_rule_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stop the application halfway and restart it with hopping instead of tumbling windows.

    Returns the alerts of both runs, numbered by ``run``.
    """
    application = _run_on_log(spark, data_dir, [TUMBLING, HOPPING], folder)
    return application.tracker.alerts.read(with_batch=True).withColumnRenamed(
        "batch", "run"
    )


def ledger_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the application without windows, restarting once, and return its inventory feed."""
    published_df = _run_on_log(spark, data_dir, [None, None], folder).topics.read(
        INVENTORY_TOPIC
    )
    return records.decode_records(published_df, records.INVENTORY_LAYOUT).select(
        "log_offset",
        "key_item_id",
        "item_id",
        "item_name",
        "stock",
        "price",
        "last_update",
        "latest_transaction.request_type",
        "latest_transaction.quantity",
        "latest_transaction.txn_state",
    )


def catch_up_fraud_job(
    spark: SparkSession,
    data_dir: str,
    max_records: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Process the full log as a backlog in size-limited commits and return each commit's report.

    ``max_records`` defaults to a fifth of the distinct offsets in the log.
    """
    if max_records is None:
        log_df = read_table(spark, data_dir, "transaction_log")
        max_records = max(1, ceil(log_df.select("log_offset").distinct().count() / 5))
    workspace = Workspace(spark, "catch-up", folder)
    application = _build_application(workspace, HOPPING, max_records=max_records)
    application.run(stream_table(spark, data_dir, "transaction_log"))
    return (
        application.commits.report_table()
        .filter("record_count > 0")
        .withColumns(
            {
                col_name: F.col(col_name)[UNPARTITIONED_KEY]
                for col_name in ("first_offset", "last_offset")
            }
        )
        .withColumn(
            "stream_time", F.timestamp_micros(F.col("clock")[UNPARTITIONED_KEY])
        )
        .drop("quarantined_count", "clock")
    )


def strict_ledger_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fail the ledger on its first bad record, resume past it and return one row per record."""
    workspace = Workspace(spark, "strict-ledger", folder)
    failed_offset = None
    for stream in workspace.replay_records(data_dir, "transaction_log"):
        if failed_offset is None:
            try:
                _build_application(workspace, None, strict=True).run(stream)
                continue
            except BadRecordError as error:
                failed_offset = error.offset
        _build_application(workspace, None).run(stream)

    application = _build_application(workspace, None)
    updates_df = records.decode_records(
        application.topics.read(INVENTORY_TOPIC), records.INVENTORY_LAYOUT
    )
    replayed_df = updates_df.selectExpr(
        "log_offset",
        "'replayed' as outcome",
        "key_item_id",
        "latest_transaction.txn_state",
        "stock",
    )
    quarantined_df = (
        application.quarantine.read()
        .select("log_offset", "reason", decode_key("record_key"))
        .toDF("log_offset", "outcome", "key_item_id")
        .replace({"missing_item": "keyless", "quantity_required": "unquantified"})
    )
    offset_col = F.col("log_offset")
    failed_offset_col = F.lit(failed_offset)
    phase = (
        F.when(offset_col > failed_offset_col, "resumed")
        .when(offset_col == failed_offset_col, "failed")
        .otherwise("strict")
    )
    return replayed_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "log_offset", phase.alias("phase"), *replayed_df.columns[1:]
    )


def reprocess_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the ledger, reprocess corrected quarantine records and return one row per correction."""
    application = _build_application(Workspace(spark, "corrections", folder), None)
    application.run(stream_table(spark, data_dir, "transaction_log"))
    corrections = Corrections(application)
    corrections.apply(read_table(spark, data_dir, "record_corrections"))
    return corrections.outcomes()


def restore_fraud_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Seed a new application from the inventory feed, process the log and summarise each item."""
    workspace = Workspace(spark, "restored-application", folder)
    mirror = InventoryMirror(spark, f"{workspace.root}/mirror", twelve_hour=True)
    mirror.load(read_table(spark, data_dir, "inventory_feed"))
    _build_application(workspace, HOPPING).seed(mirror.stocks())
    for stream in workspace.replay_records(data_dir, "transaction_log"):
        application = _build_application(workspace, HOPPING)
        application.run(stream)

    summary_df = application.ledger.stock.read().selectExpr(
        "item_id", "stock as closing_stock"
    )
    summary_df = summary_df.join(mirror.stocks(), "item_id", "left").selectExpr(
        "item_id",
        "stock is not null as restored",
        "stock as opening_stock",
        "closing_stock",
    )
    topic_count_columns = (
        (INVENTORY_TOPIC, "update_count"),
        (REJECTIONS_TOPIC, "rejected_count"),
        (ALERTS_TOPIC, "alert_count"),
    )
    for topic, col_name in topic_count_columns:
        grouped_by_item = application.topics.read(topic).groupBy(
            decode_key("record_key").alias("item_id")
        )
        summary_df = summary_df.join(
            grouped_by_item.agg(F.count("*").alias(col_name)), "item_id", "left"
        )
    return summary_df.withColumns(
        {
            col_name: F.coalesce(col_name, F.lit(0))
            for col_name in ("opening_stock", *dict(topic_count_columns).values())
        }
    )


def broker_fraud_job(
    spark: SparkSession,
    data_dir: str,
    topics: Topics | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the log to a running application's input topic and return the published alerts.

    Pass ``KafkaTopics`` to run against a broker; by default the topics are folders. This query
    stops once the log is consumed. ``start_on_topics`` and the ``run`` command run indefinitely.
    """
    workspace = Workspace(spark, "topics", folder)
    topics = topics or FolderTopics(spark, workspace.inbox)
    log_df = read_table(spark, data_dir, "transaction_log")
    deduplicated_df = records.deduplicate_by_offset(log_df).withColumn(
        "sender", F.lit(workspace.root)
    )
    query = start_on_topics(
        _build_application(workspace, HOPPING, topics=topics), "200 milliseconds"
    )
    try:
        for batch_id, batch_df in enumerate(
            split_by_range(deduplicated_df, "log_offset", 2)
        ):
            topics.publish(TRANSACTIONS_TOPIC, batch_df, batch_id)
            # Wait twice: the first call can return on a poll that began before the publish.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return records.decode_records(
        topics.read(ALERTS_TOPIC), records.ALERT_LAYOUT
    ).select("log_offset", "item_id", "rejected_count", "message")


def requests_to_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from single and bulk request bodies to hopping alerts."""
    workspace = Workspace(spark, "end-to-end", folder)
    single_stream, bulk_stream = (
        stream_table(spark, data_dir, table)
        for table in ("request_bodies", "request_batches")
    )
    application = process_calls(
        merge_calls(single_stream, bulk_stream),
        workspace.output,
        workspace.progress,
        HOPPING,
    )
    return application.tracker.alerts.read()


def upsert_inventory_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the raw log and upsert the results into an inventory table with one row per item."""
    workspace = Workspace(spark, "inventory-table", folder)
    job = InventoryTableJob(
        spark, workspace.output, workspace.progress, wire_clock=LOG_CLOCK
    )
    for stream in workspace.replay_records(data_dir, "transaction_log", pieces=3):
        job.run(stream)
    return job.table.read()


def resume_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Restart a streaming ledger halfway through, processing each transaction exactly once."""
    workspace = Workspace(spark, "streaming-ledger", folder)
    for stream in workspace.replay_transactions(data_dir, pieces=2):
        job = LedgerJob(spark, workspace.output, workspace.progress)
        job.run(stream)
    return job.ledger.rows.read().select("seq", "item_id", "txn_state", "stock_after")


def stream_keyed_fold(
    spark: SparkSession, data_dir: str, capacity: int = 1000, folder: str | None = None
) -> DataFrame:
    """Run the ``keyed_fold`` rule on a stream with one restart, matching the batch result."""
    workspace = Workspace(spark, "streaming-fold", folder)
    movements_df = shelves.stock_movements(transactions(spark, data_dir))
    rule = shelves.capacity_rule(capacity)
    for stream in Replay(movements_df, "seq", workspace.inbox, pieces=2):
        job = FoldJob(
            spark, workspace.output, workspace.progress, ["item_id"], ["seq"], rule
        )
        job.run(stream)
    return shelves.capacity_summary(
        job.folded.read().withColumnRenamed("state", "shelf")
    )


def resume_fraud_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Restart the hopping alert job while windows are open, emitting each alert exactly once."""
    workspace = Workspace(spark, "streaming-alerts", folder)
    for stream in workspace.replay_transactions(data_dir, "txn_time", pieces=2):
        job = AlertJob(spark, workspace.output, workspace.progress, HOPPING)
        job.run(stream)
    return job.tracker.alerts.read().drop("message")


def tumbling_rejection_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running rejection counts per item and tumbling window, including open windows."""
    workspace = Workspace(spark, "running-counts", folder)
    job = RunningCountsJob(spark, workspace.output, workspace.progress, TUMBLING)
    for stream in workspace.replay_transactions(data_dir, "txn_time"):
        job.run(stream)
    return job.counts()


def stream_dual_window_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit tumbling and hopping alerts from one streaming ledger, closing windows by watermark."""
    workspace = Workspace(spark, "dual-windows", folder)
    job = DualWindowJob(spark, workspace.output, workspace.progress, HOPPING)
    for stream in workspace.replay_transactions(data_dir, "txn_time"):
        job.run(stream)
    return job.alerts()


def stream_early_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on a hopping window's tenth rejection instead of waiting for the window to close."""
    workspace = Workspace(spark, "early-alerts", folder)
    job = EarlyAlertJob(spark, workspace.output, workspace.progress, HOPPING)
    for stream in workspace.replay_transactions(data_dir, "txn_time", "logged_at"):
        job.run(stream)
    return job.alerts.read()


def stream_rejection_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report each session of 10 or more rejections once, regardless of its duration."""
    return _run_monitor_to_completion(spark, data_dir, RejectionSessionJob, folder)


def stream_stockout_escalations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Escalate when an item has been out of stock for an hour, even if it has no new events."""
    return _run_monitor_to_completion(spark, data_dir, StockoutEscalationJob, folder)


def _run_monitor_to_completion(
    spark: SparkSession,
    data_dir: str,
    monitor: type[RejectionSessionJob | StockoutEscalationJob],
    folder: str | None,
) -> DataFrame:
    workspace = Workspace(spark, "monitor", folder)
    job = monitor(spark, workspace.output, workspace.progress)
    for stream in workspace.replay_transactions(data_dir, "logged_at"):
        job.run(stream)
    job.finish()
    return job.standing()
