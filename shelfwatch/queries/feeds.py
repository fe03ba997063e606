"""Queries that consume, mirror and audit logs and feeds of keyed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.strict_json import RecordSchema
from shelfwatch.jobs.inventory_mirror import InventoryMirror
from shelfwatch.operators.windows import HOPPING
from shelfwatch.plans import alerts, feed_quality, records
from shelfwatch.queries.ingestion import TRANSACTION_FIELDS
from shelfwatch.queries.workspace import Workspace
from shelfwatch.sources.replay import split_by_range
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.tables import read_table, stream_table
from shelfwatch.streaming.consumers import (
    AlertEnricher,
    AlertNotifier,
    FeedConsumer,
    TransactionArchive,
)

_ENVELOPE_COLUMNS = ("log_offset", "status", "key_item_id")


def _consume(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    layout: RecordSchema,
    folder: str | None,
) -> DataFrame:
    workspace = Workspace(spark, feed, folder)
    allow_tombstones = feed == "inventory_feed"
    consumer = FeedConsumer(
        spark, workspace.output, workspace.progress, layout, allow_tombstones
    )
    consumer.run(stream_table(spark, data_dir, feed))
    return consumer.outcomes()


def _decode(
    spark: SparkSession, data_dir: str, feed: str, layout: RecordSchema
) -> DataFrame:
    return records.deduplicate_and_decode(read_table(spark, data_dir, feed), layout)


def _read_repaired_log(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded_df = _decode(
        spark, data_dir, "transaction_log", records.TRANSACTION_LAYOUT_12H
    )
    return feed_quality.with_repaired_time(decoded_df.filter("status = 'ok'"))


def consume_inventory_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Consume inventory updates as one typed row per offset, including the nested transaction."""
    updates_df = _consume(
        spark, data_dir, "inventory_feed", records.INVENTORY_LAYOUT_12H, folder
    )
    return updates_df.selectExpr(
        *_ENVELOPE_COLUMNS,
        "item_id",
        "item_name",
        "stock",
        "price",
        "last_update",
        "latest_transaction.request_type",
        "latest_transaction.quantity as txn_quantity",
        "latest_transaction.txn_state",
    )


def consume_rejected_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Consume rejections as one typed row per offset."""
    rejections_df = _consume(
        spark, data_dir, "rejected_feed", records.TRANSACTION_LAYOUT_12H, folder
    )
    return rejections_df.select(*_ENVELOPE_COLUMNS, *TRANSACTION_FIELDS)


def consume_alert_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Consume alerts as one typed row per offset, keeping identical alerts at different offsets."""
    alerts_df = _consume(spark, data_dir, "alert_feed", records.ALERT_LAYOUT, folder)
    return alerts_df.select(*_ENVELOPE_COLUMNS, "item_id", "rejected_count", "message")


def archive_transaction_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the raw log as typed rows by date, and summarise it per day and request type."""
    workspace = Workspace(spark, "archive", folder)
    archive = TransactionArchive(
        spark, workspace.output, workspace.progress, twelve_hour=True
    )
    for stream in workspace.replay_records(data_dir, "transaction_log"):
        archive.run(stream)
    return (
        archive.delivered.read()
        .fillna({"request_type": "NONE", "quantity": 0})
        .groupBy("log_date", "request_type")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("key_item_id").alias("item_count"),
            F.sum("quantity").alias("units"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def merge_inventory_feed(
    spark: SparkSession, data_dir: str, loads: int = 3, folder: str | None = None
) -> DataFrame:
    """Apply the inventory feed's upserts and deletes to a mirror table in incremental loads."""
    mirror = InventoryMirror(
        spark, Workspace(spark, "mirror", folder).output, twelve_hour=True
    )
    feed_df = read_table(spark, data_dir, "inventory_feed")
    for batch_df in split_by_range(feed_df, "log_offset", loads):
        mirror.load(batch_df)
    return mirror.table.read()


def stream_alert_enrichment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich each incoming alert with the item's current name, stock and price."""
    workspace = Workspace(spark, "enrichment", folder)
    mirror = InventoryMirror(spark, f"{workspace.root}/mirror", twelve_hour=True)
    mirror.load(read_table(spark, data_dir, "inventory_feed"))
    enricher = AlertEnricher(spark, workspace.output, workspace.progress, mirror.table)
    enricher.run(stream_table(spark, data_dir, "alert_feed"))
    return enricher.delivered.read()


def stream_alert_notifications(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Throttle the alert feed to at most one notification per item every ten minutes."""
    workspace = Workspace(spark, "notifications", folder)
    notifier = AlertNotifier(spark, workspace.output, workspace.progress)
    for stream in workspace.replay_records(data_dir, "alert_feed"):
        notifier.run(stream)
    return notifier.notifications.read()


def audit_inventory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published update against the previous one for lost updates or wrong decisions."""
    updates_df = _decode(
        spark, data_dir, "inventory_feed", records.INVENTORY_LAYOUT_12H
    )
    return feed_quality.find_inconsistent_updates(updates_df)


def repair_wire_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use arrival times to recover the PM timestamps lost in the 12-hour wire format."""
    return _read_repaired_log(spark, data_dir).selectExpr(
        "log_offset", "txn_time as wire_time", "repaired_time", "repair_kind"
    )


def repaired_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hopping alerts from the raw log, repairing PM timestamps so they don't look late."""
    history_df = _read_repaired_log(spark, data_dir).selectExpr(
        "log_offset as seq",
        "key_item_id as item_id",
        "request_type",
        "quantity",
        "txn_state",
        "repaired_time as txn_time",
    )
    return alerts.fraud_alerts(materialize(history_df), HOPPING)


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, malformed, miskeyed, untimestamped and out-of-order records per day."""
    log_df = read_table(spark, data_dir, "transaction_log")
    return feed_quality.daily_log_quality(log_df, records.TRANSACTION_LAYOUT_12H)
