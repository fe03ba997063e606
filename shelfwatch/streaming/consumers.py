"""Streaming consumers for feeds of keyed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.strict_json import RecordSchema
from shelfwatch.functions.times import utc_date
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.operators.partitions import aggregate_by_partition, partition_keys
from shelfwatch.plans import records
from shelfwatch.plans.pause_rule import ThrottleRule
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.scratch import materialize_with_metrics
from shelfwatch.streaming.fold import StatefulFold
from shelfwatch.streaming.job import StreamJob
from shelfwatch.streaming.offsets import OffsetTracker


class FeedConsumer(StreamJob):
    """Writes each record exactly once: decoded to ``delivered``, or raw to ``quarantine``.

    Records may be duplicated or arrive out of order. With ``empty_deletes``, an empty record
    is treated as a tombstone and is also delivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        schema: RecordSchema,
        empty_deletes: bool = False,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, output, progress)
        self.layout = schema
        self.empty_deletes = empty_deletes
        self.delivered = self.output_log("delivered", partition_by)
        self.quarantine = self.output_log("quarantine")
        outputs = self.delivered, self.quarantine
        self.offsets = OffsetTracker(
            spark, progress, lambda batch_ids: [log.read(batch_ids) for log in outputs]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        out_of_order = self.offsets.stragglers(batch, batch_id)
        new_records = self.offsets.ahead(batch, batch_id).unionByName(out_of_order)
        aggregates = {"highest": "max(log_offset)"}
        decoded, metrics = materialize_with_metrics(
            records.deduplicate_and_decode(new_records, self.layout), **aggregates
        )
        valid, malformed = records.split_unreadable(decoded, self.empty_deletes)
        run_concurrently(
            self.spark,
            lambda: self.deliver(valid, batch_id),
            lambda: self.quarantine.append(malformed, batch_id),
        )
        self.offsets.advance(
            batch_id, aggregate_by_partition(decoded, aggregates, metrics)["highest"]
        )

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's new, valid records to ``delivered``."""
        self.delivered.append(df, batch_id)

    def outcomes(self) -> DataFrame:
        """Return all delivered and quarantined records with their ``status``."""
        malformed = self.quarantine.read().drop("record_key", "record_value")
        malformed = malformed.withColumnRenamed("reason", "status")
        return self.delivered.read().unionByName(malformed, allowMissingColumns=True)


class TransactionArchive(FeedConsumer):
    """Archives the raw transaction log as typed records, partitioned by arrival date."""

    def __init__(
        self, spark: SparkSession, output: str, progress: str, twelve_hour: bool = False
    ):
        schema = records.transaction_layout(twelve_hour)
        super().__init__(spark, output, progress, schema, partition_by=["log_date"])

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        super().deliver(df.withColumn("log_date", utc_date("logged_at")), batch_id)


class AlertEnricher(FeedConsumer):
    """Enriches each alert with its item's inventory row as of the time its micro-batch runs."""

    def __init__(
        self, spark: SparkSession, output: str, progress: str, inventory: KeyedTable
    ):
        super().__init__(spark, output, progress, records.ALERT_LAYOUT)
        self.inventory = inventory

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        position_cols = *partition_keys(df), "log_offset"
        alerts = df.selectExpr(
            *position_cols, "key_item_id as item_id", "rejected_count"
        )
        enriched = lookup_join(
            alerts, self.inventory.read(only=alerts), ["item_id"], "left"
        ).selectExpr(
            *alerts.columns,
            "last_offset is not null as item_known",
            "item_name",
            "stock",
            "price",
        )
        super().deliver(enriched, batch_id)


class AlertNotifier(FeedConsumer):
    """Throttles alerts to at most one notification per item every ``cooldown_seconds``.

    Alerts must arrive in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        cooldown_seconds: int = 600,
    ):
        super().__init__(spark, output, progress, records.ALERT_LAYOUT)
        rule = ThrottleRule(cooldown_seconds)
        self.pauses = StatefulFold(
            spark, f"{progress}/pauses", ["item_id"], ["log_offset"], rule
        )
        self.notifications = self.output_log("notifications")

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        def write_notifications(alerts_with_state: DataFrame) -> None:
            notifications = alerts_with_state.filter(
                "state.muted_before is not null"
            ).selectExpr(
                "log_offset",
                "item_id",
                "logged_at as notified_at",
                "rejected_count",
                "state.muted_before",
            )
            self.notifications.append(notifications, batch_id)

        alerts = df.filter("key_item_id is not null").selectExpr(
            "log_offset", "key_item_id as item_id", "logged_at", "rejected_count"
        )
        run_concurrently(
            self.spark,
            lambda: self.delivered.append(df, batch_id),
            lambda: self.pauses.extend(alerts, batch_id, write_notifications),
        )
