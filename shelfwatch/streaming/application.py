"""End-to-end pipeline from the raw transaction log to inventory updates, rejections and alerts.

Output directory layout::

    ledger/       all processed transactions, as typed rows
    alerts/       all alerts with their windows, as typed rows
    quarantine/   unprocessable records, with their raw bytes and the reason
    topics/       the three output feeds, unless they are published to a broker
"""

import logging
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.times import WireClock, instant
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.partitions import Marks, partition_keys
from shelfwatch.operators.windows import WindowRule
from shelfwatch.plans import ledger, records
from shelfwatch.sources.batch_log import stream_folder
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.scratch import materialize, scratch_scope
from shelfwatch.sources.tables import RECORD_SCHEMA
from shelfwatch.sources.topics import (
    ALERTS_TOPIC,
    INVENTORY_TOPIC,
    REJECTIONS_TOPIC,
    TRANSACTIONS_TOPIC,
    FolderTopics,
    Topics,
)
from shelfwatch.streaming.admission import BadRecordError, RecordValidator
from shelfwatch.streaming.commits import (
    CommitLog,
    CommitRange,
    split_into_commit_ranges,
)
from shelfwatch.streaming.job import Consumer, StreamJob
from shelfwatch.streaming.ledger import (
    Intake,
    PersistentLedger,
    TimedBatch,
    TimedLedger,
)
from shelfwatch.streaming.windows import AlertTracker

logger = logging.getLogger(__name__)

_REPORT_LOG_FORMAT = (
    "commit %(commit_no)d: %(record_count)d records up to %(last_offset)s, %(backlog)d waiting; "
    "%(update_count)d updates, %(rejected_count)d rejections (%(late_count)d late), "
    "%(alert_count)d alerts, %(quarantined_count)d quarantined; clock %(clock)s"
)
_EMPTY_READ_METRICS = {
    "first_offset": {},
    "last_offset": {},
    **dict.fromkeys(
        ("record_count", "backlog", "unreadable_count", "skipped_count"), 0
    ),
    "quarantined_count": 0,
}


class Application(StreamJob):
    """Processes a stream of keyed Transaction records and publishes the results.

    Stock is tracked by record key, regardless of the ``itemId`` in the value. If records have a
    ``log_partition``, offsets and stream time are tracked per partition. Redeliveries are dropped.
    A record that arrives after a batch with higher offsets can no longer be processed in order
    and is quarantined. Without a ``rule``, event time is ignored and no alerts are raised.

    Each commit processes at most ``max_records`` records, so a backlog is published incrementally.
    Metrics and alerts are logged per commit. In ``strict`` mode, the application commits everything
    before the first invalid record and then fails; otherwise it quarantines it and continues.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint_dir: str,
        rule: WindowRule | None = None,
        topics: Topics | None = None,
        *,
        wire_clock: WireClock = WireClock.FULL_DAY,
        max_records: int | None = None,
        strict: bool = False,
    ):
        if max_records is not None and max_records < 1:
            raise ValueError("a commit must be allowed at least one record")
        super().__init__(spark, output, checkpoint_dir)
        self.topics = topics or FolderTopics(spark, f"{output}/topics")
        self.wire_clock = wire_clock
        self.max_records = max_records
        self.strict = strict
        self.tracker = (
            AlertTracker(spark, output, checkpoint_dir, rule) if rule else None
        )
        self.ledger = (
            TimedLedger(spark, output, checkpoint_dir, self._raise_alerts)
            if rule
            else PersistentLedger(spark, output, checkpoint_dir)
        )
        schema = records.transaction_layout(wire_clock.reads_twelve_hour)
        self.gate = RecordValidator(spark, output, checkpoint_dir, schema, self.ledger)
        self.quarantine = self.gate.quarantine
        self.commits = CommitLog(spark, checkpoint_dir)
        self._halted_by: BadRecordError | None = None

    def updates_passed(self) -> int:
        """Return the total number of inventory updates published across all runs."""
        return self.commits.reports.latest().get("total_updates", 0)

    def has_state(self) -> bool:
        """Return whether the application has been seeded or has started a commit."""
        return self.ledger.stock.is_seeded() or self.commits.extent(0) is not None

    def seed(self, stock_df: DataFrame) -> None:
        """Initialize a new application from ``item_id`` and ``stock`` rows without publishing.

        For a partitioned topic, each row must also include the item's ``log_partition``.
        """
        if self.has_state():
            raise ValueError(
                f"{self.progress} holds saved stock, which seeding would overwrite"
            )
        self.ledger.seed(stock_df.select(*partition_keys(stock_df), "item_id", "stock"))

    def run(self, stream: DataFrame) -> None:
        """Process all available records and stop. May raise ``BadRecordError`` in strict mode."""
        self._halted_by = None
        try:
            super().run(stream)
        except StreamingQueryException:
            if self._halted_by:
                raise self._halted_by from None
            raise

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.max_records:
            # Range-partition the backlog so it is scanned roughly once across all commits.
            batch_df = materialize(
                batch_df.repartitionByRange(*partition_keys(batch_df), "log_offset")
            )
        pending_ranges, is_first = None, True
        for commit_id in count(self.commits.first_of(batch_id)):
            if (commit_range := self.commits.extent(commit_id)) is None:
                pending_ranges = pending_ranges or self._extents(
                    batch_df, batch_id, commit_id
                )
                commit_range = self.commits.begin(commit_id, next(pending_ranges))
            if not self.commits.reports.has(commit_id):
                if commit_range.batch_id != batch_id:
                    raise ValueError(
                        "corrections were interrupted; apply them again first"
                    )
                with scratch_scope():
                    self._commit(batch_df, commit_id, commit_range, is_first)
            if commit_range.batch_id == batch_id:
                if not commit_range.backlog:
                    return
                is_first = False

    def book_corrections(self, corrections: Intake, commit_id: int) -> None:
        """Process and publish transactions that are not in the log as a separate commit.

        They get the next positions in the ledger and feeds, shifting later records by their count.
        """
        self.gate.pass_over(commit_id)
        self.ledger.extend(corrections, commit_id, *self.consumers(commit_id))
        self._report(
            commit_id,
            {**_EMPTY_READ_METRICS, "shift": self.shift(commit_id) + corrections.count},
        )

    def shift(self, commit_id: int) -> int:
        """Return the number of corrections applied by earlier commits."""
        return self.commits.reports.before(commit_id).get("shift", 0)

    def consumers(self, commit_id: int) -> Sequence[Consumer]:
        """Return the callbacks that consume a commit's ledger rows."""

        def publish(topic: str, df: DataFrame, schema: records.RecordSchema) -> None:
            twelve_hour = self.wire_clock.writes_twelve_hour
            encoded_df = records.encode_records(
                df, schema, _position_columns(df), "key", twelve_hour
            )
            self.topics.publish(topic, encoded_df, commit_id)

        def publish_updates(ledger_df: DataFrame) -> None:
            updates = ledger.inventory_updates(
                _to_output_rows(ledger_df), "key", *_position_columns(ledger_df)
            )
            publish(INVENTORY_TOPIC, updates, records.INVENTORY_LAYOUT)

        def publish_rejections(ledger_df: DataFrame) -> None:
            publish(
                REJECTIONS_TOPIC,
                ledger.rejections(_to_output_rows(ledger_df)),
                records.TRANSACTION_LAYOUT,
            )

        return [publish_updates, publish_rejections]

    def _extents(
        self, batch_df: DataFrame, batch_id: int, commit_id: int
    ) -> Iterator[CommitRange]:
        pending_df = self.gate.offsets.ahead(batch_df, commit_id)
        errors = self.gate.first_faults(pending_df) if self.strict else []
        stop_offsets = Marks({error.partition: error.offset for error in errors})
        yield from split_into_commit_ranges(
            pending_df, batch_id, self.max_records, stop_offsets
        )
        # A backlog remains after the last commit range only if there was an invalid record.
        self._halted_by = errors[0]
        raise self._halted_by

    def _commit(
        self,
        batch_df: DataFrame,
        commit_id: int,
        commit_range: CommitRange,
        is_first: bool,
    ) -> None:
        prev_report = self.commits.reports.before(commit_id)
        if prev_report and prev_report["windowed"] != bool(self.tracker):
            raise ValueError(
                "windows cannot be turned on or off in a job that has already run"
            )
        decoded = self.gate.decode(
            commit_range.select(self.gate.offsets.ahead(batch_df, commit_id)), commit_id
        )
        offset_shift = prev_report.get("shift", 0)
        quarantined_count, _ = run_concurrently(
            self.spark,
            lambda: self.gate.set_aside(
                decoded, commit_id, batch_df if is_first else None
            ),
            lambda: self.ledger.extend(
                decoded.intake(offset_shift), commit_id, *self.consumers(commit_id)
            ),
        )
        record_count, unreadable_count = (
            sum(decoded.measured[name].values())
            for name in ("record_count", "unreadable_count")
        )
        read_metrics = {
            "first_offset": decoded.measured["first_offset"],
            "last_offset": decoded.measured["last_offset"],
            "record_count": record_count,
            "backlog": commit_range.backlog,
            "unreadable_count": unreadable_count,
            "skipped_count": record_count
            - unreadable_count
            - self.ledger.rows.figures(commit_id)["row_count"],
            "quarantined_count": quarantined_count,
            "shift": offset_shift,
        }
        self._report(commit_id, read_metrics)

    def _report(self, commit_id: int, read_metrics: dict) -> None:
        """Finalize a commit by saving its input and output metrics."""
        prev_report = self.commits.reports.before(commit_id)
        ledger_metrics = self.ledger.rows.figures(commit_id)
        window_metrics = {"late_count": 0, "alert_count": 0, "clock": {}}
        if self.tracker:
            window_metrics = {
                **self.tracker.figures(commit_id),
                "clock": self.ledger.clock(commit_id + 1),
            }
        report = {
            "commit_no": commit_id + 1,
            **read_metrics,
            "update_count": ledger_metrics["row_count"],
            "rejected_count": ledger_metrics["rejected_count"],
            **window_metrics,
            "windowed": bool(self.tracker),
            "total_updates": prev_report.get("total_updates", 0)
            + ledger_metrics["row_count"],
            "total_alerts": prev_report.get("total_alerts", 0)
            + window_metrics["alert_count"],
        }
        self.commits.reports.record(commit_id, **report)
        logger.info(_REPORT_LOG_FORMAT, report)

    def _raise_alerts(self, batch: TimedBatch) -> None:
        """Publish alerts with unique offsets to distinguish identical alerts from redeliveries."""
        commit_id = batch.batch_id
        alerts = self.tracker.update(batch)
        start_offset = self.commits.reports.before(commit_id).get("total_alerts", 0)
        alert_count = self.tracker.figures(commit_id)["alert_count"]
        order_by = ["window_end", "item_id", *partition_keys(alerts)]
        numbered_df, _ = number_rows(
            alerts, order_by, "log_offset", start_offset, alert_count
        )
        logged_at = instant(self.ledger.rows.figures(commit_id)["last_arrival"]).alias(
            "logged_at"
        )
        encoded_df = records.encode_records(
            numbered_df, records.ALERT_LAYOUT, ["log_offset", logged_at]
        )
        self.topics.publish(ALERTS_TOPIC, encoded_df, commit_id)
        if alert_count and logger.isEnabledFor(logging.INFO):
            for alert in alerts.select("message").toLocalIterator():
                logger.info("commit %d: %s", commit_id + 1, alert.message)


def _position_columns(df: DataFrame) -> list[str]:
    return [*partition_keys(df), "log_offset", "logged_at"]


def _to_output_rows(ledger_df: DataFrame) -> DataFrame:
    """Return ledger rows with the record ``key``, the output offset and the payload's item ID."""
    return (
        ledger_df.drop("log_offset")
        .withColumnRenamed("item_id", "key")
        .withColumnsRenamed({"stated_item_id": "item_id", "seq": "log_offset"})
    )


class InventoryTableJob(Application):
    """Upserts each item's current inventory into a table instead of publishing feeds."""

    def __init__(
        self, spark: SparkSession, output: str, checkpoint_dir: str, **options
    ):
        super().__init__(spark, output, checkpoint_dir, **options)
        self.table = KeyedTable(
            spark, f"{output}/inventory", ["item_id"], version="last_offset"
        )

    def consumers(self, commit_id: int) -> Sequence[Consumer]:
        def upsert(ledger_df: DataFrame) -> None:
            updates = ledger_df.selectExpr(
                "item_id",
                "item_name",
                "stock_after as stock",
                "price",
                "txn_time as last_update",
                "txn_state as last_state",
                "seq as last_offset",
            )
            self.table.merge(updates, commit_id)

        return [upsert]


def run_application(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint_dir: str,
    rule: WindowRule | None = None,
    **options,
) -> Application:
    """Process the records that have arrived in ``source_dir`` since the last run.

    ``options`` are passed to ``Application``: ``wire_clock``, ``max_records`` and ``strict``.
    """
    application = Application(spark, output, checkpoint_dir, rule, **options)
    application.run(stream_folder(spark, source_dir, RECORD_SCHEMA))
    return application


def start_on_topics(
    application: Application, trigger_interval: str | None
) -> StreamingQuery:
    """Consume the application's transactions topic, indefinitely if ``trigger_interval`` is set."""
    return application.start(
        application.topics.subscribe(TRANSACTIONS_TOPIC), trigger_interval
    )
