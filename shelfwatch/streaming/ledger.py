"""Build the ledger incrementally, persisting per-item stock and stream time across batches.

State is kept in tables instead of Spark's per-key state store. Each batch can then use the same
fold as a full-history run, which splits hot keys, and all items share one exact stream time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.partitions import (
    Marks,
    aggregate_by_partition,
    partition_keys,
)
from shelfwatch.plans import event_time, ledger
from shelfwatch.sources.batch_log import BatchLog, BatchMetadataLog
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.scratch import materialize
from shelfwatch.streaming.job import Consumer, StreamJob
from shelfwatch.streaming.offsets import OffsetTracker

_CLOCK_METRICS = {
    "clock": f"unix_micros(max(if({ledger.IS_REJECTED}, window_time, null)))"
}


@dataclass(frozen=True)
class Intake:
    """A batch's new transactions and the metrics collected while validating them."""

    transactions: DataFrame
    count: int
    all_timed: bool
    highest_time: Marks

    @staticmethod
    def aggregates(timed: bool, admitted: str = "true") -> dict[str, str]:
        """Return SQL metric expressions; the ``admitted`` predicate identifies transaction rows."""
        time_expr = "txn_time" if timed else "timestamp(null)"
        return {
            "admitted": f"count_if({admitted})",
            "timeless": f"count_if(({admitted}) and {time_expr} is null)",
            "highest_time": f"unix_micros(max({time_expr}))",
        }

    @classmethod
    def of(cls, transactions: DataFrame, metrics: Mapping[str, Marks]) -> "Intake":
        count, null_time_count = (
            sum(metrics[name].values()) for name in ("admitted", "timeless")
        )
        return cls(transactions, count, not null_time_count, metrics["highest_time"])


class PersistentLedger:
    """Appends ledger rows to ``<output>/ledger`` and saves stock levels under ``progress``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.rows = BatchLog(spark, f"{output}/ledger", partition_by)
        self.stock = KeyedTable(spark, f"{progress}/stock", ["item_id"])

    def seed(self, initial_stock: DataFrame) -> None:
        """Set the first batch's opening stock from rows of ``item_id`` and ``stock``."""
        self.stock.seed(initial_stock)

    def extend(self, intake: Intake, batch_id: int, *consumers: Consumer) -> None:
        """Compute and store a batch's ledger rows once, then run all consumers concurrently."""
        transactions = intake.transactions
        opening_stock = self.stock.read(before=batch_id, only=transactions)
        ledger_df = ledger.decide(
            transactions,
            ledger.plan_item_segments(transactions, intake.count),
            opening_stock,
        )
        self._store(ledger_df, batch_id, *consumers)

    def _store(self, ledger_df: DataFrame, batch_id: int, *consumers: Consumer) -> None:
        metric_exprs = {
            "row_count": "count(*)",
            "rejected_count": f"count_if({ledger.IS_REJECTED})",
        }
        state_aggregates = [F.max_by("stock_after", "seq").alias("stock")]
        if "logged_at" in ledger_df.columns:
            metric_exprs["last_arrival"] = "unix_micros(max(logged_at))"
        if "window_time" in ledger_df.columns:
            metric_exprs |= _CLOCK_METRICS
            state_aggregates.append(F.max("window_time").alias("window_time"))
        stored = self.rows.append(ledger_df, batch_id, **metric_exprs)
        closing_stock = stored.groupBy(*partition_keys(stored), "item_id").agg(
            *state_aggregates
        )
        run_concurrently(
            self.spark,
            lambda: self.stock.merge(closing_stock, batch_id),
            *(partial(consumer, stored) for consumer in consumers),
        )


@dataclass(frozen=True)
class TimedBatch:
    """A batch's timestamped rejections and its final stream time in epoch microseconds."""

    batch_id: int
    rejections: DataFrame
    clock: Marks


class TimedLedger(PersistentLedger):
    """A persistent ledger that assigns event times and tracks the stream time that closes windows.

    ``on_rejections`` runs concurrently with each batch's consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        on_rejections: Callable[[TimedBatch], object] | None = None,
    ):
        super().__init__(spark, output, progress)
        self.on_rejections = on_rejections
        self.clocks = BatchMetadataLog(spark, f"{progress}/clocks")

    def seed(self, initial_stock: DataFrame) -> None:
        super().seed(
            initial_stock.withColumn("window_time", F.lit(None).cast("timestamp"))
        )

    def highest_time(self, batch_id: int) -> Marks:
        """Return the maximum ``txn_time`` before ``batch_id``, in epoch microseconds."""
        return Marks(self.clocks.before(batch_id).get("highest_time", {}))

    def clock(self, batch_id: int) -> Marks:
        """Return the stream time at the start of ``batch_id``."""
        return Marks(self.clocks.before(batch_id).get("clock", {}))

    def extend(self, intake: Intake, batch_id: int, *consumers: Consumer) -> None:
        prev_max_time = self.highest_time(batch_id)
        prev_stream_time = self.clock(batch_id)
        transactions = intake.transactions
        batch_stats = (intake.count, intake.all_timed)
        (timed_df, log_segments, item_segments), opening_stock = run_concurrently(
            self.spark,
            lambda: event_time.prepare_timed_transactions(
                transactions, prev_max_time.instant, batch_stats
            ),
            lambda: self.stock.read(before=batch_id, only=transactions),
        )

        def advance_stream_time(ledger_df: DataFrame) -> None:
            metrics = aggregate_by_partition(
                ledger_df, _CLOCK_METRICS, self.rows.figures(batch_id)
            )
            stream_time = prev_stream_time.raised_to(metrics["clock"])
            if self.on_rejections:
                rejected = ledger.rejections(ledger_df).filter(
                    "window_time is not null"
                )
                timed_rejections = event_time.with_stream_time(
                    rejected, log_segments, prev_stream_time.instant
                )
                self.on_rejections(TimedBatch(batch_id, timed_rejections, stream_time))
            max_time = prev_max_time.raised_to(intake.highest_time)
            self.clocks.record(batch_id, highest_time=max_time, clock=stream_time)

        self._store(
            ledger.decide(timed_df, item_segments, opening_stock),
            batch_id,
            advance_stream_time,
            *consumers,
        )


class TransactionValidator:
    """Deduplicates and validates typed transactions so that each reaches the ledger at most once.

    Redelivered rows are dropped. Invalid rows go to ``quarantine``, as do out-of-order rows,
    which arrive after a batch with a higher ``seq`` and can no longer be applied in sequence.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        persistent_ledger: PersistentLedger,
    ):
        self.quarantine = BatchLog(spark, f"{output}/quarantine")
        outputs = persistent_ledger.rows, self.quarantine
        self.positions = OffsetTracker(
            spark,
            progress,
            lambda batch_ids: [log.read(batch_ids) for log in outputs],
            "seq",
        )

    def admit(
        self, batch: DataFrame, batch_id: int, on_intake: Callable[[Intake], object]
    ) -> None:
        new_records = self.positions.ahead(batch, batch_id)

        def process_new_records() -> Marks:
            seq_aggregates = {
                "last": "max(seq)",
                "copies": "count(*) - count(distinct seq)",
            }
            metrics = aggregate_by_partition(
                new_records,
                seq_aggregates | Intake.aggregates("txn_time" in new_records.columns),
            )
            deduplicated = (
                materialize(new_records.distinct())
                if any(metrics["copies"].values())
                else new_records
            )
            on_intake(Intake.of(deduplicated, metrics))
            return metrics["last"]

        def write_quarantine() -> None:
            out_of_order = self.positions.stragglers(batch, batch_id)
            with_reason = out_of_order.withColumn("reason", F.lit("out_of_order"))
            self.quarantine.append(
                ledger.filter_invalid_transactions(new_records)
                .union(with_reason)
                .distinct(),
                batch_id,
            )

        max_seqs, _ = run_concurrently(
            batch.sparkSession, process_new_records, write_quarantine
        )
        self.positions.advance(batch_id, max_seqs)


class LedgerJob(StreamJob):
    """Builds a ledger from typed transactions, which should arrive in ``seq`` order across batches.

    Each row is written exactly once, to either ``ledger`` or ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        persistent_ledger: PersistentLedger | None = None,
    ):
        super().__init__(spark, output, progress)
        self.ledger = persistent_ledger or PersistentLedger(spark, output, progress)
        self.gate = TransactionValidator(spark, output, progress, self.ledger)
        self.quarantine = self.gate.quarantine

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.gate.admit(batch, batch_id, lambda intake: self.decide(intake, batch_id))

    def decide(self, intake: Intake, batch_id: int) -> None:
        """Apply a batch to the ledger. Override to add consumers of the resulting ledger rows."""
        self.ledger.extend(intake, batch_id)
