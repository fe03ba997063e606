"""Validate raw transaction log records and route them to the ledger or to quarantine."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.strict_json import RecordSchema
from shelfwatch.operators.partitions import (
    PARTITION_COL,
    UNPARTITIONED_KEY,
    Marks,
    aggregate_by_partition,
    partition_keys,
)
from shelfwatch.plans import ledger, records
from shelfwatch.sources.batch_log import BatchLog
from shelfwatch.sources.scratch import materialize_with_metrics
from shelfwatch.streaming.ledger import Intake, PersistentLedger, TimedLedger
from shelfwatch.streaming.offsets import OffsetTracker, ResendDeduplicator

QUARANTINE_REASON_SQL = f"""case when status != 'ok' then status
                   when key_item_id is null then 'missing_item'
                   when {ledger.IS_MISSING_QUANTITY} then 'quantity_required' end"""

# Reasons that make a record invalid. A missing key only means the record belongs to no item.
BAD_RECORD_REASONS = ("bad_key", "empty", "malformed", "quantity_required")

# Keep parseable records that the ledger will skip, since their timestamps fill in missing ones.
_IS_ADMITTED = "reason is null or txn_time is not null"


class BadRecordError(ValueError):
    """Raised when a job in strict mode encounters an invalid record."""

    def __init__(self, partition: str, offset: int, reason: str):
        self.partition = partition
        self.offset = offset
        self.outcome = "unquantified" if reason == "quantity_required" else reason
        partition_suffix = (
            "" if partition == UNPARTITIONED_KEY else f" of partition {partition}"
        )
        super().__init__(
            f"the record at offset {offset}{partition_suffix} is {self.outcome}"
        )


@dataclass(frozen=True)
class DecodedBatch:
    """A commit's decoded records and their metrics. Records to quarantine have a ``reason``."""

    records: DataFrame
    measured: dict[str, Marks]

    def intake(self, offset_shift: int) -> Intake:
        """Build the ledger input, with ``seq`` set to the log offset plus ``offset_shift``."""
        admitted_df = self.records.filter(_IS_ADMITTED).withColumn(
            "seq", F.col("log_offset") + offset_shift
        )
        return Intake.of(to_transactions(admitted_df), self.measured)


def to_transactions(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded records with a ``seq`` to transactions, using the key as the item ID."""
    position_columns = *partition_keys(decoded_df), "seq", "log_offset", "logged_at"
    return (
        decoded_df.select(
            "key_item_id", *position_columns, *records.TRANSACTION_COLUMNS
        )
        .withColumnRenamed("item_id", "stated_item_id")
        .withColumnRenamed("key_item_id", "item_id")
    )


class RecordValidator:
    """Deduplicates by partition and offset, decodes, and quarantines unprocessable records."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint_dir: str,
        schema: RecordSchema,
        ledger_store: PersistentLedger,
    ):
        self.layout = schema
        self.ledger = ledger_store
        self.quarantine = BatchLog(spark, f"{output}/quarantine")
        output_logs = ledger_store.rows, self.quarantine
        self.offsets = OffsetTracker(
            spark,
            checkpoint_dir,
            lambda commit_ids: [log.read(commit_ids) for log in output_logs],
        )
        self.resends = ResendDeduplicator(spark, checkpoint_dir)

    def first_faults(self, pending_df: DataFrame) -> list[BadRecordError]:
        """Return an error for the first invalid record, if any, in each partition."""
        keys = partition_keys(pending_df)
        first_errors_df = (
            records.decode_records(pending_df, self.layout)
            .withColumn("reason", F.expr(QUARANTINE_REASON_SQL))
            .filter(F.col("reason").isin(*BAD_RECORD_REASONS))
            .groupBy(*keys)
            .agg(F.min(F.struct("log_offset", "reason")).alias("first"))
            .dropna()
        )
        return [
            BadRecordError(
                str(row[PARTITION_COL]) if keys else UNPARTITIONED_KEY, *row.first
            )
            for row in sorted(first_errors_df.collect())
        ]

    def decode(self, pending_df: DataFrame, commit_id: int) -> DecodedBatch:
        """Decode records past the committed offsets and advance those offsets."""
        deduped_df = records.deduplicate_by_offset(pending_df)
        reason = F.expr(QUARANTINE_REASON_SQL)
        if "sender" in pending_df.columns:
            deduped_df = self.resends.mark(pending_df.distinct(), commit_id)
            reason = F.when(F.col("resent"), "resent").otherwise(reason)
        metric_exprs = {
            "first_offset": "min(log_offset)",
            "last_offset": "max(log_offset)",
            "first_timed": "min(if(txn_time is null, null, log_offset))",
            "record_count": "count(*)",
            "unreadable_count": "count_if(status != 'ok')",
            **Intake.aggregates(timed=True, admitted=_IS_ADMITTED),
        }
        retained_value_sql = (
            "if(reason is null and txn_time is not null, null, record_value)"
        )
        decoded_df, observed_metrics = materialize_with_metrics(
            records.decode_records(deduped_df, self.layout)
            .withColumn("reason", reason)
            .withColumn("txn_time", F.expr("if(reason = 'resent', null, txn_time)"))
            .withColumn("record_value", F.expr(retained_value_sql)),
            **metric_exprs,
        )
        partition_metrics = aggregate_by_partition(
            decoded_df, metric_exprs, observed_metrics
        )
        self.offsets.advance(commit_id, partition_metrics["last_offset"])
        if isinstance(self.ledger, TimedLedger):
            # Missing timestamps cannot be filled until a record with a timestamp has been seen.
            time_seen_in_batch = (
                F.col("log_offset") >= partition_metrics["first_timed"].column
            )
            has_time = (
                F.isnotnull(self.ledger.highest_time(commit_id).column)
                | time_seen_in_batch
            )
            missing_time_reason = F.when(has_time, None).otherwise("missing_time")
            decoded_df = decoded_df.withColumn(
                "reason", F.coalesce("reason", missing_time_reason)
            )
        return DecodedBatch(decoded_df, partition_metrics)

    def set_aside(
        self, decoded: DecodedBatch, commit_id: int, batch_df: DataFrame | None
    ) -> int:
        """Quarantine flagged records and out-of-order ones from ``batch_df``; return the count."""
        columns = records.record_columns(decoded.records)
        quarantine_df = decoded.records.filter("reason is not null").select(
            *columns, "reason"
        )
        if batch_df is not None:
            out_of_order_df = records.deduplicate_by_offset(
                self.offsets.stragglers(batch_df, commit_id)
            )
            quarantine_df = quarantine_df.unionByName(
                out_of_order_df.withColumn("reason", F.lit("out_of_order"))
            )
        self.quarantine.append(quarantine_df, commit_id, row_count="count(*)")
        return self.quarantine.figures(commit_id)["row_count"]

    def pass_over(self, commit_id: int) -> None:
        """Record a commit that consumes no records from the log."""
        self.quarantine.append(
            self.quarantine.read([commit_id - 1]).limit(0), commit_id
        )
        self.offsets.advance(commit_id, Marks())
