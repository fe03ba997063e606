"""Deduplicate records using high-water marks instead of a set of all processed offsets."""

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.partitions import (
    Marks,
    aggregate_by_partition,
    partition_keys,
)
from shelfwatch.operators.running import highest, with_running_aggregates
from shelfwatch.operators.segments import plan_segments
from shelfwatch.sources.batch_log import BatchMetadataLog
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.scratch import materialize


class OffsetTracker:
    """Tracks the high-water mark of ``offset_col`` per partition after each batch.

    ``read_outputs`` returns the offsets that a range of batches wrote to each of the job's outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress: str,
        read_outputs: Callable[[range], list[DataFrame]],
        offset_col: str = "log_offset",
    ):
        self.journal = BatchMetadataLog(spark, f"{progress}/offsets")
        self.stored = read_outputs
        self.position = offset_col

    def reached(self, batch_id: int) -> Marks:
        """Return each partition's high-water mark before ``batch_id``."""
        return Marks(self.journal.before(batch_id).get("highest", {}))

    def advance(self, batch_id: int, offsets: Marks) -> None:
        self.journal.record(batch_id, highest=self.reached(batch_id).raised_to(offsets))

    def ahead(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows above their partition's high-water mark or from a new partition."""
        if not (max_offsets := self.reached(batch_id)):
            return batch
        return batch.filter(
            F.isnull(max_offsets.column) | (F.col(self.position) > max_offsets.column)
        )

    def stragglers(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return out-of-order rows: those at or below the high-water mark but not yet written.

        Only batches whose high-water mark had reached these offsets are checked for duplicates.
        """
        offset = F.col(self.position)
        max_offsets = self.reached(batch_id)
        candidates = batch.filter(offset <= max_offsets.column)
        min_offsets = (
            max_offsets
            and aggregate_by_partition(candidates, {"lowest": f"min({self.position})"})[
                "lowest"
            ]
        )
        if not min_offsets:
            return batch.limit(0)

        def has_reached_min_offset(earlier_batch_id: int) -> bool:
            end_offsets = self.reached(earlier_batch_id + 1)
            return any(
                partition in end_offsets and end_offsets[partition] >= min_offset
                for partition, min_offset in min_offsets.items()
            )

        join_keys = [*partition_keys(batch), self.position]
        batches_to_scan = range(
            bisect_left(range(batch_id), True, key=has_reached_min_offset), batch_id
        )
        for output_df in self.stored(batches_to_scan):
            candidates = candidates.join(
                output_df.filter(offset >= min_offsets.column), join_keys, "anti"
            )
        return candidates.select(*batch.columns)


class ResendDeduplicator:
    """Flags duplicates that a sender republished under new offsets after a failure.

    Senders number their records and the broker preserves per-key order, so a record is a duplicate
    if its ``sender_offset`` does not exceed the previous maximum for its ``sender`` and key.
    """

    keys = ("sender", "record_key")

    def __init__(self, spark: SparkSession, progress: str):
        self.highest = KeyedTable(spark, f"{progress}/senders", self.keys)

    def mark(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Add a ``resent`` flag, which is false for records missing a sender or a key."""
        combined = records = materialize(records)
        if (
            saved_offsets := self.highest.read(before=batch_id, only=records)
        ) is not None:
            combined = combined.unionByName(saved_offsets, allowMissingColumns=True)
        grouped = combined.dropna(subset=self.keys).groupBy(*self.keys)
        self.highest.merge(
            grouped.agg(F.max("sender_offset").alias("sender_offset")), batch_id
        )
        segments = plan_segments(records, self.keys, ["log_offset"])
        return (
            with_running_aggregates(
                combined, segments, _before=highest("sender_offset", inclusive=False)
            )
            .filter("log_offset is not null")
            .selectExpr(
                *records.columns,
                "(record_key is not null and sender_offset <= _before) is true as resent",
            )
        )
