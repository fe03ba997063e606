"""Split a micro-batch into commits that are processed, published and checkpointed sequentially.

Source rate limits count files or approximate offsets, and files may not be in offset order.
The limit is therefore applied here, directly to the offsets, and each commit's range is logged
before it writes any output. A restart replays exactly that range, even if the limit has changed.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import count, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.partitions import (
    PARTITION_COL,
    UNPARTITIONED_KEY,
    Marks,
    aggregate_by_partition,
    partition_keys,
)
from shelfwatch.sources.batch_log import BatchMetadataLog
from shelfwatch.sources.scratch import materialize_with_metrics

REPORT_SCHEMA = """
    commit_no bigint, first_offset map<string, bigint>, last_offset map<string, bigint>,
    record_count bigint, backlog bigint, unreadable_count bigint, skipped_count bigint,
    update_count bigint, rejected_count bigint, late_count bigint, alert_count bigint,
    quarantined_count bigint, clock map<string, bigint>
"""


@dataclass(frozen=True)
class CommitRange:
    """The new records in a commit: those up to and including ``until``, or all if it is None.

    ``backlog`` counts the micro-batch's records still pending afterwards. Correction commits
    have no ``batch_id``.
    """

    batch_id: int | None
    until: dict[str, int] | None = None
    backlog: int = 0

    def select(self, new_records: DataFrame) -> DataFrame:
        if self.until is None:
            return new_records
        return new_records.filter(F.col("log_offset") <= Marks(self.until).column)


class CommitLog:
    """Stores the range of each started commit and the report of each completed commit."""

    def __init__(self, spark: SparkSession, progress: str):
        self._firsts = BatchMetadataLog(spark, f"{progress}/first_commits")
        self._extents = BatchMetadataLog(spark, f"{progress}/extents")
        self.reports = BatchMetadataLog(spark, f"{progress}/reports")

    def first_of(self, batch_id: int) -> int:
        """Record and return the first commit number of a micro-batch."""
        previous_first = self._firsts.before(batch_id).get("commit", 0)
        first_incomplete = next(
            commit_no
            for commit_no in count(previous_first)
            if not self.reports.has(commit_no)
        )
        self._firsts.record(batch_id, commit=first_incomplete)
        return self._firsts.read(batch_id)["commit"]

    def extent(self, commit_no: int) -> CommitRange | None:
        return (
            CommitRange(**self._extents.read(commit_no))
            if self._extents.has(commit_no)
            else None
        )

    def begin(self, commit_no: int, commit_range: CommitRange) -> CommitRange:
        self._extents.record(commit_no, **asdict(commit_range))
        return commit_range

    def report_table(self) -> DataFrame:
        """Return one row per completed commit, with offsets and stream time keyed by partition."""
        return self.reports.table(REPORT_SCHEMA)


def split_into_commit_ranges(
    new_records: DataFrame, batch_id: int, max_records: int | None, stop_offsets: Marks
) -> Iterator[CommitRange]:
    """Yield ranges of at most ``max_records`` distinct offsets, ending before ``stop_offsets``.

    Partitions are interleaved, preserving the order within each. The result is empty only if
    ``stop_offsets`` excludes every record.
    """
    if max_records is None and not stop_offsets:
        yield CommitRange(batch_id)
        return
    keys = partition_keys(new_records)
    aggregates = {"waiting": "count(*)", "lowest": "min(log_offset)"}
    distinct_offsets = new_records.select(*keys, "log_offset").distinct()
    offsets, metrics = materialize_with_metrics(distinct_offsets, **aggregates)
    if not (backlog := metrics["waiting"]):
        yield CommitRange(batch_id)
        return

    offset = F.col("log_offset")
    sort_key = (
        offset - aggregate_by_partition(offsets, aggregates)["lowest"].column
        if keys
        else offset
    )
    eligible = offsets.filter(
        F.isnull(stop_offsets.column) | (offset < stop_offsets.column)
    )
    numbered, _ = number_rows(
        eligible.withColumn("turn", sort_key), ["turn", *keys], "number"
    )
    range_index = F.expr(f"number div {max_records or backlog}").alias("piece")
    end_offsets = numbered.groupBy(range_index, *keys).agg(
        F.max(offset).alias("last"), F.count("*").alias("records")
    )
    for _, rows in groupby(
        end_offsets.orderBy("piece").toLocalIterator(), lambda row: row.piece
    ):
        by_partition = {
            str(row[PARTITION_COL]) if keys else UNPARTITIONED_KEY: row for row in rows
        }
        backlog -= sum(row.records for row in by_partition.values())
        yield CommitRange(
            batch_id,
            {partition: row.last for partition, row in by_partition.items()},
            backlog,
        )
