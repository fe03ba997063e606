"""Windowed counts and alerts over a stream of typed transactions."""

from bisect import bisect_left
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.times import MICROS
from shelfwatch.operators.partitions import Marks, partition_keys
from shelfwatch.operators.windows import (
    WindowRule,
    count_by_window_range,
    sum_window_counts,
    with_window_range,
)
from shelfwatch.plans import ledger
from shelfwatch.plans.alerts import ITEM_KEYS, describe_alerts, describe_windows
from shelfwatch.sources.batch_log import BatchLog, BatchMetadataLog, stream_folder
from shelfwatch.sources.scratch import materialize_with_metrics
from shelfwatch.streaming.job import trigger_options
from shelfwatch.streaming.ledger import LedgerJob, TimedBatch, TimedLedger


class WindowTracker:
    """Tracks open-window counts and appends each window to ``closed`` exactly once, on close.

    Windows that close below the rule's threshold are dropped. The rule may change between runs.
    The new rule then applies to windows ending after the last watermark, and their partial counts
    are rebuilt from the ledger, so no burst is split or lost.
    """

    name = "closed_counts"
    describe = staticmethod(describe_windows)

    def __init__(
        self, spark: SparkSession, output: str, progress: str, rule: WindowRule
    ):
        self.spark = spark
        self.rule = rule
        self.history = TimedLedger(spark, output, progress)
        self.closed = BatchLog(spark, f"{output}/{self.name}")
        self.open_windows = BatchLog(spark, f"{progress}/open_windows")
        self.journal = BatchMetadataLog(spark, f"{progress}/closed_windows")

    def update(self, batch: TimedBatch) -> DataFrame:
        """Add a batch's rejections to the window counts and return the newly closed windows."""
        rule, watermarks = self._pin(batch)
        keys = _keys(batch.rejections)
        batch_id = batch.batch_id
        windowed_df = with_window_range(
            batch.rejections, rule, "window_time", "stream_time"
        )
        is_late = F.col("first_window") > rule.first_window("window_time")
        ranges_df, metrics = materialize_with_metrics(
            count_by_window_range(
                windowed_df.withColumn("late", is_late), [*keys, "late"]
            ),
            late="coalesce(sum(if(late, row_count, 0)), 0)",
        )
        ranges_df = ranges_df.drop("late")
        prev_metadata = self.journal.before(batch_id)
        if prev_watermarks := Marks(prev_metadata.get("closed_until", {})):
            prev_ranges_df = self._earlier_ranges(batch_id, prev_metadata, rule)
            ranges_df = _trim_to_windows_ending_after(
                ranges_df.unionByName(prev_ranges_df), rule, prev_watermarks
            )

        is_closed = F.col("window") < rule.first_window(watermarks.instant)
        closed_df = self.describe(
            sum_window_counts(ranges_df, keys, rule.threshold).filter(is_closed), rule
        )
        open_df = sum_window_counts(
            _trim_to_windows_ending_after(ranges_df, rule, watermarks), keys
        )
        metric_exprs = {"alert_count": "count(*)", "late_count": f"{metrics['late']}L"}
        written_df, _ = run_concurrently(
            self.spark,
            lambda: self.closed.append(closed_df, batch_id, **metric_exprs),
            lambda: self.open_windows.append(open_df, batch_id),
        )
        self.open_windows.expire(before=batch_id - 1)
        return written_df

    def figures(self, batch_id: int) -> dict:
        """Return a batch's metrics: windows closed and rejections too late for a window."""
        return self.closed.figures(batch_id)

    def open_counts(self) -> DataFrame:
        """Return the counts for windows still open after the latest batch."""
        last_batch_id = self.open_windows.next_batch() - 1
        rule = WindowRule(**self.journal.read(last_batch_id)["rule"])
        return self.describe(self.open_windows.read([last_batch_id]), rule)

    def _pin(self, batch: TimedBatch) -> tuple[WindowRule, Marks]:
        """Persist the batch's rule and watermarks before writing any output.

        A partially failed batch is retried with its original rule, even if it changes on restart.
        """
        watermarks = batch.clock.shifted(-self.rule.grace * MICROS).raised_to(
            self.journal.before(batch.batch_id).get("closed_until", {})
        )
        self.journal.record(
            batch.batch_id, closed_until=watermarks, rule=asdict(self.rule)
        )
        metadata = self.journal.read(batch.batch_id)
        return WindowRule(**metadata["rule"]), Marks(metadata["closed_until"])

    def _earlier_ranges(
        self, batch_id: int, prev_metadata: dict, rule: WindowRule
    ) -> DataFrame:
        """Return earlier batches' counts for open windows, which cannot have had late rows."""
        if prev_metadata["rule"] == asdict(rule):
            counts_df = self.open_windows.read([batch_id - 1])
            return counts_df.withColumn(
                "first_window", F.col("window")
            ).withColumnRenamed("window", "last_window")
        cutoff = Marks(prev_metadata["closed_until"]).shifted(-rule.size * MICROS)

        def is_past_cutoff(earlier_batch_id: int) -> bool:
            stream_times = self.history.clock(earlier_batch_id + 1)
            return any(
                time > cutoff[partition] for partition, time in stream_times.items()
            )

        recent_batch_ids = range(
            bisect_left(range(batch_id - 1), True, key=is_past_cutoff), batch_id
        )
        rejections_df = ledger.rejections(self.history.rows.read(recent_batch_ids))
        rejections_df = rejections_df.filter(F.col("window_time") > cutoff.instant)
        return count_by_window_range(
            with_window_range(rejections_df, rule, "window_time"), _keys(rejections_df)
        )


class AlertTracker(WindowTracker):
    """Appends each alert to ``alerts`` exactly once, when its window closes."""

    name = "alerts"
    describe = staticmethod(describe_alerts)

    @property
    def alerts(self) -> BatchLog:
        return self.closed


def _keys(rejections_df: DataFrame) -> list[str]:
    return [*partition_keys(rejections_df), *ITEM_KEYS]


def _trim_to_windows_ending_after(
    ranges_df: DataFrame, rule: WindowRule, watermarks: Marks
) -> DataFrame:
    first_window = F.greatest("first_window", rule.first_window(watermarks.instant))
    return ranges_df.withColumn("first_window", first_window)


class AlertJob(LedgerJob):
    """Emits the same alerts as ``fraud_alerts``, regardless of batch boundaries or restarts."""

    def __init__(
        self, spark: SparkSession, output: str, progress: str, rule: WindowRule
    ):
        self.tracker = AlertTracker(spark, output, progress, rule)
        timed_ledger = TimedLedger(spark, output, progress, self.tracker.update)
        super().__init__(spark, output, progress, timed_ledger)


class RunningCountsJob(LedgerJob):
    """Maintains running rejection counts per item and window, including open windows."""

    def __init__(
        self, spark: SparkSession, output: str, progress: str, rule: WindowRule
    ):
        self.tracker = WindowTracker(
            spark, output, progress, replace(rule, threshold=1)
        )
        timed_ledger = TimedLedger(spark, output, progress, self.tracker.update)
        super().__init__(spark, output, progress, timed_ledger)

    def counts(self) -> DataFrame:
        """Return final counts for closed windows and current counts for open windows."""
        return self.tracker.closed.read().unionByName(self.tracker.open_counts())


def watermarked_alerts(ledger_df: DataFrame, rule: WindowRule) -> DataFrame:
    """Compute hopping and tumbling alerts from a ledger stream using Spark's native windowing.

    The watermark is downstream of the ledger, so late rows still update stock. It advances once
    per micro-batch, so this may count a late rejection that ``AlertJob`` would drop.
    """
    if rule.size % rule.hop:
        raise ValueError(
            "the hop must divide the size for one count to serve both window kinds"
        )
    is_tumbling = f"unix_seconds(window.start) % {rule.size} = 0"
    window_kinds = f"if({is_tumbling}, array('hopping', 'tumbling'), array('hopping'))"
    return (
        ledger.rejections(ledger_df)
        .filter("window_time is not null")
        .withWatermark("window_time", f"{rule.grace} seconds")
        .groupBy(
            "item_id",
            F.window("window_time", f"{rule.size} seconds", f"{rule.hop} seconds"),
        )
        .agg(F.count("*").alias("rejected_count"))
        .filter(F.col("rejected_count") >= rule.threshold)
        .selectExpr(
            f"explode({window_kinds}) as window_kind",
            "item_id",
            "window.start as window_start",
            "window.end as window_end",
            "rejected_count",
        )
    )


class DualWindowJob(LedgerJob):
    """Runs a streaming ledger and a downstream query for hopping and tumbling window alerts."""

    def __init__(
        self, spark: SparkSession, output: str, progress: str, rule: WindowRule
    ):
        super().__init__(spark, output, progress, TimedLedger(spark, output, progress))
        self.rule = rule
        self.alerts_path = f"{output}/alerts"

    def run(self, stream: DataFrame) -> None:
        super().run(stream)
        self.start_alerts().awaitTermination()

    def start_alerts(self, interval: str | None = None) -> StreamingQuery:
        """Start the alert query. The ledger must already have written its first batch."""
        ledger_log = self.ledger.rows
        ledger_df = stream_folder(
            self.spark, ledger_log.folder.path, ledger_log.schema()
        )
        return (
            watermarked_alerts(ledger_df, self.rule)
            .writeStream.option("checkpointLocation", f"{self.progress}/windows")
            .trigger(**trigger_options(interval))
            .start(self.alerts_path, format="parquet", outputMode="append")
        )

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(self.alerts_path)
