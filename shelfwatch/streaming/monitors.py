"""Streaming ledger monitors that emit results without waiting for fixed windows to close."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.keys import KEY_BYTES, decode_key
from shelfwatch.functions.times import HOUR, MICROS, instant
from shelfwatch.operators.intervals import RUN_COL, group_runs
from shelfwatch.operators.rules import StepRule
from shelfwatch.operators.running import next_row, with_running_aggregates
from shelfwatch.operators.segments import plan_segments
from shelfwatch.operators.windows import WindowRule, with_window_range
from shelfwatch.plans import ledger
from shelfwatch.plans.alerts import ITEM_KEYS
from shelfwatch.sources.batch_log import BatchLog, BatchMetadataLog
from shelfwatch.sources.scratch import materialize
from shelfwatch.streaming.fold import StatefulFold
from shelfwatch.streaming.ledger import Intake, LedgerJob


def _recent_windows_rule(num_rows: int) -> StepRule:
    """Build a rule that tracks ``last_window`` for a key's last ``num_rows`` rows, newest first.

    Values are packed like record keys, as one binary value costs far less per row than an array.
    """

    def step(state: bytes, window: int) -> bytes:
        return (
            window.to_bytes(KEY_BYTES, "big", signed=True)
            + state[: KEY_BYTES * (num_rows - 1)]
        )

    return StepRule(["last_window"], "binary", b"", step)


def _lag_window(offset: int) -> Column:
    return decode_key(F.substring("state", KEY_BYTES * offset + 1, KEY_BYTES))


class EarlyAlertJob(LedgerJob):
    """Emits an alert in the same batch in which a window reaches the threshold.

    A missing event time defaults to the arrival time, and no rejection is treated as late.
    """

    def __init__(
        self, spark: SparkSession, output: str, progress: str, rule: WindowRule
    ):
        super().__init__(spark, output, progress)
        self.rule = rule
        self.alerts = self.output_log("alerts")
        history_rule = _recent_windows_rule(rule.threshold + 1)
        self.recent = StatefulFold(
            spark, f"{progress}/recent_rejections", ITEM_KEYS, ["seq"], history_rule
        )

    def decide(self, intake: Intake, batch_id: int) -> None:
        def emit_alerts(ledger_df: DataFrame) -> None:
            rejected = ledger.rejections(ledger_df).select(
                *ITEM_KEYS, "seq", "window_time", "logged_at"
            )
            self.recent.extend(
                with_window_range(rejected, self.rule, "window_time"),
                batch_id,
                lambda rejections_with_state: self.alerts.append(
                    self._triggers(rejections_with_state), batch_id
                ),
            )

        timed_df = intake.transactions.withColumn(
            "event_time", F.coalesce("txn_time", "logged_at")
        )
        self.ledger.extend(
            replace(intake, transactions=timed_df), batch_id, emit_alerts
        )

    def _triggers(self, rejections_with_state: DataFrame) -> DataFrame:
        """Return an alert for each window that a rejection brings up to the threshold.

        A rejection is the n-th in every window that contains the last n rejections but not n + 1.
        """
        threshold = self.rule.threshold
        first_window = F.greatest("first_window", _lag_window(threshold) + 1)
        last_window = _lag_window(threshold - 1)
        return (
            rejections_with_state.filter(first_window <= last_window)
            .withColumn("window", F.explode(F.sequence(first_window, last_window)))
            .select("item_id", *self.rule.bounds(), "seq", "logged_at")
            .withColumnsRenamed({"seq": "trigger_seq", "logged_at": "alerted_at"})
        )


class _ArrivalMonitor(LedgerJob):
    """Tracks open cases by arrival time and reports each once the watermark has passed it.

    The watermark lags the maximum ``logged_at`` by ``allowed_lateness`` seconds to allow for rows
    that are out of order across micro-batches. Rows behind the watermark are not dropped: their
    items' cases are recomputed from the ledger. Missing reports are then added, and incorrect
    ones are retracted through ``withdrawals``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        name: str,
        allowed_lateness: int,
    ):
        super().__init__(spark, output, progress)
        self.lateness = allowed_lateness
        self.reports = self.output_log(name)
        self.withdrawals = self.output_log(f"withdrawn_{name}")
        self.open_cases = BatchLog(spark, f"{progress}/open_{name}")
        self.clocks = BatchMetadataLog(spark, f"{progress}/clocks")

    @abstractmethod
    def update_cases(
        self, ledger_df: DataFrame, open_cases: DataFrame | None
    ) -> DataFrame:
        """Return all cases that were already open or are affected by the batch."""

    @abstractmethod
    def is_final(self, watermark: Column) -> Column:
        """Return whether a case is final, assuming no more rows older than ``watermark`` arrive."""

    @abstractmethod
    def report(self, cases: DataFrame, watermark: Column) -> DataFrame:
        """Return the output rows for the given finalized cases."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.clocks.has(batch_id) and self.clocks.read(batch_id).get("finished"):
            raise ValueError("this job was finished and cannot take more input")
        super().process(batch, batch_id)

    def decide(self, intake: Intake, batch_id: int) -> None:
        self.ledger.extend(
            intake, batch_id, lambda ledger_df: self._watch(ledger_df, batch_id)
        )

    def standing(self, batch_ids: range | None = None) -> DataFrame:
        """Return the reports that have not been retracted, from all batches by default."""
        return self.reports.read(batch_ids).exceptAll(self.withdrawals.read(batch_ids))

    def finish(self) -> None:
        """Mark the stream as permanently finished and finalize all open cases."""
        metadata = self.clocks.latest()
        if not metadata or metadata.get("finished"):
            return
        batch_id = self.clocks.next_batch()
        remaining_reports = self.report(
            self.open_cases.read([batch_id - 1]), instant(metadata["clock"])
        )
        self.reports.append(remaining_reports, batch_id)
        self.clocks.record(batch_id, finished=True)

    def _watch(self, ledger_df: DataFrame, batch_id: int) -> None:
        metadata = self.clocks.before(batch_id)
        open_cases = self.open_cases.read([batch_id - 1]) if batch_id else None
        previous_reports = None
        if (
            late_items := self._overtaken_items(ledger_df, metadata.get("certain"))
        ) is not None:
            history = self.ledger.rows.read(range(batch_id))
            ledger_df = ledger_df.unionByName(
                history.join(late_items, ITEM_KEYS, "semi")
            )
            open_cases = open_cases.join(late_items, ITEM_KEYS, "anti")
            previous_reports = self.standing(range(batch_id)).join(
                late_items, ITEM_KEYS, "semi"
            )

        max_arrival = _max_time(
            metadata.get("clock"), self.ledger.rows.figures(batch_id)["last_arrival"]
        )
        candidate_watermark = (
            None if max_arrival is None else max_arrival - self.lateness * MICROS
        )
        watermark = _max_time(metadata.get("certain"), candidate_watermark)
        cases = materialize(self.update_cases(ledger_df, open_cases))
        is_final = self.is_final(instant(watermark))
        current_reports = self.report(cases.filter(is_final), instant(watermark))
        added, retracted = current_reports, current_reports.limit(0)
        if previous_reports is not None:
            added, retracted = current_reports.exceptAll(
                previous_reports
            ), previous_reports.exceptAll(current_reports)
        run_concurrently(
            self.spark,
            lambda: self.reports.append(added, batch_id),
            lambda: self.withdrawals.append(retracted, batch_id),
            lambda: self.open_cases.append(cases.filter(~is_final), batch_id),
        )
        self.clocks.record(batch_id, clock=max_arrival, certain=watermark)
        self.open_cases.expire(before=batch_id - 1)

    @staticmethod
    def _overtaken_items(
        ledger_df: DataFrame, watermark: int | None
    ) -> DataFrame | None:
        """Return the items with rows older than ``watermark``, or None if there are none."""
        late_items = ledger_df.filter(F.col("logged_at") < instant(watermark)).select(
            *ITEM_KEYS
        )
        return (
            None
            if watermark is None or late_items.isEmpty()
            else materialize(late_items.distinct())
        )


def _max_time(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


class RejectionSessionJob(_ArrivalMonitor):
    """Sessionizes each item's rejections and reports sessions with at least ``threshold`` of them.

    Consecutive rejections in a session are at most ``gap_seconds`` apart.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        gap_seconds: int = 20,
        threshold: int = 10,
        allowed_lateness: int = 0,
    ):
        super().__init__(spark, output, progress, "sessions", allowed_lateness)
        self.gap_micros = gap_seconds * MICROS
        self.threshold = threshold

    def update_cases(
        self, ledger_df: DataFrame, open_cases: DataFrame | None
    ) -> DataFrame:
        partial_sessions = ledger.rejections(ledger_df).selectExpr(
            "item_id",
            "logged_at as first_at",
            "logged_at as last_at",
            "1L as rejected_count",
            "coalesce(quantity, 0) as rejected_units",
            "seq",
        )
        if open_cases is not None:
            partial_sessions = partial_sessions.unionByName(
                open_cases, allowMissingColumns=True
            )
        return (
            group_runs(
                partial_sessions,
                ITEM_KEYS,
                "first_at",
                "last_at",
                self.gap_micros,
                tie_break=["seq"],
            )
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("rejected_count").alias("rejected_count"),
                F.sum("rejected_units").alias("rejected_units"),
            )
            .drop(RUN_COL)
        )

    def is_final(self, watermark: Column) -> Column:
        return F.unix_micros(watermark) - F.unix_micros("last_at") > self.gap_micros

    def report(self, cases: DataFrame, watermark: Column) -> DataFrame:
        return cases.filter(F.col("rejected_count") >= self.threshold)


class StockoutEscalationJob(_ArrivalMonitor):
    """Emits one escalation when an item has been out of stock for more than ``timeout_seconds``.

    All items share one watermark, so an item with no further transactions is still escalated.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        timeout_seconds: int = HOUR,
        allowed_lateness: int = 0,
    ):
        super().__init__(spark, output, progress, "escalations", allowed_lateness)
        self.patience_micros = timeout_seconds * MICROS

    def update_cases(
        self, ledger_df: DataFrame, open_cases: DataFrame | None
    ) -> DataFrame:
        transitions = ledger_df.filter(
            f"{ledger.SELLS_OUT} or {ledger.RESTOCKS}"
        ).selectExpr("item_id", "seq", "logged_at", f"{ledger.SELLS_OUT} as sells_out")
        if open_cases is not None:
            transitions = transitions.union(
                open_cases.selectExpr("item_id", "start_seq", "started_at", "true")
            )
        segments = plan_segments(transitions, ITEM_KEYS, ["seq"])
        paired_transitions = with_running_aggregates(
            transitions, segments, ending=next_row("logged_at")
        )
        return paired_transitions.filter("sells_out").selectExpr(
            "item_id",
            "seq as start_seq",
            "logged_at as started_at",
            f"timestamp_micros(unix_micros(logged_at) + {self.patience_micros}) as due_at",
            "ending.logged_at as ended_at",
        )

    def is_final(self, watermark: Column) -> Column:
        return F.isnotnull("ended_at") | (watermark > F.col("due_at"))

    def report(self, cases: DataFrame, watermark: Column) -> DataFrame:
        return cases.filter(F.coalesce("ended_at", watermark) > F.col("due_at")).drop(
            "ended_at"
        )
