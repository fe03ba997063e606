"""Reprocess quarantined records after they have been corrected.

A corrected record is appended to the ledger as a new transaction. Earlier decisions are immutable
because their updates and rejections have already been published and consumed downstream.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.lookup import lookup_join
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.partitions import (
    UNPARTITIONED_KEY,
    aggregate_by_partition,
    partition_keys,
)
from shelfwatch.plans import records
from shelfwatch.sources.scratch import materialize, scratch_scope
from shelfwatch.streaming.admission import (
    BAD_RECORD_REASONS,
    QUARANTINE_REASON_SQL,
    to_transactions,
)
from shelfwatch.streaming.application import Application
from shelfwatch.streaming.commits import CommitRange
from shelfwatch.streaming.ledger import Intake

CORRECTABLE_REASONS = (*BAD_RECORD_REASONS, "missing_time", "out_of_order")


class Corrections:
    """Applies corrections to a stopped application whose input log is unpartitioned.

    A correction has a ``correction_id``, the ``log_offset`` it replaces, a full replacement
    ``record_key`` and ``record_value``, and ``corrected_at``. Its outcome is the first match among
    ``not_quarantined``, ``duplicate`` (record already resolved), ``invalid`` and ``applied``.
    """

    def __init__(self, application: Application):
        if partition_keys(application.quarantine.read()):
            raise ValueError(
                "a corrected key could belong to any partition; publish it anew"
            )
        self.application = application
        self.judged = application.output_log("corrections")

    def apply(self, corrections: DataFrame) -> None:
        """Validate new corrections and append the accepted ones to the ledger in id order.

        An interrupted run is completed first. Nothing is written if there are no new corrections.
        """
        commits = self.application.commits
        commit_id = commits.reports.next_batch()
        if pending_range := commits.extent(commit_id):
            if pending_range.batch_id is not None:
                raise ValueError(
                    "the application was interrupted; let it finish its commit first"
                )
            self._commit(corrections, commit_id)
            commit_id += 1
        if not self.judged.next_batch() or not self._unseen(corrections).isEmpty():
            commits.begin(commit_id, CommitRange(batch_id=None))
            self._commit(corrections, commit_id)

    def outcomes(self) -> DataFrame:
        """Return all correction outcomes, with the decision and stock change for applied ones."""
        ledger_cols = (
            "item_id",
            "request_type",
            "quantity",
            "txn_state",
            "stock_before",
            "stock_after",
        )
        outcomes_df = self.judged.read(with_batch=True)
        outcomes_df = outcomes_df.select(
            "correction_id", "log_offset", "outcome", "batch"
        )
        ledger_df = self.application.ledger.rows.read(with_batch=True)
        applied_df = outcomes_df.filter("outcome = 'applied'").join(
            ledger_df, ["batch", "log_offset"]
        )
        return applied_df.unionByName(
            outcomes_df.filter("outcome != 'applied'"), allowMissingColumns=True
        ).select("correction_id", "log_offset", "outcome", *ledger_cols)

    def quarantine(self) -> DataFrame:
        """Return quarantined records, flagged as ``resolved`` if a correction was applied."""
        quarantined_df = self.application.quarantine.read()
        if not self.judged.next_batch():
            return quarantined_df.withColumn("resolved", F.lit(False))
        applied_df = self.judged.read().filter("outcome = 'applied'")
        resolved_df = applied_df.selectExpr("log_offset", "true as resolved")
        return quarantined_df.join(resolved_df, "log_offset", "left").fillna(
            {"resolved": False}
        )

    def _commit(self, corrections: DataFrame, commit_id: int) -> None:
        application = self.application
        with scratch_scope():
            outcomes_df = self.judged.append(
                self._judge(self._unseen(corrections)), commit_id
            )
            last_offset = application.gate.offsets.reached(commit_id).get(
                UNPARTITIONED_KEY, -1
            )
            applied_df, _ = number_rows(
                outcomes_df.filter("outcome = 'applied'").withColumnRenamed(
                    "corrected_at", "logged_at"
                ),
                ["correction_id"],
                "seq",
                last_offset + application.shift(commit_id) + 1,
            )
            transactions = materialize(to_transactions(applied_df))
            partition_stats = aggregate_by_partition(
                transactions, Intake.aggregates(timed=True)
            )
            application.book_corrections(
                Intake.of(transactions, partition_stats), commit_id
            )

    def _judge(self, corrections: DataFrame) -> DataFrame:
        decoded_df = materialize(
            records.decode_records(
                corrections, self.application.gate.layout
            ).withColumn("fault", F.expr(QUARANTINE_REASON_SQL))
        )
        correctable_df = self.quarantine().filter(
            F.col("reason").isin(*CORRECTABLE_REASONS)
        )
        first_valid = F.min(F.expr("if(fault is null, correction_id, null)")).alias(
            "first_valid"
        )
        status_df = (
            decoded_df.groupBy("log_offset")
            .agg(first_valid)
            .join(correctable_df, "log_offset")
            .select("log_offset", "first_valid", "resolved")
        )
        outcome = """case when resolved is null then 'not_quarantined'
                          when resolved or first_valid < correction_id then 'duplicate'
                          when fault is not null then 'invalid'
                          else 'applied' end as outcome"""
        return lookup_join(decoded_df, status_df, ["log_offset"], "left").selectExpr(
            *decoded_df.columns, outcome
        )

    def _unseen(self, corrections: DataFrame) -> DataFrame:
        if not self.judged.next_batch():
            return corrections
        return corrections.join(self.judged.read(), "correction_id", "anti")
