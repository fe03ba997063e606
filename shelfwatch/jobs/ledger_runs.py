"""Batch ledger jobs: a full load with metrics, and an incremental load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.times import utc_date
from shelfwatch.plans import ledger
from shelfwatch.sources.batch_log import BatchMetadataLog
from shelfwatch.sources.measured import write_with_metrics
from shelfwatch.sources.scratch import scratch_scope
from shelfwatch.streaming.ledger import PersistentLedger, TransactionValidator

_SKIP_METRICS = {
    "keyless_rows": "count_if(item_id is null)",
    "unquantified_rows": "count(item_id)",
}
_DECISION_METRICS = {
    "approved_rows": "count_if(txn_state = 'APPROVED')",
    "rejected_rows": "count_if(txn_state = 'REJECTED')",
    "undecided_rows": "count_if((txn_state in ('APPROVED', 'REJECTED')) is not true)",
}
_RANGE_METRICS = {
    "min_stock": "min(stock_after)",
    "max_stock": "max(stock_after)",
    "max_txn_micros": "unix_micros(max(txn_time))",
}


def write_ledger(transactions: DataFrame, output: str) -> dict[str, int | None]:
    """Write ``ledger`` and ``quarantine`` to a new directory and return the run's metrics."""
    metric_exprs = _DECISION_METRICS | _RANGE_METRICS
    invalid_df = ledger.filter_invalid_transactions(transactions)
    quarantine_metrics, ledger_metrics = run_concurrently(
        transactions.sparkSession,
        lambda: write_with_metrics(invalid_df, f"{output}/quarantine", _SKIP_METRICS),
        lambda: write_with_metrics(
            ledger.decide(transactions), f"{output}/ledger", metric_exprs
        ),
    )
    metrics = quarantine_metrics | ledger_metrics
    return {
        "input_rows": sum(metrics[key] for key in _SKIP_METRICS | _DECISION_METRICS),
        **metrics,
    }


def load_new_transactions(
    transactions: DataFrame, output: str, checkpoint_dir: str
) -> PersistentLedger:
    """Append transactions past the saved high-water mark to a date-partitioned ledger.

    Each run logs its upper bound before writing any data. If it is interrupted, the next run
    completes exactly that range before loading newer rows. Invalid rows and late arrivals below
    the high-water mark are written to ``quarantine``.
    """
    spark = transactions.sparkSession
    target_ledger = PersistentLedger(
        spark, output, checkpoint_dir, partition_by=["log_date"]
    )
    validator = TransactionValidator(spark, output, checkpoint_dir, target_ledger)
    run_log = BatchMetadataLog(spark, f"{checkpoint_dir}/planned_runs")
    dated_df = transactions.withColumn("log_date", utc_date("logged_at"))

    def load_batch(run_id: int) -> None:
        with scratch_scope():
            batch_df = dated_df.filter(F.col("seq") <= run_log.read(run_id)["until"])
            validator.admit(
                batch_df, run_id, lambda batch: target_ledger.extend(batch, run_id)
            )

    run_id = run_log.next_batch()
    if run_id > 0 and not validator.positions.journal.has(run_id - 1):
        load_batch(run_id - 1)
    seq_df = dated_df.select("seq")
    new_df = validator.positions.ahead(seq_df, run_id).union(
        validator.positions.stragglers(seq_df, run_id)
    )
    max_seq = new_df.agg(F.max("seq")).first()[0]
    if max_seq is not None or run_id == 0:
        run_log.record(run_id, until=max_seq)
        load_batch(run_id)
    return target_ledger
