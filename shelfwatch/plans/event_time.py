"""The three timestamps that determine which windows count a rejection.

``event_time``
    The producer's ``txn_time`` or, if that is null, the maximum ``txn_time`` earlier in the log.
``window_time``
    The running maximum event time per item. Used to assign rejections to windows.
``stream_time``
    The running maximum window time of rejections across all items. It determines when windows
    close, so approved transactions and wall-clock time never close a window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import instant
from shelfwatch.operators.partitions import partition_keys
from shelfwatch.operators.running import highest, settled, with_running_aggregates
from shelfwatch.operators.segments import RowStats, Segments
from shelfwatch.plans import ledger
from shelfwatch.sources.scratch import materialize, materialize_with_metrics

TIMED_INPUT_COLUMNS = (*ledger.LEDGER_INPUT_COLUMNS, "txn_time")


def with_event_time(
    transactions: DataFrame, log_segments: Segments, prev_max_time: Column | None = None
) -> DataFrame:
    """Add ``event_time``. ``prev_max_time`` is the maximum timestamp in earlier parts of the log.

    Rows with a timestamp are not shuffled. The rest are sorted together with the first occurrence
    of each distinct timestamp, since only those can raise the running maximum.
    """
    timestamped = transactions.filter("txn_time is not null")
    missing_time = transactions.filter("txn_time is null")
    first_seen = timestamped.groupBy(*log_segments.keys, "txn_time").agg(
        F.min("seq").alias("seq")
    )
    fill_input = settled(
        missing_time.unionByName(first_seen, allowMissingColumns=True), log_segments
    )
    filled = with_running_aggregates(
        fill_input, log_segments, event_time=highest("txn_time")
    ).filter("txn_time is null")
    if prev_max_time is not None:
        filled = filled.withColumn(
            "event_time", F.greatest("event_time", prev_max_time)
        )
    return timestamped.withColumn("event_time", F.col("txn_time")).unionByName(filled)


def with_stream_time(
    ledger_df: DataFrame, log_segments: Segments, prev_stream_time: Column | None = None
) -> DataFrame:
    """Add ``stream_time``, resuming from ``prev_stream_time``. Reads ``ledger_df`` twice."""
    rejection_time = F.when(F.expr(ledger.IS_REJECTED), F.col("window_time"))
    result = with_running_aggregates(
        ledger_df, log_segments, stream_time=highest(rejection_time)
    )
    if prev_stream_time is None:
        return result
    return result.withColumn("stream_time", F.greatest("stream_time", prev_stream_time))


def prepare_timed_transactions(
    transactions: DataFrame,
    prev_max_time: Column | None = None,
    precomputed_stats: tuple[int, bool] | None = None,
) -> tuple[DataFrame, Segments, Segments]:
    """Return transactions with ``event_time``, plus the log-wide and per-item segment plans.

    To skip a scan, pass ``precomputed_stats``: the row count and whether all rows have a timestamp.
    """
    stat_exprs = "count(*)", "count(*) = count(txn_time)"
    row_count, all_timestamped = (
        precomputed_stats or transactions.selectExpr(*stat_exprs).first()
    )
    keys = partition_keys(transactions)
    stats = RowStats(transactions.select(*keys, "item_id", "seq"), row_count)
    log_segments = stats.plan(keys, ["seq"])
    item_segments = stats.plan([*keys, "item_id"], ["seq"])
    if all_timestamped:
        return (
            transactions.withColumn("event_time", F.col("txn_time")),
            log_segments,
            item_segments,
        )
    return (
        with_event_time(transactions, log_segments, prev_max_time),
        log_segments,
        item_segments,
    )


def timed_rejections(
    transactions: DataFrame, *extra_cols: str
) -> tuple[DataFrame, Column]:
    """Compute the ledger and return its timestamped rejections and the final stream time.

    The rejections have ``seq``, ``item_id``, ``window_time``, ``stream_time`` and ``extra_cols``,
    which may include ``stock``. They are materialized so the ledger is computed only once.
    """
    rejected, final_stream_time, log_segments = materialize_rejections(
        transactions, *extra_cols
    )
    return with_stream_time(rejected, log_segments), final_stream_time


def materialize_rejections(
    transactions: DataFrame, *extra_cols: str
) -> tuple[DataFrame, Column, Segments]:
    """Like ``timed_rejections``, but return the log's segment plan and omit ``stream_time``."""
    required_cols = [
        name
        for name in transactions.columns
        if name in (*TIMED_INPUT_COLUMNS, *extra_cols)
    ]
    timed_txns, log_segments, item_segments = prepare_timed_transactions(
        transactions.select(*required_cols)
    )
    rejected, metrics = materialize_with_metrics(
        ledger.rejections(ledger.decide(timed_txns, item_segments))
        .filter("window_time is not null")
        .select("seq", "item_id", "txn_state", *extra_cols, "window_time"),
        clock="unix_micros(max(window_time))",
    )
    return rejected, instant(metrics["clock"]), log_segments


def transaction_timeline(transactions: DataFrame) -> DataFrame:
    """Return event, window and stream time for every ``seq``, including invalid transactions."""
    timed_txns, log_segments, item_segments = prepare_timed_transactions(
        transactions.select(*TIMED_INPUT_COLUMNS)
    )
    ledger_df = ledger.decide(timed_txns, item_segments).select(
        "seq", "txn_state", "event_time", "window_time"
    )
    invalid_txns = ledger.filter_invalid_transactions(timed_txns).select(
        "seq", "event_time"
    )
    combined = materialize(
        ledger_df.unionByName(invalid_txns, allowMissingColumns=True)
    )
    return with_stream_time(combined, log_segments).drop("txn_state")
