"""Fraud alerts for windows where an item reaches the rejection threshold, and related reports.

Most functions take the rejections and final stream time returned by ``timed_rejections``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import instant
from shelfwatch.operators.intervals import RUN_COL, group_runs
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.operators.partitions import partition_keys
from shelfwatch.operators.windows import (
    WindowRule,
    count_by_window_range,
    find_bursts,
    sum_window_counts,
    with_window_range,
)
from shelfwatch.plans import ledger
from shelfwatch.plans.event_time import timed_rejections
from shelfwatch.sources.scratch import materialize, materialize_with_metrics

ITEM_KEYS = ["item_id"]

# Message templates for published alerts. Downstream consumers match on this text.
TUMBLING_MESSAGE = (
    "Within {size} seconds and rejected times>={threshold}, "
    "Tumbling Window captured rejected inventory transactions as itemId %s Count %d"
)
HOPPING_MESSAGE = "Hopping Window captured Potential Fraud Alerts as itemId %s Count %d"


def describe_windows(
    counts: DataFrame, rule: WindowRule, *extra: Column | str
) -> DataFrame:
    """Format counts by window index as ``window_start``, ``window_end`` and ``rejected_count``."""
    rejected_count = F.col("row_count").alias("rejected_count")
    return counts.select(
        *partition_keys(counts), "item_id", *rule.bounds(), rejected_count, *extra
    )


def describe_alerts(counts: DataFrame, rule: WindowRule) -> DataFrame:
    """Format counts like ``describe_windows`` and add the alert ``message``."""
    template = HOPPING_MESSAGE
    if rule.hop == rule.size:
        template = TUMBLING_MESSAGE.format(size=rule.size, threshold=rule.threshold)
    message = F.format_string(template, "item_id", "row_count")
    return describe_windows(counts, rule, message.alias("message"))


def _find_on_time_bursts(rejected: DataFrame, rule: WindowRule) -> DataFrame:
    return find_bursts(rejected, ITEM_KEYS, "window_time", rule, clock="stream_time")


def closed_bursts(
    rejected: DataFrame, final_stream_time: Column, rule: WindowRule
) -> DataFrame:
    """Return closed windows that reached the threshold (the alerts), by window index."""
    return _find_on_time_bursts(rejected, rule).filter(
        F.col("window") < rule.first_open(final_stream_time)
    )


def fraud_alerts(
    transactions: DataFrame, rule: WindowRule, include_open: bool = False
) -> DataFrame:
    """Return the alerts a streaming job would have raised for a transaction history.

    The final windows of a history never close on their own; set ``include_open`` to include them.
    """
    rejected, final_stream_time = timed_rejections(transactions)
    bursts = (
        _find_on_time_bursts(rejected, rule)
        if include_open
        else closed_bursts(rejected, final_stream_time, rule)
    )
    return describe_alerts(bursts, rule)


def arrival_time_alerts(transactions: DataFrame, rule: WindowRule) -> DataFrame:
    """Return alerts windowed by ``logged_at``, so producer clock skew has no effect."""
    rejected, metrics = materialize_with_metrics(
        ledger.rejections(ledger.decide(transactions)).select("item_id", "logged_at"),
        clock="unix_micros(max(logged_at))",
    )
    max_arrival_time = instant(metrics["clock"])
    bursts = find_bursts(rejected, ITEM_KEYS, "logged_at", rule)
    return describe_windows(
        bursts.filter(F.col("window") < rule.first_open(max_arrival_time)), rule
    )


def pending(
    rejected: DataFrame, final_stream_time: Column, rule: WindowRule
) -> DataFrame:
    """Return windows that reached the threshold but need a later rejection to close them.

    Open windows contain only the most recent rejections, none of which can be late for them.
    """
    first_open = rule.first_open(final_stream_time)
    recent = rejected.filter(F.col("window_time") >= rule.start(first_open))
    open_bursts = find_bursts(recent, ITEM_KEYS, "window_time", rule).filter(
        F.col("window") >= first_open
    )
    return describe_windows(open_bursts, rule, final_stream_time.alias("stream_time"))


def window_counts(
    rejected: DataFrame, final_stream_time: Column, rule: WindowRule
) -> DataFrame:
    """Return every window with at least one on-time rejection, with a ``closed`` flag."""
    ranges = count_by_window_range(
        with_window_range(rejected, rule, "window_time", "stream_time"), ITEM_KEYS
    )
    is_closed = F.col("window") < rule.first_open(final_stream_time)
    return describe_windows(
        sum_window_counts(ranges, ITEM_KEYS), rule, is_closed.alias("closed")
    )


def late(rejected: DataFrame, rule: WindowRule) -> DataFrame:
    """Return rejections that were late for any window, flagging a missed tumbling window."""
    tumbling_rule = WindowRule.tumbling(rule.size, rule.grace)
    first_counted = F.least(
        rule.first_open("stream_time"), rule.last_window("window_time") + 1
    )
    missed_tumbling = tumbling_rule.last_window(
        "window_time"
    ) < tumbling_rule.first_open("stream_time")
    return rejected.select(
        "seq",
        "item_id",
        "window_time",
        "stream_time",
        (first_counted - rule.first_window("window_time"))
        .cast("int")
        .alias("missed_windows"),
        missed_tumbling.alias("missed_tumbling"),
    ).filter("missed_windows > 0")


def is_tumbling(rule: WindowRule) -> Column:
    """Check whether the hopping ``window`` index aligns with a tumbling window of the same size."""
    return F.col("window") * rule.hop % rule.size == 0


def compare_window_coverage(
    rejected: DataFrame, final_stream_time: Column, rule: WindowRule
) -> DataFrame:
    """Compare alerts from hopping and same-size tumbling windows for each alerted item.

    Tumbling windows are a subset of the hopping windows, so counts are computed only once.
    """
    if rule.size % rule.hop:
        raise ValueError(
            "the hop must divide the size for tumbling windows to be comparable"
        )
    tumbling_count = F.when(is_tumbling(rule), F.col("row_count"))
    return (
        closed_bursts(rejected, final_stream_time, rule)
        .groupBy("item_id")
        .agg(
            F.count(tumbling_count).alias("tumbling_alerts"),
            F.max(tumbling_count).alias("tumbling_peak"),
            F.count("*").alias("hopping_alerts"),
            F.max("row_count").alias("hopping_peak"),
        )
        .withColumn(
            "caught_by", F.expr("if(tumbling_alerts > 0, 'both', 'hopping_only')")
        )
    )


def merge_alerts_into_incidents(alerts: DataFrame) -> DataFrame:
    """Merge each item's alerts with overlapping or adjacent windows into one incident."""
    materialized = materialize(
        alerts.select("item_id", "window_start", "window_end", "rejected_count")
    )
    return (
        group_runs(materialized, ITEM_KEYS, "window_start", "window_end")
        .agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            F.count("*").alias("alert_count"),
            F.max("rejected_count").alias("peak_count"),
            F.expr(
                "min(struct(-rejected_count, window_start)).window_start as peak_window_start"
            ),
        )
        .drop(RUN_COL)
    )


def evidence(
    rejected: DataFrame, final_stream_time: Column, rule: WindowRule
) -> DataFrame:
    """Return rejections that contributed to an alert, with their alert count and window range.

    Alerts are collected into an array for each ``last_window`` a contributing rejection could have.
    The join then matches each rejection to one small array instead of one row per alert.
    """
    max_overlapping_windows = -(-rule.size // rule.hop)
    candidate_alerts = (
        closed_bursts(rejected, final_stream_time, rule)
        .withColumn(
            "last_window",
            F.expr(
                f"explode(sequence(window, window + {max_overlapping_windows - 1}))"
            ),
        )
        .groupBy("item_id", "last_window")
        .agg(F.collect_list("window").alias("alerted"))
    )
    ranges = with_window_range(rejected, rule, "window_time", "stream_time")
    counted_in = F.col("counted_in")
    return (
        lookup_join(ranges, candidate_alerts, ["item_id", "last_window"])
        .withColumn(
            "counted_in", F.expr("filter(alerted, window -> window >= first_window)")
        )
        .filter(F.size(counted_in) > 0)
        .select(
            *rejected.drop("txn_state", "window_time", "stream_time").columns,
            F.size(counted_in).cast("bigint").alias("alert_count"),
            rule.start(F.array_min(counted_in)).alias("first_window_start"),
            rule.start(F.array_max(counted_in)).alias("last_window_start"),
        )
    )


def failure_bursts(
    events: DataFrame, key_col: str, time_col: str, is_failure: Column, rule: WindowRule
) -> DataFrame:
    """Find windows in any event log where a key's failure count reaches the threshold."""
    failures = events.filter(is_failure & F.isnotnull(key_col)).select(
        key_col, time_col
    )
    return find_bursts(failures, [key_col], time_col, rule).select(
        key_col,
        *rule.bounds(),
        F.col("row_count").alias("failure_count"),
        is_tumbling(rule).alias("is_tumbling"),
    )
