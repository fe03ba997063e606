"""Backtests for tuning alert rules.

Except for the grace sweep, they ignore arrival order: rejections are windowed by their own
``txn_time``, none is treated as late and every window is evaluated.
"""

from collections.abc import Sequence
from itertools import product
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import MICROS, truncate
from shelfwatch.operators.intervals import RUN_COL, group_runs
from shelfwatch.operators.running import total, with_running_aggregates
from shelfwatch.operators.segments import plan_segments
from shelfwatch.operators.windows import (
    WindowRule,
    find_bursts,
    sum_window_counts,
    with_window_range,
)
from shelfwatch.plans import ledger
from shelfwatch.plans.alerts import ITEM_KEYS, is_tumbling
from shelfwatch.sources.scratch import materialize


def timestamped_rejections(transactions: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``txn_time`` for every rejection with a non-null timestamp."""
    rejected = ledger.rejections(ledger.decide(transactions))
    return rejected.filter("txn_time is not null").select("item_id", "txn_time")


def _explode_settings(setting_cols: Sequence[str], settings: Sequence[tuple]) -> Column:
    """Build a generator expression that emits one row per entry in a small list of settings."""
    structs = ", ".join(
        f"struct({', '.join(map(repr, setting))})" for setting in settings
    )
    return F.expr(f"inline(array({structs}))").alias(*setting_cols)


def _totals_per_setting(
    setting_cols: Sequence[str],
    settings: Sequence[tuple],
    metric_cols: Sequence[str],
    *dfs: DataFrame,
) -> DataFrame:
    """Sum ``metric_cols`` per setting across ``dfs``, with zeros for settings that have no rows."""
    combined = (
        dfs[0]
        .sparkSession.range(0, 1, 1, 1)
        .select(_explode_settings(setting_cols, settings))
    )
    for df in dfs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy(*setting_cols).agg(
        *(F.expr(f"coalesce(sum({c}), 0) as {c}") for c in metric_cols)
    )


def _explode_alert_panes(bursts: DataFrame, rule: WindowRule) -> DataFrame:
    """Explode each alert into its panes: hop-sized intervals identified by ``last_window``."""
    num_panes = (F.lit(rule.size) / rule.hop).cast("int")
    window = F.col("window")
    return bursts.withColumn(
        "last_window", F.explode(F.sequence(window, window + num_panes - 1))
    )


def _validate_window_shapes(shapes: Sequence[tuple[int, int]]) -> None:
    if any(size % hop for size, hop in shapes):
        raise ValueError("a backtest needs hops that divide their window size")


def find_sliding_window_bursts(rejected: DataFrame, rule: WindowRule) -> DataFrame:
    """Find sliding-window bursts and flag whether tumbling and hopping windows detect each one.

    A rejection is a trigger when the window of ``rule.size`` ending at it reaches the threshold.
    The count is a running sum of +1/-1 deltas as rejections enter and leave the window.
    """
    _validate_window_shapes([(rule.size, rule.hop)])
    rejected = materialize(rejected)
    expiry_expr = f"timestamp_micros(unix_micros(txn_time) + {rule.size * MICROS})"
    deltas = (
        rejected.selectExpr(
            "item_id", f"stack(2, txn_time, 1, {expiry_expr}, -1) as (moment, change)"
        )
        .groupBy("item_id", "moment")
        .agg(F.sum("change").alias("change"), F.expr("max(change) > 0 as is_rejection"))
    )
    segments = plan_segments(
        rejected.withColumnRenamed("txn_time", "moment"), ITEM_KEYS, ["moment"]
    )
    triggers = with_running_aggregates(
        deltas, segments, in_span=total("change")
    ).filter(f"is_rejection and in_span >= {rule.threshold}")
    alert_panes = (
        _explode_alert_panes(find_bursts(rejected, ITEM_KEYS, "txn_time", rule), rule)
        .groupBy("item_id", "last_window")
        .agg(F.bool_or(is_tumbling(rule)).alias("by_tumbling"))
    )
    flagged_triggers = triggers.withColumn(
        "last_window", rule.last_window("moment")
    ).join(alert_panes, ["item_id", "last_window"], "left")
    materialized = materialize(
        flagged_triggers.select("item_id", "moment", "in_span", "by_tumbling")
    )
    return (
        group_runs(
            materialized,
            ITEM_KEYS,
            "moment",
            "moment",
            max_gap_micros=rule.size * MICROS - 1,
        )
        .agg(
            F.min("moment").alias("first_trigger"),
            F.max("moment").alias("last_trigger"),
            F.max("in_span").alias("peak_count"),
            F.expr("count_if(by_tumbling) > 0 as tumbling_caught"),
            F.expr("count(by_tumbling) > 0 as hopping_caught"),
        )
        .drop(RUN_COL)
    )


def phase_sensitivity(rejected: DataFrame, rule: WindowRule) -> DataFrame:
    """Count alerts per window type with all timestamps shifted by 0 to ``size - 1`` seconds.

    Shifting timestamps is equivalent to shifting windows the other way, so counts are computed
    once with a one-second hop and each alert is attributed to the shifts it aligns with.
    """
    setting_cols = ["shift_seconds", "window_kind", "hop"]
    window_kinds = [("tumbling", rule.size), ("hopping", rule.hop)]
    settings = [
        (shift, *kind) for shift, kind in product(range(rule.size), window_kinds)
    ]
    one_second_hop_rule = WindowRule(rule.size, hop=1, threshold=rule.threshold)
    alerts_by_phase = materialize(
        find_bursts(rejected, ITEM_KEYS, "txn_time", one_second_hop_rule)
        .groupBy("item_id", F.pmod("window", F.lit(rule.size)).alias("phase"))
        .agg(F.count("*").alias("alert_count"))
    )
    alerts_by_item = (
        alerts_by_phase.select("*", _explode_settings(setting_cols, settings))
        .filter("(phase + shift_seconds) % hop = 0")
        .groupBy(*setting_cols, "item_id")
        .agg(F.sum("alert_count").alias("alert_count"), F.lit(1).alias("item_count"))
    )
    total_alerted_items = alerts_by_phase.agg(F.count_distinct("item_id")).scalar()
    return (
        _totals_per_setting(
            setting_cols, settings, ["alert_count", "item_count"], alerts_by_item
        )
        .withColumn("missed_items", total_alerted_items - F.col("item_count"))
        .drop("hop")
    )


def parameter_sweep(
    rejected: DataFrame, shapes: Sequence[tuple[int, int]], thresholds: Sequence[int]
) -> DataFrame:
    """Count alerts, alerted items and covered rejections for each (size, hop) and threshold."""
    _validate_window_shapes(shapes)
    shape_cols = ["size_seconds", "hop_seconds"]
    setting_cols = [*shape_cols, "threshold"]
    keys = [*shape_cols, "item_id"]
    rule = WindowRule(F.col("size_seconds"), F.col("hop_seconds"))
    bucket_seconds = gcd(*(hop for _, hop in shapes))
    bucket_counts = rejected.groupBy(
        "item_id", truncate("txn_time", bucket_seconds).alias("moment")
    ).agg(F.count("*").alias("row_count"))
    candidates = materialize(
        _filter_dense_timestamps(
            bucket_counts, max(size for size, _ in shapes), min(thresholds)
        )
    )
    ranges = with_window_range(
        candidates.select("*", _explode_settings(shape_cols, shapes)), rule, "moment"
    )
    bursts = materialize(sum_window_counts(ranges, keys, at_least=min(thresholds)))
    exploded_thresholds = _explode_settings(
        ["threshold"], [(threshold,) for threshold in thresholds]
    )

    alerts_by_item = (
        bursts.select("*", exploded_thresholds)
        .filter("row_count >= threshold")
        .groupBy(*setting_cols, "item_id")
        .agg(F.count("*").alias("alert_count"), F.lit(1).alias("item_count"))
    )
    pane_peaks = (
        _explode_alert_panes(bursts, rule)
        .groupBy(*keys, "last_window")
        .agg(F.max("row_count").alias("peak"))
    )
    covered_counts = (
        ranges.join(pane_peaks, [*keys, "last_window"])
        .select("*", exploded_thresholds)
        .filter("peak >= threshold")
        .selectExpr(*setting_cols, "row_count as covered_rejections")
    )
    settings = [
        (*size_and_hop, threshold)
        for size_and_hop, threshold in product(shapes, thresholds)
    ]
    metric_cols = ["alert_count", "item_count", "covered_rejections"]
    return _totals_per_setting(
        setting_cols, settings, metric_cols, alerts_by_item, covered_counts
    )


def _filter_dense_timestamps(
    counts: DataFrame, window_seconds: int, min_count: int
) -> DataFrame:
    """Drop timestamps with too few rejections within ``window_seconds`` to be part of any alert.

    Each item's rows are partitioned by time range. Rows near a partition boundary are always kept,
    since their counts may be incomplete.
    """
    epoch_seconds = F.unix_seconds("moment")
    partition_seconds = 100 * window_seconds
    window_spec = Window.partitionBy(
        "item_id", truncate("moment", partition_seconds)
    ).orderBy(epoch_seconds)
    is_dense = (
        F.sum("row_count").over(
            window_spec.rangeBetween(-window_seconds, window_seconds)
        )
        >= min_count
    )
    is_near_boundary = (
        F.pmod(epoch_seconds + window_seconds, F.lit(partition_seconds))
        < 2 * window_seconds
    )
    return (
        counts.withColumn("_keep", is_dense | is_near_boundary)
        .filter("_keep")
        .drop("_keep")
    )


def grace_sweep(
    rejected: DataFrame,
    final_stream_time: Column,
    rule: WindowRule,
    grace_periods: Sequence[int],
) -> DataFrame:
    """Count alerts, alerted items, and partially or fully late rejections for each grace period.

    Takes the output of ``timed_rejections``. Timestamps are first truncated to the largest bucket
    that never spans a window boundary, which pre-aggregates bursts before rows are exploded.
    """
    setting_cols = ["grace_seconds"]
    settings = [(grace,) for grace in grace_periods]
    sweep_rule = WindowRule(rule.size, rule.hop, F.col("grace_seconds"), rule.threshold)
    bucket_seconds = gcd(rule.size, rule.hop, *grace_periods)
    bucket_counts = rejected.groupBy(
        "item_id",
        *(truncate(c, bucket_seconds).alias(c) for c in ("window_time", "stream_time")),
    ).agg(F.count("*").alias("row_count"))
    ranges = with_window_range(
        bucket_counts.select("*", _explode_settings(setting_cols, settings)),
        sweep_rule,
        "window_time",
        "stream_time",
    )
    late_counts = ranges.filter(
        F.col("first_window") > rule.first_window("window_time")
    ).selectExpr(
        *setting_cols,
        "row_count as late_count",
        "if(first_window > last_window, row_count, 0) as lost_count",
    )
    alerts_by_item = (
        sum_window_counts(ranges, [*setting_cols, "item_id"], rule.threshold)
        .filter(F.col("window") < sweep_rule.first_open(final_stream_time))
        .groupBy(*setting_cols, "item_id")
        .agg(F.count("*").alias("alert_count"), F.lit(1).alias("item_count"))
    )
    metric_cols = ["alert_count", "item_count", "late_count", "lost_count"]
    return _totals_per_setting(
        setting_cols, settings, metric_cols, alerts_by_item, late_counts
    )
