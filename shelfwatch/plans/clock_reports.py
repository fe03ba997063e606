"""Reports on late rejections and alert delays caused by sharing one stream time across items.

Both reports take rejections from ``timed_rejections`` that include ``logged_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import MICROS, seconds_between
from shelfwatch.operators.asof import asof_join
from shelfwatch.operators.windows import WindowRule
from shelfwatch.sources.scratch import materialize


def find_clock_jumps_causing_lateness(
    rejected: DataFrame, rule: WindowRule
) -> DataFrame:
    """Find rejections that advanced stream time to a value at which other rejections were late.

    One producer with a fast clock closes windows for all items. Its timestamps are ahead of their
    arrival, so ``lead_seconds`` distinguishes it from normal traffic followed by delayed events.
    """
    first_open = rule.first_open("stream_time")
    return (
        rejected.groupBy("stream_time")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("item_id", "seq").alias("item_id"),
            seconds_between(F.min_by("logged_at", "seq"), "stream_time").alias(
                "lead_seconds"
            ),
            F.count_if(rule.first_window("window_time") < first_open).alias(
                "late_count"
            ),
            F.count_if(rule.last_window("window_time") < first_open).alias(
                "lost_count"
            ),
        )
        .filter("late_count > 0")
    )


def with_alert_delay(
    alerts: DataFrame, rejected: DataFrame, rule: WindowRule
) -> DataFrame:
    """Add the rejection that closed each alert's window and its arrival delay after the window end.

    That rejection is the first to advance stream time to or past the closing time. It is found
    with a forward as-of join, implemented by negating the timestamps.
    """
    stream_time_advances = rejected.groupBy(
        (-F.unix_micros("stream_time")).alias("_countdown")
    ).agg(
        F.min("seq").alias("closing_seq"),
        F.min_by("logged_at", "seq").alias("raised_at"),
    )
    keyed_alerts = alerts.withColumn(
        "_countdown", -F.unix_micros("window_end") - rule.grace * MICROS
    )
    matched = asof_join(
        materialize(keyed_alerts),
        materialize(stream_time_advances),
        keys=[],
        probe_order=("_countdown", "item_id"),
        history_order=("_countdown", "closing_seq"),
    )
    delay = seconds_between("window_end", "match.raised_at").alias("delay_seconds")
    return matched.select(
        *alerts.columns, "match.closing_seq", "match.raised_at", delay
    )
