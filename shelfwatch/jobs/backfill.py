"""Backfill stored alerts to account for late-arriving rejections at their event times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_date
from shelfwatch.operators.windows import WindowRule, find_bursts
from shelfwatch.plans.alerts import ITEM_KEYS, describe_windows
from shelfwatch.plans.backtests import timestamped_rejections
from shelfwatch.sources.keyed_table import DELETED_COLUMN, KeyedTable
from shelfwatch.sources.scratch import materialize

_KEYS = ["alert_date", "item_id", "window_start"]


def compute_final_alerts(transactions: DataFrame, rule: WindowRule) -> DataFrame:
    """Compute alerts over all event-time windows, including late-arriving rejections."""
    bursts = find_bursts(
        timestamped_rejections(transactions), ITEM_KEYS, "txn_time", rule
    )
    return describe_windows(bursts, rule)


def _with_alert_date(alerts: DataFrame) -> DataFrame:
    dated_df = alerts.withColumn("alert_date", utc_date("window_start"))
    return dated_df.select(*_KEYS, "rejected_count")


class AlertTable:
    """Alerts keyed by item and window, partitioned by window start date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _KEYS, partition_by=["alert_date"])

    def store(self, alerts: DataFrame) -> None:
        """Upsert alerts into the table."""
        self.table.merge(_with_alert_date(alerts))

    def backfill(self, final_alerts: DataFrame) -> DataFrame:
        """Reconcile the table with ``final_alerts`` and return each alert's ``correction`` type.

        Only changed rows are written, so repeating a backfill writes nothing.
        """
        live_df = self.table.read().withColumnRenamed("rejected_count", "live_count")
        final_df = _with_alert_date(final_alerts).withColumnRenamed(
            "rejected_count", "settled_count"
        )
        change_type = F.expr("""case when live_count is null then 'inserted'
                    when settled_count is null then 'deleted'
                    when live_count != settled_count then 'updated'
                    else 'unchanged' end""")
        diff_df = materialize(live_df.join(final_df, _KEYS, "full")).withColumn(
            "correction", change_type
        )
        changes = diff_df.filter("correction != 'unchanged'").selectExpr(
            *_KEYS,
            "settled_count as rejected_count",
            f"correction = 'deleted' as {DELETED_COLUMN}",
        )
        if not changes.isEmpty():
            self.table.merge(changes)
        return diff_df.drop("alert_date")
