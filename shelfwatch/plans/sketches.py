"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.keys import decode_key
from shelfwatch.functions.times import DAY, HOUR, seconds_between, truncate, utc_date
from shelfwatch.plans.ledger import decide
from shelfwatch.plans.stock_reports import IS_POSITIVE_SHIPMENT

# 2^14 registers give a standard error of about 0.8% in 8 KB.
_HLL_LOG_REGISTERS = 14

# Merge the per-partition sketches in two stages, so that no single task receives them all.
_MERGE_TASKS = 256


def hourly_item_sketches(records: DataFrame) -> DataFrame:
    """Compute ``record_count`` and a HyperLogLog item sketch per ``hour`` of a keyed feed."""
    keyed = records.select(
        "log_offset",
        decode_key("record_key").alias("item_id"),
        truncate("logged_at", HOUR).alias("hour"),
    )
    return (
        keyed.filter("item_id is not null")
        .distinct()
        .groupBy("hour")
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg("item_id", _HLL_LOG_REGISTERS).alias("items"),
        )
    )


def roll_up_item_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into hourly, daily and overall distinct item estimates."""
    grain = F.expr(
        "case grouping_id() when 0 then 'hour' when 1 then 'day' else 'all' end"
    )
    return (
        hourly_sketches.withColumn("day", truncate("hour", DAY))
        .withColumn("first_day", F.col("day"))
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            F.coalesce("hour", F.min("first_day")).alias("period_start"),
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
        )
        .filter("record_count > 0")
        .drop("day", "hour")
    )


def _quantiles(column: str, quantiles: Mapping[str, float], rank_error: float) -> list:
    estimates = F.percentile_approx(
        column, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def delay_quantiles(transactions: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate daily quantiles of ingestion delay (``txn_time`` to ``logged_at``) in seconds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return (
        transactions.filter("txn_time is not null")
        .withColumn("delay", seconds_between("txn_time", "logged_at"))
        .groupBy(utc_date("logged_at").alias("log_date"))
        .agg(
            F.count("*").alias("row_count"),
            *_quantiles("delay", quantiles, rank_error),
            F.max("delay").alias("max_delay"),
        )
    )


def shipment_quantiles(transactions: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the median and 95th percentile of shipment quantity per item and ``txn_state``."""
    return (
        decide(transactions)
        .filter(IS_POSITIVE_SHIPMENT)
        .groupBy("item_id", "txn_state")
        .agg(
            F.count("*").alias("shipment_count"),
            *_quantiles("quantity", {"p50": 0.5, "p95": 0.95}, rank_error),
        )
    )


def hot_items(
    transactions: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: all items with at least ``min_share`` of the shipping requests.

    Items below ``min_share - tolerance`` are never returned. A frequent-items sketch with ``m``
    counters has an error below ``3.5 / m`` of the total. The sketch is sized to keep the error
    under half the tolerance, and the threshold is lowered by half the tolerance to compensate.
    """
    threshold = min_share - tolerance / 2
    num_counters = round(8 / tolerance)
    max_items = int(1 / (min_share - tolerance)) + 1
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(items, {num_counters}), {max_items})"
    return (
        transactions.filter("request_type = 'SHIPPING' and item_id is not null")
        .groupBy((F.spark_partition_id() % _MERGE_TASKS).alias("share"))
        .agg(
            F.expr(f"approx_top_k_accumulate(item_id, {num_counters}) as items"),
            F.expr("count(*) n"),
        )
        # Group by a constant: a global aggregate fails if a task has no sketches to combine.
        .groupBy(F.lit("all").alias("scope"))
        .agg(F.expr(top_k_sql).alias("leaders"), F.sum("n").alias("total_shipments"))
        .selectExpr("inline(leaders) as (item_id, approx_shipments)", "total_shipments")
        .filter(F.col("approx_shipments") >= threshold * F.col("total_shipments"))
    )
