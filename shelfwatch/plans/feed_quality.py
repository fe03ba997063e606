"""Data quality checks and repairs for decoded logs and feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.strict_json import RecordSchema
from shelfwatch.functions.times import DAY, HOUR, seconds_between, truncate, utc_date
from shelfwatch.operators.running import highest, previous_row, with_running_aggregates
from shelfwatch.operators.segments import plan_segments
from shelfwatch.plans.ledger import IS_MISSING_QUANTITY
from shelfwatch.plans.records import RECORD_COLUMNS, decode_records
from shelfwatch.sources.scratch import materialize

_HALF_DAY = 12 * HOUR


def filter_keyed_updates(decoded_feed: DataFrame) -> DataFrame:
    """Return the keyed upserts (``ok``) and tombstones (``empty``) of an inventory feed."""
    return decoded_feed.filter("key_item_id is not null and status in ('ok', 'empty')")


def find_inconsistent_updates(decoded_feed: DataFrame) -> DataFrame:
    """Find inventory updates whose stock or ``txn_state`` is inconsistent with the previous update.

    Each check uses the previously published stock, so a missing or incorrect update is reported
    only once.
    """
    updates = materialize(
        filter_keyed_updates(decoded_feed).selectExpr(
            "log_offset",
            "key_item_id as item_id",
            "stock",
            "latest_transaction.request_type",
            "latest_transaction.quantity",
            "latest_transaction.txn_state",
        )
    )
    segments = plan_segments(updates, ["item_id"], ["log_offset"])
    has_insufficient_stock = "request_type = 'SHIPPING' and previous_stock < quantity"
    return (
        with_running_aggregates(updates, segments, before=previous_row("stock"))
        .filter(
            f"before is not null and request_type is not null and not ({IS_MISSING_QUANTITY})"
        )
        .withColumn("previous_stock", F.expr("coalesce(before.stock, 0)"))
        .selectExpr(
            "log_offset",
            "item_id",
            "previous_stock",
            "stock",
            f"""case when request_type = 'ADD' then previous_stock + coalesce(quantity, 0)
                     when {has_insufficient_stock} then previous_stock
                     else previous_stock - quantity end as expected_stock""",
            "txn_state",
            f"if({has_insufficient_stock}, 'REJECTED', 'APPROVED') as expected_state",
        )
        .filter("not (stock <=> expected_stock and txn_state <=> expected_state)")
    )


def with_repaired_time(decoded: DataFrame, clock_skew_seconds: int = 60) -> DataFrame:
    """Add ``repaired_time`` and ``repair_kind``, inferring AM/PM for the 12-hour wire format.

    An AM timestamp is ``shifted`` to PM unless that would put it more than the allowed clock skew
    after the record's arrival. A null timestamp is ``filled`` from the arrival time.
    """
    epoch_seconds = F.unix_seconds("txn_time")
    pm_time = F.timestamp_seconds(epoch_seconds + _HALF_DAY)
    should_shift = (F.pmod(epoch_seconds, F.lit(DAY)) < _HALF_DAY) & (
        seconds_between("logged_at", pm_time) <= clock_skew_seconds
    )
    repair_kind = (
        F.when(F.isnull("txn_time"), "filled")
        .when(should_shift, "shifted")
        .otherwise("kept")
    )
    repaired_time = F.coalesce(
        F.when(should_shift, pm_time), "txn_time", truncate("logged_at")
    )
    return decoded.withColumns(
        {"repaired_time": repaired_time, "repair_kind": repair_kind}
    )


def daily_log_quality(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Count raw transaction records with each type of data quality issue, by arrival date."""
    deduplicated = records.groupBy(*RECORD_COLUMNS).agg(
        F.count("*").alias("deliveries")
    )
    quality_checks = {
        "bad_key_count": "status = 'bad_key'",
        "empty_count": "status = 'empty'",
        "malformed_count": "status = 'malformed'",
        "ok_count": "status = 'ok'",
        "keyless_count": "status = 'ok' and key_item_id is null",
        "key_mismatch_count": (
            "status = 'ok' and key_item_id is not null and not key_item_id <=> item_id"
        ),
        "unquantified_count": IS_MISSING_QUANTITY,
        "timeless_count": "status = 'ok' and txn_time is null",
    }
    flagged = materialize(
        decode_records(deduplicated, schema).select(
            "log_offset",
            "deliveries",
            "txn_time",
            utc_date("logged_at").alias("log_date"),
            *(
                F.expr(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    log_segments = plan_segments(flagged, [], ["log_offset"])
    return (
        with_running_aggregates(flagged, log_segments, highest_time=highest("txn_time"))
        .groupBy("log_date")
        .agg(
            F.sum("deliveries").alias("delivered_rows"),
            F.count("*").alias("record_count"),
            *(F.count_if(name).alias(name) for name in quality_checks),
            F.expr("count_if(txn_time < highest_time) as out_of_order_count"),
        )
    )
