"""Stock and demand reports derived from the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.prices import MONEY_TYPE, total_value
from shelfwatch.functions.times import MICROS, utc_date
from shelfwatch.operators.asof import asof_join
from shelfwatch.operators.first_reach import find_first_reach
from shelfwatch.operators.latest import latest_per_key
from shelfwatch.operators.running import (
    latest,
    next_row,
    previous_row,
    settled,
    tally,
    total,
    with_running_aggregates,
)
from shelfwatch.operators.segments import plan_segments
from shelfwatch.plans import ledger
from shelfwatch.plans.ledger import (
    IS_REJECTED,
    RESTOCKS,
    SELLS_OUT,
    decide,
    plan_item_segments,
)
from shelfwatch.plans.requests import normalized_type_sql
from shelfwatch.sources.scratch import materialize

IS_POSITIVE_SHIPMENT = "request_type = 'SHIPPING' and quantity > 0"


def dated_ledger(transactions: DataFrame) -> DataFrame:
    """Build the ledger with ``log_date``, the UTC date on which each row was logged."""
    return decide(transactions.withColumn("log_date", utc_date("logged_at")))


def daily_balances(transactions: DataFrame) -> DataFrame:
    """Summarize each item's stock balances and movements for every day it has transactions."""
    is_shipped = "request_type = 'SHIPPING' and txn_state = 'APPROVED'"
    return (
        dated_ledger(transactions)
        .groupBy("item_id", "log_date")
        .agg(
            F.min_by("stock_before", "seq").alias("opening_stock"),
            F.expr(
                "sum(if(request_type = 'ADD', coalesce(quantity, 0), 0)) as added_units"
            ),
            F.expr(f"sum(if({is_shipped}, quantity, 0)) as shipped_units"),
            F.max_by("stock_after", "seq").alias("closing_stock"),
            F.min("stock_after").alias("lowest_stock"),
            F.count_if(F.expr(IS_REJECTED)).alias("rejected_count"),
        )
    )


def daily_valuation(transactions: DataFrame) -> DataFrame:
    """Compute total inventory size and value at the end of each day.

    To avoid forward-filling inactive items, each item contributes deltas only on days when it has
    transactions. The totals are a running sum of those deltas by date.
    """
    movements = dated_ledger(transactions).selectExpr(
        "item_id", "log_date", "seq", "stock_after as stock", "price"
    )
    # From here each item has one row per day, so the date range bounds the window partition size.
    item_window = Window.partitionBy("item_id").orderBy("log_date")
    positions = latest_per_key(movements, ["item_id", "log_date"], "seq").withColumn(
        "held", F.max(F.struct("seq", "stock", "price")).over(item_window)
    )
    units = F.greatest("held.stock", F.lit(0))
    metrics = {
        "known_items": F.isnotnull("held").cast("bigint"),
        "stocked_items": (units > 0).cast("bigint"),
        "total_units": units,
        "total_value": total_value(units, "held.price"),
        "unpriced_items": ((units > 0) & F.isnull("held.price")).cast("bigint"),
    }
    deltas = positions.withColumns(metrics).withColumns(
        {
            name: F.col(name) - F.lag(name, default=0).over(item_window)
            for name in metrics
        }
    )
    daily_deltas = materialize(
        deltas.groupBy("log_date").agg(*(F.sum(n).alias(n) for n in metrics))
    )
    segments = plan_segments(daily_deltas, [], ["log_date"])
    totals = with_running_aggregates(
        daily_deltas, segments, **{name: total(name) for name in metrics}
    )
    return totals.withColumn("total_value", F.col("total_value").cast(MONEY_TYPE))


def fill_rates(transactions: DataFrame) -> DataFrame:
    """Compute each item's fill rate and the value of its shipped and rejected demand."""
    is_rejected = F.expr(IS_REJECTED)
    value = total_value("quantity", "price")
    shipped_units = F.sum(F.when(is_rejected, 0).otherwise(F.col("quantity")))
    return (
        decide(transactions)
        .filter(IS_POSITIVE_SHIPMENT)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("shipment_count"),
            F.count_if(is_rejected).alias("rejected_count"),
            F.sum("quantity").alias("requested_units"),
            shipped_units.alias("shipped_units"),
            (shipped_units / F.sum("quantity")).alias("fill_rate"),
            F.sum(F.when(~is_rejected, value).otherwise(0)).alias("shipped_value"),
            F.sum(F.when(is_rejected, value).otherwise(0)).alias("rejected_value"),
        )
    )


def stock_at_requests(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Look up the stock as of each shipping request's arrival and flag whether it sufficed."""
    shipments = (
        requests.filter(f"{normalized_type_sql()} = 'SHIPPING'")
        .select("request_id", "item_id", "quantity", "received_at")
        .dropna()
    )
    history = materialize(
        decide(transactions).select("item_id", "logged_at", "seq", "stock_after")
    )
    matched = asof_join(
        shipments,
        history,
        ["item_id"],
        ("received_at", "request_id"),
        ("logged_at", "seq"),
    )
    return matched.selectExpr(
        "request_id",
        "item_id",
        "quantity",
        "match.seq as ledger_seq",
        "coalesce(match.stock_after, 0) as stock",
    ).withColumn("would_ship", F.expr("stock >= quantity"))


def stockouts(transactions: DataFrame) -> DataFrame:
    """Return each stockout period, from sellout to restock, with the demand rejected during it."""
    segments = plan_item_segments(transactions)
    stockout_events = decide(transactions, segments).filter(
        f"{SELLS_OUT} or {RESTOCKS} or {IS_REJECTED} and stock_after <= 0"
    )
    start_seq = latest(F.expr(f"if({SELLS_OUT}, seq, null)"))
    return (
        with_running_aggregates(
            settled(stockout_events, segments), segments, start_seq=start_seq
        )
        .filter("start_seq is not null")
        .groupBy("item_id", "start_seq")
        .agg(
            F.expr(f"max(if({RESTOCKS}, seq, null)) as end_seq"),
            F.expr(f"max(if({SELLS_OUT}, logged_at, null)) as started_at"),
            F.expr(f"max(if({RESTOCKS}, logged_at, null)) as ended_at"),
            F.expr(f"count_if({IS_REJECTED}) as rejected_count"),
            F.expr(
                f"sum(if({IS_REJECTED}, coalesce(quantity, 0), 0)) as rejected_units"
            ),
        )
    )


def find_stock_recoveries(transactions: DataFrame) -> DataFrame:
    """For each rejected shipment, find the first later row that leaves enough stock to fill it.

    Only rows that increase the stock can match, so other candidates are filtered out first.
    """
    segments = plan_item_segments(transactions)
    events = (
        decide(transactions, segments)
        .selectExpr(
            "item_id",
            "seq",
            "stock_before",
            "unix_micros(logged_at) as micros",
            "if(stock_after > stock_before, stock_after, null) as raised_to",
            f"if({IS_REJECTED} and request_type = 'SHIPPING', quantity, null) as quantity",
        )
        .dropna(how="all", subset=["raised_to", "quantity"])
    )
    return find_first_reach(
        events, segments, "raised_to", "quantity", ["seq", "micros"]
    ).selectExpr(
        "seq",
        "item_id",
        "quantity",
        "quantity - stock_before as shortfall",
        "reached.seq as covered_seq",
        f"(reached.micros - micros) / {MICROS} as wait_seconds",
    )


def attribute_versions(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each item's name and price, with validity ranges."""
    segments = plan_item_segments(transactions)
    attributes = ["item_name", "price"]
    history = ledger.filter_valid_transactions(transactions).select(
        "item_id", "seq", "logged_at", *attributes
    )
    flagged = with_running_aggregates(
        history,
        segments,
        before=previous_row(*attributes),
        after=next_row("seq"),
        ordinal=tally(),
    ).withColumn("starts_version", ~F.struct(*attributes).eqNullSafe(F.col("before")))

    # Keep each item's last row, which is needed to compute txn_count for its current version.
    boundaries = flagged.filter("starts_version or after is null").drop(
        "before", "after"
    )
    versioned = with_running_aggregates(
        settled(boundaries, segments),
        segments,
        version_number=tally("starts_version"),
        edge=next_row("seq", "logged_at", "ordinal", "starts_version"),
    )
    return versioned.filter("starts_version").selectExpr(
        "item_id",
        "version_number",
        *attributes,
        "seq as from_seq",
        "if(edge.starts_version, edge.seq, null) as to_seq",
        "logged_at as valid_from",
        "if(edge.starts_version, edge.logged_at, null) as valid_to",
        "coalesce(edge.ordinal, ordinal) - ordinal + if(edge.starts_version, 0, 1) as txn_count",
    )


def deduplicate_retries(transactions: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``seq`` and ``logged_at``, keeping the lowest ``seq``.

    Rows with a null ``txn_time`` are never treated as duplicates.
    """
    df = transactions.drop("logged_at")
    dedup_keys = df.drop("seq").columns
    originals = (
        df.filter("txn_time is not null")
        .groupBy(*dedup_keys)
        .agg(F.min("seq").alias("seq"))
    )
    return originals.unionByName(df.filter("txn_time is null"))


def retry_effects(transactions: DataFrame) -> DataFrame:
    """Compare stock and rejection counts before and after deduplication for items with retries."""
    segments = plan_item_segments(transactions)
    originals = deduplicate_retries(
        ledger.filter_valid_transactions(transactions)
    ).select(*ledger.LEDGER_INPUT_COLUMNS)
    actual_totals, deduplicated_totals = run_concurrently(
        transactions.sparkSession,
        lambda: ledger.item_totals(decide(transactions, segments)),
        lambda: ledger.item_totals(decide(settled(originals, segments), segments)),
    )
    return (
        actual_totals.alias("booked")
        .join(deduplicated_totals.alias("clean"), "item_id")
        .selectExpr(
            "item_id",
            "booked.txn_count - clean.txn_count as retry_count",
            "booked.stock",
            "booked.rejected_count",
            "clean.stock as clean_stock",
            "clean.rejected_count as clean_rejected_count",
        )
        .filter("retry_count > 0")
    )
