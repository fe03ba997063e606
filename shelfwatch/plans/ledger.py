"""Stock ledger that approves or rejects each item's transactions in arrival order.

Stock is not a simple running sum: a shipment that exceeds it is rejected and leaves it unchanged.
For example, after adding 40, a shipment of 200 is rejected and a later shipment of 40 is approved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.fold import fold
from shelfwatch.operators.latest import latest_per_key
from shelfwatch.operators.partitions import partition_keys
from shelfwatch.operators.rules import RunningMaxRule, Rule
from shelfwatch.operators.segments import RowStats, Segments
from shelfwatch.plans.records import TRANSACTION_COLUMNS
from shelfwatch.plans.stock_rule import IS_SHIPMENT, UNITS, StockRule

LEDGER_INPUT_COLUMNS = ("seq", "item_id", "request_type", "quantity", "txn_state")

IS_REJECTED = "txn_state = 'REJECTED'"
IS_MISSING_QUANTITY = f"{IS_SHIPMENT} and quantity is null"
SELLS_OUT = "stock_before > 0 and stock_after <= 0"
RESTOCKS = "stock_before <= 0 and stock_after > 0"

_HAS_INSUFFICIENT_STOCK = f"{IS_SHIPMENT} and stock_before < quantity"
_DECISION = f"""case when {_HAS_INSUFFICIENT_STOCK} then 'REJECTED'
                     when request_type in ('ADD', 'SHIPPING') then 'APPROVED'
                     else txn_state end"""
_STOCK_AFTER = f"""coalesce(case when {_HAS_INSUFFICIENT_STOCK} then stock_before
                                 when {IS_SHIPMENT} then try_subtract(stock_before, quantity)
                                 else try_add(stock_before, {UNITS}) end,
                            raise_error('stock overflows 64 bits'))"""


def skip_reason() -> Column:
    """Return the reason a transaction is invalid, or null if it is valid."""
    return F.when(F.isnull("item_id"), "missing_item").when(
        F.expr(IS_MISSING_QUANTITY), "quantity_required"
    )


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions that have an ``item_id`` and, for shipments, a ``quantity``."""
    return transactions.filter(f"item_id is not null and not ({IS_MISSING_QUANTITY})")


def filter_invalid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transactions that the ledger skips, with a ``reason`` column."""
    return transactions.withColumn("reason", skip_reason()).filter("reason is not null")


def require_quantities(transactions: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job on a shipment with an ``item_id`` but no ``quantity``."""
    error_message_expr = "format_string('the shipment at seq %d has no quantity', seq)"
    passes_check = f"item_id is null or not ({IS_MISSING_QUANTITY})"
    validated_quantity = F.expr(
        f"if({passes_check}, quantity, raise_error({error_message_expr}))"
    )
    return transactions.withColumn("quantity", validated_quantity)


def plan_item_segments(
    transactions: DataFrame, row_count: int | None = None
) -> Segments:
    """Plan per-item segments in arrival order, reusable for the ledger and its subsets."""
    keys = [*partition_keys(transactions), "item_id"]
    return RowStats(transactions.select(*keys, "seq"), row_count).plan(keys, ["seq"])


def decide(
    transactions: DataFrame,
    segments: Segments | None = None,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Approve or reject transactions per ``item_id`` in ``seq`` order, from zero or opening stock.

    Sets ``txn_state`` and adds ``stock_before`` and ``stock_after``. Rows that are neither ADD nor
    SHIPPING leave their state and the stock unchanged. Columns outside ``LEDGER_INPUT_COLUMNS`` are
    passed through, and pruned as usual if unused. If ``event_time`` is present, also adds
    ``window_time``: the running maximum event time per item, used for window assignment.

    ``opening`` has one row per ``item_id``, with its ``stock`` and optionally ``window_time``.
    """
    segments = segments or plan_item_segments(transactions)
    valid_txns = filter_valid_transactions(transactions)
    if opening is not None:
        if partition_keys(opening) != partition_keys(transactions):
            raise ValueError(
                "opening stocks must have partitions exactly if the log has"
            )
        valid_txns = valid_txns.unionByName(
            _opening_stock_to_add_rows(opening), allowMissingColumns=True
        )
    rules: dict[str, Rule] = {"stock_before": StockRule()}
    output_exprs = {"txn_state": _DECISION, "stock_after": _STOCK_AFTER}
    if "event_time" in transactions.columns:
        rules["window_time"] = RunningMaxRule("unix_micros(event_time)")
        output_exprs["window_time"] = (
            f"timestamp_micros(nullif(window_time, {RunningMaxRule.initial}))"
        )
    ledger = fold(valid_txns, segments, **rules).withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    )
    return ledger if opening is None else ledger.filter("seq is not null")


def _opening_stock_to_add_rows(opening: DataFrame) -> DataFrame:
    """Convert opening stock to ADD rows that sort first (no ``seq``), avoiding a skewed join."""
    time_exprs = (
        ["window_time as event_time"] if "window_time" in opening.columns else []
    )
    keys = *partition_keys(opening), "item_id"
    return opening.selectExpr(
        *keys, "'ADD' as request_type", "stock as quantity", *time_exprs
    )


def rejections(ledger: DataFrame) -> DataFrame:
    """Return rejected ledger rows with ``stock``, the unchanged stock level at each rejection."""
    return (
        ledger.filter(IS_REJECTED)
        .withColumnRenamed("stock_after", "stock")
        .drop("stock_before")
    )


def inventory_updates(ledger: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the inventory record after each row. Rejections also update name, price and time."""
    return ledger.selectExpr(
        *extra_cols,
        "item_id",
        "item_name",
        "stock_after as stock",
        "price",
        "txn_time as last_update",
        f"struct({', '.join(TRANSACTION_COLUMNS)}) as latest_transaction",
    )


def current_inventory(transactions: DataFrame) -> DataFrame:
    """Return each item's current stock, latest transaction details and transaction count.

    Only the ledger input columns are folded. Names and prices are reduced per item before any
    shuffle.
    """
    txn_details = filter_valid_transactions(transactions).selectExpr(
        "item_id",
        "item_name",
        "price",
        "txn_time as last_update",
        "seq as last_seq",
        "request_type",
        "quantity",
        "txn_state",
    )
    stock_summary = (
        decide(transactions.select(*LEDGER_INPUT_COLUMNS))
        .groupBy("item_id")
        .agg(
            F.max_by("stock_before", "seq").alias("stock_before"),
            F.count("*").alias("txn_count"),
        )
    )
    return (
        latest_per_key(txn_details, ["item_id"], "last_seq")
        .join(stock_summary, "item_id")
        .selectExpr(
            "item_id",
            "item_name",
            f"{_STOCK_AFTER} as stock",
            "price",
            "last_update",
            "last_seq",
            "request_type as last_request_type",
            "quantity as last_quantity",
            f"{_DECISION} as last_state",
            "txn_count",
        )
    )


def item_totals(ledger: DataFrame) -> DataFrame:
    """Return the closing ``stock``, ``txn_count`` and ``rejected_count`` for each item."""
    return ledger.groupBy("item_id").agg(
        F.max_by("stock_after", "seq").alias("stock"),
        F.count("*").alias("txn_count"),
        F.count_if(F.expr(IS_REJECTED)).alias("rejected_count"),
    )
