"""Stock ledger queries over the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.strict_json import RecordSchema
from shelfwatch.jobs.inventory_mirror import InventoryMirror
from shelfwatch.jobs.ledger_runs import load_new_transactions, write_ledger
from shelfwatch.operators.fold import fold
from shelfwatch.plans import ledger, lots, records, shelves
from shelfwatch.queries.ingestion import RECORD_TEXT_EXPRS
from shelfwatch.queries.workspace import Workspace, transactions
from shelfwatch.sources.replay import split_by_range
from shelfwatch.sources.tables import read_table


def inventory_ledger(
    spark: SparkSession, data_dir: str, strict: bool = False, folder: str | None = None
) -> DataFrame:
    """Approve or reject each transaction based on its item's stock, and quarantine invalid ones.

    With ``strict``, a shipment without a quantity fails the run instead.
    """
    workspace, history_df = Workspace(spark, "ledger", folder), transactions(
        spark, data_dir
    )
    if strict:
        history_df = ledger.require_quantities(history_df)
    ledger_df, _ = run_concurrently(
        spark,
        lambda: ledger.decide(history_df.select(*ledger.LEDGER_INPUT_COLUMNS)),
        lambda: workspace.write(
            ledger.filter_invalid_transactions(history_df), "quarantine"
        ),
    )
    return ledger_df


def inventory_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full inventory record after each transaction, with that transaction nested."""
    return ledger.inventory_updates(ledger.decide(transactions(spark, data_dir)), "seq")


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's final stock with the name, price and outcome of its latest transaction."""
    return ledger.current_inventory(transactions(spark, data_dir))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected transaction with the stock available at the time."""
    ledger_df = ledger.decide(transactions(spark, data_dir))
    return ledger.rejections(ledger_df).drop("txn_state", "logged_at")


def publish_inventory_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the full inventory feed from history as keyed JSON records."""
    return _publish_records(
        inventory_changelog(spark, data_dir), records.INVENTORY_LAYOUT, folder
    )


def publish_rejection_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the full rejection feed from history as keyed JSON records."""
    ledger_df = ledger.decide(transactions(spark, data_dir))
    return _publish_records(
        ledger.rejections(ledger_df), records.TRANSACTION_LAYOUT, folder
    )


def _publish_records(
    rows: DataFrame, schema: RecordSchema, folder: str | None
) -> DataFrame:
    encoded_df = records.encode_records(rows, schema, ["seq"])
    stored_df = Workspace(rows.sparkSession, "feed", folder).write(
        encoded_df, "records"
    )
    return stored_df.selectExpr("seq", *RECORD_TEXT_EXPRS)


def keyed_fold(spark: SparkSession, data_dir: str, capacity: int = 1000) -> DataFrame:
    """Fold each item's stock movements with a custom rule that limits stock to ``capacity``."""
    history_df = transactions(spark, data_dir)
    movements_df = shelves.stock_movements(history_df)
    segments = ledger.plan_item_segments(history_df)
    return shelves.capacity_summary(
        fold(movements_df, segments, shelf=shelves.capacity_rule(capacity))
    )


def stock_lot_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO cost of each shipment and the value of the remaining stock."""
    return lots.lot_costs(transactions(spark, data_dir))


def ledger_run_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the ledger and return the metrics observed during that run as a single row."""
    history_df = transactions(spark, data_dir).select(
        *ledger.LEDGER_INPUT_COLUMNS, "txn_time"
    )
    metrics = write_ledger(
        history_df, Workspace(spark, "watched-ledger", folder).output
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in metrics.items()
            )
        )
        .withColumn("max_txn_time", F.timestamp_micros("max_txn_micros"))
        .drop("max_txn_micros")
    )


def incremental_ledger_load(
    spark: SparkSession, data_dir: str, runs: int = 2, folder: str | None = None
) -> DataFrame:
    """Load a stored ledger incrementally over several runs, and summarise it per day."""
    workspace = Workspace(spark, "ledger-load", folder)
    history_df = transactions(spark, data_dir).select(
        *ledger.LEDGER_INPUT_COLUMNS, "logged_at"
    )
    for batch_df in split_by_range(history_df, "seq", runs):
        stored_ledger = load_new_transactions(
            batch_df, workspace.output, workspace.progress
        )
    return (
        stored_ledger.rows.read()
        .groupBy("log_date")
        .agg(
            F.count("*").alias("txn_count"),
            F.expr("count_if(txn_state = 'APPROVED') as approved_count"),
            F.expr("count_if(txn_state = 'REJECTED') as rejected_count"),
            F.expr("sum(stock_after - stock_before) as net_units"),
            F.max("seq").alias("last_seq"),
        )
    )


def restore_stock_from_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Restore each item's stock from the inventory feed, then apply new transactions."""
    mirror = InventoryMirror(
        spark, Workspace(spark, "restore", folder).output, twelve_hour=True
    )
    mirror.load(read_table(spark, data_dir, "inventory_feed"))
    return mirror.continue_ledger(transactions(spark, data_dir))
