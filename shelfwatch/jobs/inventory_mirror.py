"""Mirror the published inventory feed into a table and restore the ledger from it."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.partitions import partition_keys
from shelfwatch.plans import ledger, records
from shelfwatch.plans.feed_quality import filter_keyed_updates
from shelfwatch.sources.batch_log import BatchLog
from shelfwatch.sources.keyed_table import DELETED_COLUMN, KeyedTable
from shelfwatch.sources.scratch import materialize, scratch_scope


class InventoryMirror:
    """Stores the latest valid update per item. An empty record (tombstone) deletes the item.

    The highest offset is kept for each key, so loads may overlap, repeat or arrive out of order.
    """

    def __init__(self, spark: SparkSession, output: str, twelve_hour: bool = False):
        self.spark = spark
        self.layout = records.inventory_layout(twelve_hour)
        self.table = KeyedTable(
            spark, f"{output}/inventory", ["item_id"], version="last_offset"
        )
        self.quarantine = BatchLog(spark, f"{output}/quarantine")

    def load(self, feed: DataFrame) -> None:
        """Merge raw feed records into the table, quarantining any that cannot be decoded."""
        with scratch_scope():
            decoded_df = materialize(
                records.deduplicate_and_decode(feed, self.layout).drop(
                    "latest_transaction"
                )
            )
            valid_df, invalid_df = records.split_unreadable(
                decoded_df, empty_deletes=True
            )
            changes = filter_keyed_updates(valid_df).selectExpr(
                *partition_keys(valid_df),
                "key_item_id as item_id",
                "item_name",
                "stock",
                "price",
                "last_update",
                "log_offset as last_offset",
                f"status = 'empty' as {DELETED_COLUMN}",
            )
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append(
                    invalid_df, self.quarantine.next_batch()
                ),
                lambda: self.table.merge(changes),
            )

    def stocks(self) -> DataFrame:
        """Return stock levels to use as a ledger's opening stock or to seed an ``Application``."""
        items = self.table.read()
        return items.selectExpr(
            *partition_keys(items), "item_id", "coalesce(stock, 0) as stock"
        )

    def continue_ledger(self, transactions: DataFrame) -> DataFrame:
        """Apply transactions to the mirrored stock; return opening and closing stock per item."""
        opening_df = self.stocks()
        ledger_df = ledger.decide(
            transactions.select(*ledger.LEDGER_INPUT_COLUMNS), opening=opening_df
        )
        return (
            opening_df.withColumnRenamed("stock", "saved_stock")
            .join(ledger.item_totals(ledger_df), "item_id", "full")
            .selectExpr(
                "item_id",
                "saved_stock is not null as restored",
                "coalesce(saved_stock, 0) as opening_stock",
                "coalesce(stock, saved_stock) as closing_stock",
                "coalesce(txn_count, 0) as txn_count",
                "coalesce(rejected_count, 0) as rejected_count",
            )
        )
