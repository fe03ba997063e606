"""Shared input readers and working directories for the queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans.ledger import LEDGER_INPUT_COLUMNS
from shelfwatch.sources.folders import Location
from shelfwatch.sources.replay import Replay
from shelfwatch.sources.scratch import new_workspace
from shelfwatch.sources.tables import read_table

logger = logging.getLogger(__name__)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of typed transactions, before the ledger approves or rejects them."""
    return read_table(spark, data_dir, "stock_transactions")


class Workspace:
    """The ``inbox``, ``output`` and ``progress`` directories for a single query run.

    The root is ``folder``, which must be empty, or by default a new directory under the shared
    scratch folder. The root path is logged.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None):
        if folder and Location(spark, folder).names():
            raise ValueError(f"{folder} is not empty")
        self.spark = spark
        self.root = folder or new_workspace(spark, name)
        logger.info("%s writes to %s", name, self.root)
        self.inbox = f"{self.root}/inbox"
        self.output = f"{self.root}/output"
        self.progress = f"{self.root}/progress"

    def write(self, df: DataFrame, table_name: str) -> DataFrame:
        """Write a Parquet table to the output directory and read it back."""
        path = f"{self.output}/{table_name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replay_transactions(
        self, data_dir: str, *extra_columns: str, pieces: int = 3
    ) -> Replay:
        """Replay the ledger input columns and ``extra_columns`` as a stream in ``seq`` order."""
        input_df = transactions(self.spark, data_dir).select(
            *LEDGER_INPUT_COLUMNS, *extra_columns
        )
        return Replay(input_df, "seq", self.inbox, pieces)

    def replay_records(self, data_dir: str, table_name: str, pieces: int = 2) -> Replay:
        """Replay a table of keyed records as a stream in offset order."""
        return Replay(
            read_table(self.spark, data_dir, table_name),
            "log_offset",
            self.inbox,
            pieces,
        )
