"""Directory layout and raw input records for streaming job tests."""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.plans import records
from shelfwatch.sources.batch_log import BatchLog, stream_folder
from tests.support.scenarios import add, make_oversized_shipments, make_shipping_request

# Two bursts, then a transaction that closes all windows. The second burst includes a rejection
# with a null event time and a late rejection.
SAMPLE_TRANSACTIONS = [
    add(1, 50),
    *make_oversized_shipments(1, 14, 3),
    make_shipping_request(1, 50, 17),
    *make_oversized_shipments(2, 8, 14),
]
SAMPLE_TRANSACTIONS += [
    make_shipping_request(2, 1, None),
    make_shipping_request(3, 1, 30),
    *make_oversized_shipments(2, 6, 22),
    make_shipping_request(1, 1, 2),
    make_shipping_request(3, 1, 90),
]


class Deployment:
    """Holds a streaming job's directories and appends input batches to its inbox."""

    def __init__(self, spark, root: Path):
        self.places = spark, f"{root}/output", f"{root}/progress"
        self.inbox = BatchLog(spark, f"{root}/inbox")

    def deliver(self, df: DataFrame) -> DataFrame:
        self.inbox.append(df, self.inbox.next_batch())
        return stream_folder(df.sparkSession, self.inbox.folder.path, df.schema)


def to_log_records(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    passthrough_cols = [*extra_cols, F.col("seq").alias("log_offset"), "logged_at"]
    return records.encode_records(
        transactions, records.TRANSACTION_LAYOUT, passthrough_cols
    )


def list_paths_recursively(directory) -> set[Path]:
    return set(Path(directory).rglob("*"))
