"""Append-only logs for outputs and progress, with consecutive batch IDs starting at 0.

Batch writes are idempotent. When a failed micro-batch or scheduled run is retried, the writes
it already completed are skipped, which gives every output exactly-once semantics.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.sources.folders import Location, OwnedLocation
from shelfwatch.sources.measured import write_with_metrics
from shelfwatch.sources.tables import file_stream

BATCH_COLUMN = "batch"
_PREFIX = f"{BATCH_COLUMN}="


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Recursively stream the Parquet files under a directory, starting from the earliest."""
    return (
        file_stream(spark)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


class _BatchDirectory:
    """A directory with one ``batch=<n>`` entry per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def has(self, batch_id: int) -> bool:
        return self._entry(batch_id).exists()

    def next_batch(self) -> int:
        """Return the next batch ID. This lists the directory, which micro-batches never need."""
        names = (name for name in self.folder.names() if name.startswith(_PREFIX))
        return max((int(name.removeprefix(_PREFIX)) + 1 for name in names), default=0)

    def _entry(self, batch_id: int) -> Location:
        return self.folder / f"{_PREFIX}{batch_id}"


class BatchLog(_BatchDirectory):
    """An append-only Parquet table, partitioned by batch and optionally by additional columns."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)
        self._own: dict[int, OwnedLocation] = {}

    def append(self, rows: DataFrame, batch_id: int, **metric_exprs: str) -> DataFrame:
        """Write ``rows`` as the given batch unless it already exists, and return the stored rows.

        ``metric_exprs`` are SQL aggregates computed during the write and saved with the batch.
        """

        def write_batch(staging: Location) -> None:
            output_df = (
                rows.hint("rebalance", *self.partition_by)
                if self.partition_by
                else rows
            )
            if metrics := write_with_metrics(
                output_df, staging.path, metric_exprs, self.partition_by
            ):
                (staging / "_figures").write_text(json.dumps(metrics))

        schema = rows.schema
        (self.folder / "_schema").create_once(
            lambda staging: staging.write_text(schema.json())
        )
        if batch_dir := self._entry(batch_id).create_once(write_batch):
            self._own[batch_id] = batch_dir
        return self._scan(schema, [batch_id]).selectExpr(*schema.names)

    def expire(self, before: int) -> None:
        """Delete this instance's batches with IDs below ``before``. Other runs' are retained."""
        for batch_id in [owned_id for owned_id in self._own if owned_id < before]:
            self._own.pop(batch_id).discard()

    def figures(self, batch_id: int) -> dict:
        return json.loads((self._entry(batch_id) / "_figures").read_text())

    def read(
        self, batch_ids: Sequence[int] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default), optionally including the batch ID column."""
        schema = self.schema()
        return self._scan(schema, batch_ids).selectExpr(
            *schema.names, *[BATCH_COLUMN] * with_batch
        )

    def has_schema(self) -> bool:
        return (self.folder / "_schema").exists()

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads((self.folder / "_schema").read_text()))

    def _scan(self, schema: StructType, batch_ids: Sequence[int] | None) -> DataFrame:
        root = self.folder.path
        paths = (
            [root] if batch_ids is None else [self._entry(n).path for n in batch_ids]
        )
        read_schema = StructType(list(schema.fields)).add(BATCH_COLUMN, "long")
        return (
            self.spark.read.schema(read_schema).option("basePath", root).parquet(*paths)
        )


class BatchMetadataLog(_BatchDirectory):
    """Per-batch JSON metadata, such as offsets, stream time or row counts."""

    def record(self, batch_id: int, /, **values: object) -> None:
        self._entry(batch_id).create_once(
            lambda staging: staging.write_text(json.dumps(values))
        )

    def read(self, batch_id: int) -> dict:
        return json.loads(self._entry(batch_id).read_text())

    def before(self, batch_id: int) -> dict:
        """Return the previous batch's metadata, or an empty dict for the first batch."""
        return self.read(batch_id - 1) if batch_id else {}

    def latest(self) -> dict:
        return self.before(self.next_batch())

    def table(self, schema: str) -> DataFrame:
        """Return all metadata as a DataFrame with one row per batch."""
        return self.spark.read.schema(schema).json(self.folder.path)
