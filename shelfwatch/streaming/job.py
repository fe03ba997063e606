"""Base class for streaming jobs that apply the batch operators to each micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.sources.batch_log import BatchLog
from shelfwatch.sources.folders import Location
from shelfwatch.sources.scratch import scratch_scope

Consumer = Callable[[DataFrame], object]
"""Callback that receives a processing step's output for one batch."""


class StreamJob(ABC):
    """A job that writes results under ``output`` and checkpoints and state under ``progress``.

    Spark retries a failed micro-batch with the same batch ID and rows. ``process`` must therefore
    read state only from earlier batches and write only under the current batch ID.
    """

    def __init__(self, spark: SparkSession, output: str, progress: str):
        self.spark = spark
        self.output = output
        self.progress = progress

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def run(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job; with an ``interval`` such as ``"10 seconds"`` it runs until stopped."""
        checkpoint = Location(self.spark, self.progress) / "stream"
        if not checkpoint.exists() and Location(self.spark, self.output).names():
            raise ValueError(
                f"{self.output} holds results that {self.progress} knows nothing of"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(_bind_to_session(batch, self.spark), batch_id)

        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger_options(interval))
            .start()
        )

    def output_log(self, name: str, partition_by: Sequence[str] = ()) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/{name}", partition_by)


def _bind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Return the micro-batch bound to the job's SparkSession.

    Each query start creates a new session with its own Python workers and generated code.
    Using the job's session allows both to be reused across runs.
    """
    view_name = f"batch_{uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def trigger_options(interval: str | None) -> dict:
    """Return trigger options: ``processingTime`` if ``interval`` is set, else ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}
