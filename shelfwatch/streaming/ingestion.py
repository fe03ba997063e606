"""Validate incoming requests and publish them as transaction records."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.numbering import number_rows
from shelfwatch.plans import records, requests
from shelfwatch.sources.batch_log import BatchMetadataLog
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.topics import TRANSACTIONS_TOPIC, Topics
from shelfwatch.streaming.job import StreamJob


def _repartition_for_parsing(bodies: DataFrame) -> DataFrame:
    """Rebalance input with few partitions, since parsing costs ten times as much as a shuffle."""
    parallelism = bodies.sparkSession.sparkContext.defaultParallelism
    return (
        bodies.hint("rebalance")
        if bodies.rdd.getNumPartitions() < 2 * parallelism
        else bodies
    )


def _materialize_validated_requests(validated: DataFrame) -> DataFrame:
    """Materialize requests so both outputs share one parse, keeping ``body`` only if invalid."""
    invalid_body = F.expr(f"if({requests.IS_ACCEPTED}, null, body)")
    return materialize(validated.withColumn("body", invalid_body))


class RequestIngestion(StreamJob):
    """Publishes each single request once as a keyed record, or quarantines it with a reason.

    Both outputs include the ``position`` columns, which define the arrival order.
    """

    position: Sequence[str] = ("request_id",)

    def __init__(
        self, spark: SparkSession, output: str, progress: str, twelve_hour: bool = False
    ):
        super().__init__(spark, output, progress)
        self.twelve_hour = twelve_hour
        self.published = self.output_log("transactions")
        self.quarantine = self.output_log("quarantine")

    def validate(self, bodies: DataFrame) -> DataFrame:
        return requests.validate_bodies(bodies)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = _materialize_validated_requests(
            self.validate(_repartition_for_parsing(batch))
        )
        arrival_cols = [*self.position, "received_at"]
        encoded = records.encode_records(
            requests.accepted_transactions(validated, *arrival_cols),
            records.TRANSACTION_LAYOUT,
            arrival_cols,
            twelve_hour=self.twelve_hour,
        )
        invalid = requests.invalid_requests(validated, *arrival_cols, "body")
        run_concurrently(
            self.spark,
            lambda: self.published.append(encoded, batch_id),
            lambda: self.quarantine.append(invalid, batch_id),
        )

    def outcomes(self) -> DataFrame:
        """Return every request from both outputs with its ``outcome`` and transaction columns."""
        schema = records.transaction_layout(self.twelve_hour)
        accepted = records.decode_records(self.published.read(), schema).selectExpr(
            *self.position, "'accepted' as outcome", *records.TRANSACTION_COLUMNS
        )
        invalid = self.quarantine.read().selectExpr(*self.position, "reason as outcome")
        return accepted.unionByName(invalid, allowMissingColumns=True)


class BulkRequestIngestion(RequestIngestion):
    """Ingests bodies containing an array of requests, each up to its first invalid element."""

    position = ("batch_id", "element_index")

    def validate(self, bodies: DataFrame) -> DataFrame:
        return requests.validate_bulk_bodies(bodies)


class CallGateway(StreamJob):
    """Merges single and bulk calls into the application's ordered input topic.

    Calls have a ``call_id``, ``received_at``, ``in_bulk`` and ``body``. Accepted requests get
    consecutive offsets in arrival order, and the rest go to ``quarantine``. The elements of a
    bulk call are timestamped ``spacing`` seconds apart, as if they had been sent individually.
    """

    order = ("received_at", "in_bulk", "call_id", "element_index")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        topics: Topics,
        spacing: int = 0,
        twelve_hour: bool = False,
    ):
        super().__init__(spark, output, progress)
        self.topics = topics
        self.spacing = spacing
        self.twelve_hour = twelve_hour
        self.quarantine = self.output_log("quarantine")
        self.offsets = BatchMetadataLog(spark, f"{progress}/offsets")
        self.identity = BatchMetadataLog(spark, f"{progress}/identity")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = _materialize_validated_requests(
            requests.validate_calls(_repartition_for_parsing(batch), self.spacing)
        )
        start_offset = self.offsets.before(batch_id).get("next", 0)
        accepted = requests.accepted_transactions(validated, *self.order)
        numbered, row_count = number_rows(
            accepted, self.order, "log_offset", start_offset
        )
        # The sender ID has the same lifetime as the offsets, so together they identify a record.
        self.identity.record(0, sender=uuid4().hex)
        sender_id = F.lit(self.identity.read(0)["sender"]).alias("sender")
        encoded = records.encode_records(
            numbered,
            records.TRANSACTION_LAYOUT,
            ["log_offset", F.col("received_at").alias("logged_at"), sender_id],
            twelve_hour=self.twelve_hour,
        )
        invalid = requests.invalid_requests(validated, *self.order, "body")
        run_concurrently(
            self.spark,
            lambda: self.topics.publish(TRANSACTIONS_TOPIC, encoded, batch_id),
            lambda: self.quarantine.append(invalid, batch_id),
        )
        self.offsets.record(batch_id, next=start_offset + row_count)
