"""Topics of keyed records, backed by Kafka or the file system."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.batch_log import BatchLog, stream_folder
from shelfwatch.sources.tables import RECORD_SCHEMA

# Application topic names.
TRANSACTIONS_TOPIC = "inventory-transactions"
INVENTORY_TOPIC = "inventory"
REJECTIONS_TOPIC = "rejected-transactions"
ALERTS_TOPIC = "potential-fraud-alert"
ALL_TOPICS = (TRANSACTIONS_TOPIC, INVENTORY_TOPIC, REJECTIONS_TOPIC, ALERTS_TOPIC)


class Topics(Protocol):
    """Transport for records with ``log_offset``, ``record_key``, ``record_value``, ``logged_at``.

    Records may also include a ``log_partition`` and the ``sender`` that assigned their offsets.
    """

    def subscribe(self, topic: str) -> DataFrame:
        """Stream a topic from its earliest record."""

    def publish(self, topic: str, records: DataFrame, batch_id: int) -> None:
        """Append one batch of records to a topic."""

    def read(self, topic: str) -> DataFrame:
        """Read all records published so far as a batch DataFrame."""


class FolderTopics:
    """One Parquet log per topic under a root directory. Publishing is exactly-once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def subscribe(self, topic: str) -> DataFrame:
        log = BatchLog(self.spark, self.path(topic))
        log.folder.make_folder()
        schema = log.schema() if log.has_schema() else RECORD_SCHEMA
        return stream_folder(self.spark, self.path(topic), schema)

    def publish(self, topic: str, records: DataFrame, batch_id: int) -> None:
        BatchLog(self.spark, self.path(topic)).append(records.drop("sender"), batch_id)

    def read(self, topic: str) -> DataFrame:
        return BatchLog(self.spark, self.path(topic)).read()


class KafkaTopics:
    """Kafka-backed topics. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Publishing is at-least-once: a micro-batch that fails midway resends its records. Each record
    carries the sender's offset in a header, which the application uses for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def subscribe(self, topic: str) -> DataFrame:
        return from_kafka_rows(
            self.spark.readStream.load(format="kafka", **self._reading(topic))
        )

    def publish(self, topic: str, records: DataFrame, batch_id: int) -> None:
        to_kafka_rows(records).write.save(format="kafka", topic=topic, **self.options)

    def read(self, topic: str) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.load(format="kafka", **self._reading(topic))
        )

    def _reading(self, topic: str) -> dict[str, str]:
        defaults = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return defaults | self.options


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, including the partition and any sender offset."""

    def get_header_sql(name: str) -> str:
        return f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"

    return df.selectExpr(
        "partition as log_partition",
        "offset as log_offset",
        "key as record_key",
        "value as record_value",
        "timestamp as logged_at",
        f"{get_header_sql('sender')} as sender",
        f"if(sender is null, null, try_cast({get_header_sql('sender_offset')} as bigint)) as sender_offset",
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to rows for the Kafka sink.

    Per-key ordering is only guaranteed within a single producer, so all records for a key go to
    one task. Records with a null key need no ordering and are distributed across tasks.
    """
    header_columns = {"sender_offset": "log_offset", "sender": "sender"}
    headers = (
        f"struct('{name}' as key, binary(string({column})) as value)"
        for name, column in header_columns.items()
        if column in records.columns
    )
    return (
        records.repartition(
            "record_key", F.expr("if(record_key is null, log_offset, null)")
        )
        .sortWithinPartitions("log_offset")
        .selectExpr(
            "record_key as key",
            "record_value as value",
            f"array({', '.join(headers)}) as headers",
        )
    )
