"""Queries that ingest requests and convert transactions to and from the wire format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions.times import format_wire_time, parse_wire_time
from shelfwatch.plans import records, requests
from shelfwatch.queries.workspace import Workspace, transactions
from shelfwatch.sources.tables import read_table, stream_table
from shelfwatch.streaming.ingestion import BulkRequestIngestion, RequestIngestion

TRANSACTION_FIELDS = (
    "item_id",
    "item_name",
    "quantity",
    "price",
    "request_type",
    "txn_state",
    "txn_time",
)
RECORD_TEXT_EXPRS = (
    "hex(record_key) as key_hex",
    "string(record_value) as record_json",
)


def ingest_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish single JSON requests as keyed transactions and return each request's outcome."""
    workspace = Workspace(spark, "requests", folder)
    job = RequestIngestion(spark, workspace.output, workspace.progress)
    job.run(stream_table(spark, data_dir, "request_bodies"))
    return job.outcomes().select("request_id", "outcome", *TRANSACTION_FIELDS)


def ingest_request_batches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each bulk request up to its first invalid element and return one row per element."""
    workspace = Workspace(spark, "bulk-requests", folder)
    job = BulkRequestIngestion(spark, workspace.output, workspace.progress)
    job.run(stream_table(spark, data_dir, "request_batches"))
    return job.outcomes().select(
        "batch_id", "element_index", "outcome", *TRANSACTION_FIELDS
    )


def validate_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write valid requests as transactions, quarantine the rest and return one row per request."""
    workspace = Workspace(spark, "validation", folder)
    requests_df = read_table(spark, data_dir, "stock_requests")
    validated_df = requests.validate(requests_df.withColumn("sent", F.struct("*")))
    run_concurrently(
        spark,
        lambda: workspace.write(
            requests.accepted_transactions(validated_df, "request_id"), "transactions"
        ),
        lambda: workspace.write(
            requests.invalid_requests(validated_df, "sent.*"), "quarantine"
        ),
    )
    return validated_df.select(
        "request_id", "outcome", "request_type", "price", "txn_time"
    )


def decode_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Deduplicate the raw log by offset and decode it. With ``strict``, fail on a bad record."""
    log_df = read_table(spark, data_dir, "transaction_log")
    return records.deduplicate_and_decode(
        log_df, records.TRANSACTION_LAYOUT_12H, strict
    ).select("log_offset", "status", "key_item_id", *TRANSACTION_FIELDS, "sender_count")


def encode_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export transactions as keyed JSON with 12-hour times and return hex keys and JSON text."""
    encoded_df = records.encode_records(
        transactions(spark, data_dir),
        records.TRANSACTION_LAYOUT,
        ["seq"],
        twelve_hour=True,
    )
    return (
        Workspace(spark, "export", folder)
        .write(encoded_df, "records")
        .selectExpr("seq", *RECORD_TEXT_EXPRS)
    )


def convert_wire_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each timestamp through the 12-hour and 24-hour formats and flag mismatches."""
    return (
        transactions(spark, data_dir)
        .select(
            "seq",
            format_wire_time("txn_time", twelve_hour=True).alias("wire_12h"),
            format_wire_time("txn_time", twelve_hour=False).alias("wire_24h"),
        )
        .withColumn("read_12h", parse_wire_time("wire_12h", twelve_hour=True))
        .withColumn("read_24h", parse_wire_time("wire_24h", twelve_hour=False))
        .withColumn("damaged", F.expr("read_12h != read_24h"))
    )
