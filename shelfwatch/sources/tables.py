"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfwatch.functions.times import wall_clock_as_utc

RECORD_SCHEMA = (
    "log_offset bigint, record_key binary, record_value binary, logged_at timestamp"
)

SCHEMAS = {
    "stock_transactions": (
        "seq bigint, item_id bigint, item_name string, quantity bigint, price decimal(18,2), "
        "sender_count int, txn_time timestamp, txn_state string, request_type string, "
        "logged_at timestamp"
    ),
    "stock_requests": (
        "request_id bigint, received_at timestamp, item_id bigint, item_name string, "
        "quantity bigint, price double, request_state string"
    ),
    "request_bodies": "request_id bigint, received_at timestamp, body string",
    "request_batches": "batch_id bigint, received_at timestamp, body string",
    "transaction_log": RECORD_SCHEMA,
    "inventory_feed": RECORD_SCHEMA,
    "rejected_feed": RECORD_SCHEMA,
    "alert_feed": RECORD_SCHEMA,
    "fraud_reviews": (
        "review_id bigint, item_id bigint, activity_date date, is_fraud boolean, "
        "reviewed_at timestamp"
    ),
    "record_corrections": (
        "correction_id bigint, log_offset bigint, record_key binary, record_value binary, "
        "corrected_at timestamp"
    ),
}

_MAX_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream, with no ordering guarantee."""
    # The file stream source accepts a single file only as a glob pattern.
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the general-purpose ``events`` table, with ``ts`` as a UTC timestamp."""
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    if dict(events.dtypes)["ts"] == "timestamp_ntz":
        return events.withColumn("ts", wall_clock_as_utc(F.col("ts")))
    return events
