"""Streams of raw API calls: ``call_id``, ``received_at``, ``in_bulk`` and ``body``."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.tables import file_stream


def merge_calls(single_bodies: DataFrame, bulk_bodies: DataFrame) -> DataFrame:
    """Union the calls captured from the single-request and bulk endpoints."""
    return single_bodies.selectExpr(
        "request_id as call_id", "received_at", "false as in_bulk", "body"
    ).union(bulk_bodies.selectExpr("batch_id", "received_at", "true", "body"))


def stream_call_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream a directory in which each file is one call: a JSON request or an array of requests.

    The file path is used as ``call_id`` and its modification time as ``received_at``.
    """
    return (
        file_stream(spark)
        .text(input_dir, wholetext=True, recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path as call_id",
            "_metadata.file_modification_time as received_at",
            r"value rlike r'\A\s*\[' as in_bulk",
            "value as body",
        )
    )
