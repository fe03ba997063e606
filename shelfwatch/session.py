"""SparkSession builder with settings tuned for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON parsing is CPU-intensive, so preserve parallelism even for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Watermarked windows hold a whole micro-batch in state, which must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a call site for every column expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelfwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
