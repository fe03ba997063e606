"""End-to-end pipeline from request bodies to alerts."""

from pyspark.sql import DataFrame

from shelfwatch.operators.windows import WindowRule
from shelfwatch.sources.topics import TRANSACTIONS_TOPIC, FolderTopics
from shelfwatch.streaming.application import Application
from shelfwatch.streaming.ingestion import CallGateway


def process_calls(
    calls: DataFrame, output: str, checkpoint_dir: str, rule: WindowRule
) -> Application:
    """Process the stream's new calls since the last run, from ingestion through alerting.

    The four ``topics``, the ``gateway``'s rejected requests and the ``application``'s tables are
    written under ``output``.
    """
    spark = calls.sparkSession
    topics = FolderTopics(spark, f"{output}/topics")
    CallGateway(spark, f"{output}/gateway", f"{checkpoint_dir}/gateway", topics).run(
        calls
    )
    application_dirs = f"{output}/application", f"{checkpoint_dir}/application"
    application = Application(spark, *application_dirs, rule, topics)
    application.run(topics.subscribe(TRANSACTIONS_TOPIC))
    return application
