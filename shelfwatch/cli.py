"""Stock ledgers and fraud alerts from the command line.

``submit``, ``run``, ``correct`` and ``tail`` share a home folder for their topics, tables and
progress. Each handles what has arrived since it last ran and stops, unless ``--every`` is given.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.times import WireClock
from shelfwatch.jobs.corrections import Corrections
from shelfwatch.jobs.inventory_mirror import InventoryMirror
from shelfwatch.operators.partitions import partition_keys
from shelfwatch.operators.windows import HOPPING, WindowRule
from shelfwatch.plans import records
from shelfwatch.queries import alerts, feeds, ingestion, ledger, reports, streams
from shelfwatch.session import build_session
from shelfwatch.sources import topics
from shelfwatch.sources.calls import stream_call_files
from shelfwatch.sources.tables import SCHEMAS
from shelfwatch.streaming.application import Application, start_on_topics
from shelfwatch.streaming.ingestion import CallGateway
from shelfwatch.streaming.job import trigger_options


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    options.command(options)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query by name."""
    return {
        name: function
        for module in (ingestion, ledger, alerts, reports, feeds, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def submit(options: argparse.Namespace) -> None:
    """Validate the JSON request files in a folder and publish them as transactions."""
    spark = build_session()
    gateway = CallGateway(
        spark,
        f"{options.home}/gateway",
        f"{options.home}/progress/gateway",
        _build_topics(spark, options),
        options.spacing,
        options.wire_clock.reads_twelve_hour,
    )
    gateway.start(
        stream_call_files(spark, options.calls), options.every
    ).awaitTermination()


def run(options: argparse.Namespace) -> None:
    """Decide the published transactions; publish inventory updates, rejections and alerts."""
    application = _build_application(
        options, max_records=options.max_records, strict=options.strict
    )
    if options.seed_from and not application.has_state():
        spark = application.spark
        twelve_hour = options.wire_clock.writes_twelve_hour
        mirror = InventoryMirror(spark, f"{options.home}/seed", twelve_hour)
        mirror.load(spark.read.parquet(options.seed_from))
        application.seed(mirror.stocks())
    start_on_topics(application, options.every).awaitTermination()
    print(f"{application.updates_passed()} inventory updates so far")


def correct(options: argparse.Namespace) -> None:
    """Decide corrected versions of quarantined records, while ``run`` is stopped."""
    application = _build_application(options)
    reader = application.spark.read.schema(SCHEMAS["record_corrections"])
    corrections = Corrections(application)
    corrections.apply(reader.parquet(options.corrections))
    for outcome, count in sorted(
        corrections.judged.read().groupBy("outcome").count().collect()
    ):
        print(f"{count} corrections {outcome} so far")


def tail(options: argparse.Namespace) -> None:
    """Print every record of a topic that has not been shown yet, as a line of JSON."""
    clock = options.wire_clock
    layout = {
        topics.TRANSACTIONS_TOPIC: records.transaction_layout(clock.reads_twelve_hour),
        topics.INVENTORY_TOPIC: records.inventory_layout(clock.writes_twelve_hour),
        topics.REJECTIONS_TOPIC: records.transaction_layout(clock.writes_twelve_hour),
        topics.ALERTS_TOPIC: records.ALERT_LAYOUT,
    }[options.topic]

    def show(batch: DataFrame, _: int) -> None:
        """The lines are fetched a partition at a time, so a batch of any size can be printed."""
        decoded = records.decode_records(batch, layout).drop(
            "record_key", "record_value"
        )
        in_order = decoded.orderBy(*partition_keys(decoded), "log_offset")
        for (line,) in in_order.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(line, flush=True)

    (
        _build_topics(build_session(), options)
        .subscribe(options.topic)
        .writeStream.foreachBatch(show)
        .option("checkpointLocation", f"{options.home}/progress/tail/{options.topic}")
        .trigger(**trigger_options(options.every))
        .start()
        .awaitTermination()
    )


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    function = catalog()[options.name]
    writes = "folder" in inspect.signature(function).parameters
    settings = {"folder": options.folder} if writes else {}
    result = function(build_session(), options.data, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    purposes = {
        name: function.__doc__.splitlines()[0] for name, function in catalog().items()
    }
    print("\n".join(f"{name:<29}{purpose}" for name, purpose in purposes.items()))


def _build_application(options: argparse.Namespace, **settings) -> Application:
    rule = None
    if options.window != "none":
        hop = options.size if options.window == "tumbling" else options.hop
        rule = WindowRule(options.size, hop, options.grace, options.threshold)
    spark = build_session()
    return Application(
        spark,
        f"{options.home}/application",
        f"{options.home}/progress/application",
        rule,
        _build_topics(spark, options),
        wire_clock=options.wire_clock,
        **settings,
    )


def _build_topics(spark: SparkSession, options: argparse.Namespace) -> topics.Topics:
    if options.kafka:
        settings = dict(setting.split("=", 1) for setting in options.kafka_option)
        return topics.KafkaTopics(spark, options.kafka, settings)
    return topics.FolderTopics(spark, f"{options.home}/topics")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shelfwatch", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name, summary = command.__name__, command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(command=command)
        return added

    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--home", required=True, help="folder for topics, tables and progress"
    )
    live.add_argument(
        "--kafka", metavar="SERVERS", help="keep the topics on these Kafka servers"
    )
    live.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )
    live.add_argument(
        "--every", metavar="INTERVAL", help='keep running, e.g. every "10 seconds"'
    )
    live.add_argument(
        "--wire-clock",
        type=WireClock,
        default=WireClock.FULL_DAY,
        metavar="|".join(clock.value for clock in WireClock),
        help="the clock of times in transactions and in the feeds; 12h loses the afternoon",
    )

    submitting = add(submit, live)
    submitting.add_argument(
        "calls", help="folder with one request, or one array of them, per file"
    )
    submitting.add_argument(
        "--spacing", type=int, default=0, help="seconds between array elements"
    )

    windows = argparse.ArgumentParser(add_help=False)
    windows.add_argument(
        "--window", choices=("hopping", "tumbling", "none"), default="hopping"
    )
    for setting in ("size", "hop", "grace"):
        default = getattr(HOPPING, setting)
        windows.add_argument(
            f"--{setting}", type=int, default=default, metavar="SECONDS"
        )
    windows.add_argument(
        "--threshold", type=int, default=HOPPING.threshold, metavar="REJECTIONS"
    )

    running = add(run, live, windows)
    running.add_argument(
        "--max-records", type=int, help="publish after at most so many records"
    )
    running.add_argument(
        "--strict", action="store_true", help="stop at the first bad record"
    )
    running.add_argument(
        "--seed-from", metavar="FEED", help="inventory records to start from"
    )

    add(correct, live, windows).add_argument(
        "corrections", help="Parquet table of corrections"
    )

    add(tail, live).add_argument("topic", choices=topics.ALL_TOPICS)

    querying = add(query)
    querying.add_argument("name", choices=catalog(), metavar="name")
    querying.add_argument("data", help="folder with the Parquet tables")
    querying.add_argument(
        "--output", help="write the result to this new folder instead"
    )
    querying.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    querying.add_argument(
        "--folder", help="unused folder for what the query writes on its way"
    )

    add(queries)
    return parser
