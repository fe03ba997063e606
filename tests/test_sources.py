"""Tests for keyed tables, scratch storage, file streams and Kafka row conversion."""

import os
import re
import time
from pathlib import Path

from shelfwatch.queries import feeds
from shelfwatch.sources.calls import stream_call_files
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.scratch import materialize, scratch_scope, get_shared_folder
from shelfwatch.sources.tables import read_table
from shelfwatch.sources.topics import to_kafka_rows
from tests.support.frames import (
    create_df,
    collect_rows,
    settings,
    collect_sorted_tuples,
)


def changes(spark, *rows: tuple):
    records = [dict(zip(("key", "version", "deleted"), row)) for row in rows]
    return create_df(spark, records, "key string, version int, deleted boolean")


def test_merge_applies_latest_batch_and_keeps_earlier_states_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    assert table.read() is None
    table.merge(changes(spark, ("a", 9, False), ("b", 1, False)))
    table.merge(changes(spark, ("a", 2, False), ("b", 2, True)))
    table.merge(changes(spark, ("b", 3, False)))
    table.merge(changes(spark, ("b", 4, True)), batch_id=2)
    states = [
        collect_sorted_tuples(table.read(before_batch), "key", "version")
        for before_batch in (1, 2, None)
    ]
    assert states == [[("a", 9), ("b", 1)], [("a", 2)], [("a", 2), ("b", 3)]]
    assert collect_sorted_tuples(
        table.read(only=changes(spark, ("b",), ("b",))), "key"
    ) == [("b",)]


def test_stale_version_does_not_restore_deleted_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], version="version", snapshot_every=2
    )
    first_batch_df = changes(spark, ("a", 1, False), ("b", 2, False), ("b", 3, False))
    for batch_df in (
        first_batch_df,
        changes(spark, ("a", 4, True), ("b", 5, False)),
        first_batch_df,
    ):
        table.merge(batch_df)
    assert collect_sorted_tuples(table.read(), "key", "version") == [("b", 5)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    scratch_dir = Path(get_shared_folder(spark).path.removeprefix("file:"))
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        [file_uri, *_] = materialize(spark.range(3)).inputFiles()
        scoped_path = Path(file_uri.removeprefix("file://"))
        assert scoped_path.exists() and scoped_path.is_relative_to(scratch_dir)
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_multi_file_table_streams_all_rows(spark, data, tmp_path):
    feed_df = read_table(spark, data.path, "alert_feed")
    feed_df.repartition(3).write.parquet(f"{tmp_path}/alert_feed.parquet")
    consumed_df = feeds.consume_alert_feed(spark, f"{tmp_path}/")
    assert collect_sorted_tuples(consumed_df, "log_offset") == collect_sorted_tuples(
        feed_df.distinct(), "log_offset"
    )


def test_state_stays_bounded_and_lookup_prunes_partitions(spark, tmp_path, capsys):
    KeyedTable(spark, str(tmp_path), ["key"]).merge(
        changes(spark, ("of an earlier run", 0, False))
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    for version in range(1, 8):
        table.merge(
            changes(spark, (f"key {version}", version, False), ("busy", version, False))
        )
    stored_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
    )
    retained_batches = {"changes": (0, 6, 7), "snapshots": (5, 7)}
    assert stored_paths == [
        f"{log}/batch={batch_id}"
        for log in retained_batches
        for batch_id in retained_batches[log]
    ]
    assert table.read().count() == 9 and table.read(before=7).count() == 8

    lookup_df = table.read(only=changes(spark, ("busy",)))
    assert collect_sorted_tuples(lookup_df, "key", "version") == [("busy", 7)]
    lookup_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*key_bucket#\d+ = \d+", capsys.readouterr().out
    )


def test_files_are_streamed_regardless_of_age(spark, tmp_path):
    streamed_rows = []
    for name, age_in_days in (("new", 0), ("old", 8), ("ancient", 4_000)):
        file = tmp_path / "calls" / name
        file.parent.mkdir(exist_ok=True)
        file.write_text(name)
        os.utime(file, (time.time() - age_in_days * 86_400,) * 2)
        (
            stream_call_files(spark, str(file.parent))
            .writeStream.foreachBatch(
                lambda batch_df, _: streamed_rows.extend(
                    collect_sorted_tuples(batch_df, "body")
                )
            )
            .trigger(availableNow=True)
            .start(checkpointLocation=f"{tmp_path}/progress")
            .awaitTermination()
        )
    assert streamed_rows == [("new",), ("old",), ("ancient",)]


def test_to_kafka_rows_preserves_per_key_order_and_distributes_null_keys(spark):
    log_df = spark.range(400).selectExpr(
        "id as log_offset",
        "if(id % 2 = 0, X'01', null) as record_key",
        "binary(string(id)) as record_value",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        kafka_rows = collect_rows(
            to_kafka_rows(log_df).selectExpr("*", "spark_partition_id() as task")
        )
    assert [int(row["value"]) for row in kafka_rows if row["key"]] == list(
        range(0, 400, 2)
    )
    assert len({row["task"] for row in kafka_rows if not row["key"]}) > 1
    assert all(
        row["headers"] == [{"key": "sender_offset", "value": row["value"]}]
        for row in kafka_rows
    )
