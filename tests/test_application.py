"""Application tests for partitioned topics, backlogs, bad records, corrections and state loss.

The corrupted records are synthetic.
"""

import logging

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfwatch.jobs.corrections import Corrections
from shelfwatch.jobs.inventory_mirror import InventoryMirror
from shelfwatch.operators.windows import HOPPING
from shelfwatch.plans import alerts, records
from shelfwatch.plans.event_time import timed_rejections
from shelfwatch.sources.topics import INVENTORY_TOPIC, from_kafka_rows, to_kafka_rows
from shelfwatch.streaming.admission import BadRecordError
from shelfwatch.streaming.application import Application, run_application
from tests.support.deployment import (
    SAMPLE_TRANSACTIONS,
    to_log_records,
    list_paths_recursively,
)
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.scenarios import (
    add,
    make_oversized_shipments,
    history,
    make_shipping_request,
    format_alert_windows,
)


def get_published_stocks(application) -> list[tuple]:
    updates_df = records.decode_records(
        application.topics.read(INVENTORY_TOPIC), records.INVENTORY_LAYOUT
    )
    return collect_sorted_tuples(updates_df, "log_offset", "stock")


def truncate_records_at(log, *offsets: int):
    truncated_value = F.when(F.col("log_offset").isin(*offsets), F.lit(b'{"itemId":'))
    return log.withColumn(
        "record_value", truncated_value.otherwise(F.col("record_value"))
    )


def test_burst_at_half_past_noon_raises_alerts_with_default_settings(spark, site):
    noon = 12 * 3_600
    transactions_df = history(
        spark,
        [
            make_shipping_request(2, 1, noon - 60),
            *make_oversized_shipments(1, 12, noon + 1_800, 0),
            make_shipping_request(2, 1, noon + 1_900),
        ],
    )
    site.deliver(to_log_records(transactions_df))
    application = run_application(
        spark, site.inbox.folder.path, *site.places[1:], HOPPING
    )
    assert application.tracker.alerts.read().count() == 10


def test_tracks_offsets_and_event_time_per_partition_and_deduplicates_records(
    spark, site
):
    def create_partition_df(partition_id, rows):
        return history(spark, rows).withColumn("log_partition", F.lit(partition_id))

    leading_df = create_partition_df(
        0,
        [
            add(1, 5, 900),
            make_shipping_request(1, 9, 901),
            make_shipping_request(1, None, 902),
            add(1, 1, 903),
        ],
    )
    lagging_df = create_partition_df(
        7,
        [
            *make_oversized_shipments(2, 10, 0),
            add(2, 1, 10),
            make_shipping_request(2, 9, 20),
        ],
    )
    log = to_log_records(leading_df.union(lagging_df), "log_partition")
    application = Application(*site.places, HOPPING)
    first_batch_df = log.filter("log_offset < 3 + log_partition or log_offset = 11")
    application.run(site.deliver(first_batch_df.union(first_batch_df)))
    application.run(site.deliver(log))

    assert format_alert_windows(application.tracker.alerts.read()) == {
        2: "-10:10 -8:10 -6:10 -4:10 -2:10 0:10"
    }
    assert collect_sorted_tuples(
        application.ledger.stock.read(), "item_id", "stock"
    ) == [(1, 6), (2, 0)]
    assert collect_sorted_tuples(
        application.quarantine.read(), "log_partition", "log_offset", "reason"
    ) == [
        (0, 2, "quantity_required"),
        (7, 10, "out_of_order"),
    ]


def test_batch_resent_by_gateway_updates_stock_once(spark, site):
    log = to_log_records(history(spark, [add(1, 5), add(1, 7), add(2, 1), add(1, 100)]))
    sent = collect_rows(
        to_kafka_rows(log.withColumn("sender", F.lit("gateway"))).orderBy("headers")
    )
    headerless = {**sent[2], "headers": None}
    received = [
        sent[0],
        sent[0],
        sent[1],
        sent[2],
        headerless,
        sent[1],
        sent[2],
        sent[3],
        headerless,
    ]
    schema = """key binary, value binary, partition int, offset bigint, timestamp timestamp,
                headers array<struct<key: string, value: binary>>"""
    rows = [
        {**row, "partition": 0, "offset": offset} for offset, row in enumerate(received)
    ]
    topic_df = from_kafka_rows(create_df(spark, rows, schema))
    application = Application(*site.places)
    for offset_filter in ("log_offset < 5", "log_offset >= 4"):
        application.run(site.deliver(topic_df.filter(offset_filter)))
    assert collect_sorted_tuples(
        application.ledger.stock.read(), "item_id", "stock"
    ) == [(1, 112), (2, 3)]
    expected = [(offset, "resent") for offset in (1, 5, 6)]
    assert (
        collect_sorted_tuples(application.quarantine.read(), "log_offset", "reason")
        == expected
    )


def test_backlog_is_published_incrementally_and_resumes_after_failure(
    site, traffic, log, fail_once, caplog
):
    stream = site.deliver(log.union(log))
    fail_once("reports/batch=1")
    with pytest.raises(StreamingQueryException, match="staged failure"):
        Application(*site.places, HOPPING, max_records=9).run(stream)
    application = Application(*site.places, HOPPING, max_records=100)
    assert application.updates_passed() == 9
    caplog.clear()
    with caplog.at_level(logging.INFO, "shelfwatch"):
        application.run(stream)

    reports_df = application.commits.report_table()
    assert collect_sorted_tuples(
        reports_df, "commit_no", "record_count", "backlog"
    ) == [
        (1, 9, 25),
        (2, 9, 16),
        (3, 16, 0),
    ]
    assert len(get_published_stocks(application)) == len(SAMPLE_TRANSACTIONS)
    expected = collect_rows(alerts.fraud_alerts(traffic, HOPPING))
    assert_rows_equal(application.tracker.alerts.read(), expected)
    logged_alerts = sorted(
        line.partition(": ")[2] for line in caplog.messages if "itemId" in line
    )
    assert logged_alerts == sorted(alert["message"] for alert in expected)
    late_count = (
        alerts.late(timed_rejections(traffic)[0], HOPPING).filter("seq >= 18").count()
    )
    assert (
        late_count
        and f"16 updates, 16 rejections ({late_count} late)" in caplog.messages[-1]
    )


def test_strict_mode_preserves_progress_and_fails_on_same_record_when_retried(
    spark, site
):
    transactions = [
        add(1, 5),
        add(None, 1),
        make_shipping_request(1, 2),
        make_shipping_request(1, None),
        add(1, 1),
        add(1, 1),
        make_shipping_request(1, 1),
    ]
    stream = site.deliver(
        truncate_records_at(to_log_records(history(spark, transactions)), 5)
    )
    strict_app = Application(*site.places, strict=True)
    with pytest.raises(BadRecordError, match="offset 3 is unquantified"):
        strict_app.run(stream)
    assert get_published_stocks(strict_app) == [(0, 5), (2, 3)]
    paths_before = list_paths_recursively(strict_app.output)
    with pytest.raises(BadRecordError, match="offset 3 is unquantified"):
        strict_app.run(stream)
    assert list_paths_recursively(strict_app.output) == paths_before

    lenient_app = Application(*site.places)
    lenient_app.run(stream)
    assert get_published_stocks(lenient_app) == [(0, 5), (2, 3), (4, 4), (6, 3)]
    expected = [(1, "missing_item"), (3, "quantity_required"), (5, "malformed")]
    assert (
        collect_sorted_tuples(lenient_app.quarantine.read(), "log_offset", "reason")
        == expected
    )


def test_corrections_are_idempotent_and_log_processing_resumes(
    spark, site, fail_once, tmp_path
):
    log = to_log_records(
        history(
            spark,
            [
                add(1, 5),
                add(1, 20),
                make_shipping_request(1, None),
                make_shipping_request(1, 9),
                make_shipping_request(1, 9),
            ],
        )
    )
    application = Application(*site.places)
    application.run(site.deliver(truncate_records_at(log, 1).filter("log_offset < 4")))
    corrections_df = log.filter("log_offset < 2").selectExpr(
        "explode(array(log_offset, log_offset + 10)) as correction_id",
        "* except (logged_at)",
        "logged_at as corrected_at",
    )
    corrections = Corrections(application)
    fail_once("stock/changes/batch=1")
    with pytest.raises(OSError, match="staged failure"):
        corrections.apply(corrections_df.filter("correction_id < 10"))
    corrections.apply(corrections_df)
    paths_before = list_paths_recursively(tmp_path)
    corrections.apply(corrections_df)
    assert list_paths_recursively(tmp_path) == paths_before
    assert collect_sorted_tuples(
        corrections.outcomes(), "correction_id", "outcome", "stock_after"
    ) == [
        (0, "not_quarantined", None),
        (1, "applied", 25),
        (10, "not_quarantined", None),
        (11, "duplicate", None),
    ]
    assert collect_sorted_tuples(
        corrections.quarantine(), "log_offset", "resolved"
    ) == [(1, True), (2, False)]

    application.run(site.deliver(log))
    assert get_published_stocks(application) == [(0, 5), (3, 5), (4, 25), (5, 16)]
    mirror = InventoryMirror(spark, f"{tmp_path}/mirror")
    mirror.load(application.topics.read(INVENTORY_TOPIC))
    assert collect_sorted_tuples(mirror.stocks(), "item_id", "stock") == [(1, 16)]


def test_seeding_never_overwrites_saved_stock(spark, site):
    seed_df = create_df(
        spark, [{"item_id": 1, "stock": 40}], "item_id bigint, stock bigint"
    )
    application = Application(*site.places)
    application.run(site.deliver(to_log_records(history(spark, [add(1, 5)]))))
    with pytest.raises(ValueError, match="seeding would overwrite"):
        application.seed(seed_df)
    assert collect_sorted_tuples(application.ledger.stock.read(), "stock") == [(5,)]
