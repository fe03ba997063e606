"""Check the queries over JSON records against a row-by-row Python reference implementation."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import localcontext
from operator import itemgetter

import pytest

from shelfwatch.queries import feeds, ingestion, ledger, streams
from tests.support import one_by_one as slow
from tests.support.frames import assert_rows_equal, collect_rows

QUARANTINE_COLUMNS = ("log_offset", "record_key", "record_value", "reason")


def get_expected_quarantine_rows(decoded, *allowed_statuses):
    """Return the decoded records that should be quarantined, with their status as the reason."""
    return [
        {**r, "reason": r["status"]}
        for r in decoded
        if r["status"] not in ("ok", *allowed_statuses)
    ]


def get_rejected_rows(validated_rows):
    return [
        {**row, "reason": row["outcome"]}
        for row in validated_rows
        if row["outcome"] != "accepted"
    ]


def test_ingest_requests(spark, data, tmp_path, written):
    expected = slow.ingest_single(data.rows("request_bodies"))
    assert_rows_equal(
        ingestion.ingest_requests(spark, data.path, folder=tmp_path), expected
    )
    assert_rows_equal(
        written("quarantine").select("request_id", "body", "reason"),
        get_rejected_rows(expected),
    )


def test_ingest_request_batches(spark, data, tmp_path, written):
    expected = slow.ingest_bulk(data.rows("request_batches"))
    assert_rows_equal(
        ingestion.ingest_request_batches(spark, data.path, folder=tmp_path), expected
    )
    quarantine_df = written("quarantine")
    assert_rows_equal(
        quarantine_df.select("batch_id", "element_index", "reason"),
        get_rejected_rows(expected),
    )
    malformed_batches = [row for row in expected if row["outcome"] == "malformed"]
    assert_rows_equal(
        quarantine_df.filter("reason = 'malformed'").select("batch_id", "body"),
        malformed_batches,
    )
    elements = collect_rows(
        quarantine_df.filter("reason not in ('malformed', 'not_reached')")
    )
    assert all(row["outcome"] == row["reason"] for row in slow.ingest_single(elements))


def test_validate_requests_writes_transactions_and_quarantine(
    spark, data, tmp_path, written
):
    validated_rows = collect_rows(
        ingestion.validate_requests(spark, data.path, folder=tmp_path)
    )
    requests_by_id = {row["request_id"]: row for row in data.rows("stock_requests")}
    accepted = [
        {**requests_by_id[row["request_id"]], **row, "txn_state": "CREATED"}
        for row in validated_rows
        if row["outcome"] == "accepted"
    ]
    assert_rows_equal(written("transactions"), accepted)
    rejected_requests = [
        {**row, **requests_by_id[row["request_id"]]}
        for row in get_rejected_rows(validated_rows)
    ]
    assert_rows_equal(written("quarantine").drop("price"), rejected_requests)


def test_inventory_ledger_quarantines_skipped_rows(spark, data, tmp_path, written):
    ledger.inventory_ledger(spark, data.path, folder=tmp_path)
    skipped = [
        {
            **row,
            "reason": "missing_item" if row["item_id"] is None else "quantity_required",
        }
        for row in data.rows("stock_transactions")
        if row["item_id"] is None or slow.is_missing_quantity(row)
    ]
    assert_rows_equal(written("quarantine"), skipped)
    with pytest.raises(ValueError, match="not empty"):
        ledger.inventory_ledger(spark, data.path, folder=tmp_path)


def test_decode_transactions(spark, data):
    expected = slow.decode(data.rows("transaction_log"), slow.TRANSACTION_PARSER)
    assert_rows_equal(ingestion.decode_transactions(spark, data.path), expected)


def get_transaction_history(data):
    return sorted(data.rows("stock_transactions"), key=lambda row: row["seq"])


def test_encode_transactions(spark, data):
    expected = [
        slow.to_keyed_record(row, slow.transaction_json(row, slow.HALF_DAY))
        for row in get_transaction_history(data)
    ]
    assert_rows_equal(ingestion.encode_transactions(spark, data.path), expected)


def test_publish_inventory_records(spark, data):
    ledger_rows = slow.replay(get_transaction_history(data), "item_id")
    expected = [
        slow.to_keyed_record(row, slow.inventory_json(row, slow.FULL_DAY))
        for row in ledger_rows
    ]
    assert_rows_equal(ledger.publish_inventory_records(spark, data.path), expected)


def test_publish_rejection_records(spark, data):
    rejected = [
        r
        for r in slow.replay(get_transaction_history(data), "item_id")
        if r["txn_state"] == "REJECTED"
    ]
    expected = [
        slow.to_keyed_record(row, slow.transaction_json(row, slow.FULL_DAY))
        for row in rejected
    ]
    assert_rows_equal(ledger.publish_rejection_records(spark, data.path), expected)


def test_consume_inventory_feed(spark, data, tmp_path, written):
    expected = slow.decode(data.rows("inventory_feed"), slow.INVENTORY_PARSER)
    for row in expected:
        if latest_txn := row["latest_transaction"]:
            row["request_type"], row["txn_state"] = (
                latest_txn["request_type"],
                latest_txn["txn_state"],
            )
            row["txn_quantity"] = latest_txn["quantity"]
    assert_rows_equal(
        feeds.consume_inventory_feed(spark, data.path, folder=tmp_path), expected
    )
    assert_rows_equal(
        written("quarantine").select(*QUARANTINE_COLUMNS),
        get_expected_quarantine_rows(expected, "empty"),
    )


def test_consume_rejected_feed(spark, data, tmp_path, written):
    expected = slow.decode(data.rows("rejected_feed"), slow.TRANSACTION_PARSER)
    assert_rows_equal(
        feeds.consume_rejected_feed(spark, data.path, folder=tmp_path), expected
    )
    assert_rows_equal(
        written("quarantine").select(*QUARANTINE_COLUMNS),
        get_expected_quarantine_rows(expected),
    )


def test_consume_alert_feed(spark, data, tmp_path, written):
    expected = slow.decode(data.rows("alert_feed"), slow.ALERT_PARSER)
    assert_rows_equal(
        feeds.consume_alert_feed(spark, data.path, folder=tmp_path), expected
    )
    assert_rows_equal(
        written("quarantine").select(*QUARANTINE_COLUMNS),
        get_expected_quarantine_rows(expected),
    )


def test_archive_transaction_log(spark, data, tmp_path, written):
    groups = defaultdict(list)
    for row in slow.decode_valid_records(
        data.rows("transaction_log"), slow.TRANSACTION_PARSER
    ):
        groups[row["logged_at"].date(), row["request_type"] or "NONE"].append(row)
    expected = [
        {
            "log_date": log_date,
            "request_type": request_type,
            "record_count": len(rows),
            "item_count": len({row["key_item_id"] for row in rows} - {None}),
            "units": sum(row["quantity"] or 0 for row in rows),
            "first_offset": rows[0]["log_offset"],
            "last_offset": rows[-1]["log_offset"],
        }
        for (log_date, request_type), rows in groups.items()
    ]
    assert_rows_equal(
        feeds.archive_transaction_log(spark, data.path, folder=tmp_path), expected
    )
    decoded = slow.decode(data.rows("transaction_log"), slow.TRANSACTION_PARSER)
    assert_rows_equal(
        written("quarantine").select(*QUARANTINE_COLUMNS),
        get_expected_quarantine_rows(decoded),
    )


def test_merge_inventory_feed(spark, data, tmp_path, written):
    expected = slow.build_inventory_snapshot(data.rows("inventory_feed")).values()
    assert_rows_equal(
        feeds.merge_inventory_feed(spark, data.path, folder=tmp_path), list(expected)
    )
    decoded = slow.decode(data.rows("inventory_feed"), slow.INVENTORY_PARSER)
    assert_rows_equal(
        written("quarantine").select(*QUARANTINE_COLUMNS),
        get_expected_quarantine_rows(decoded, "empty"),
    )


def test_restore_stock_from_feed(spark, data):
    opening_stock = {
        k: row["stock"] or 0
        for k, row in slow.build_inventory_snapshot(data.rows("inventory_feed")).items()
    }
    ledger_rows = slow.replay(get_transaction_history(data), "item_id", opening_stock)
    txn_counts = Counter(row["key"] for row in ledger_rows)
    rejection_counts = Counter(
        row["key"] for row in ledger_rows if row["txn_state"] == "REJECTED"
    )
    expected = [
        {
            "item_id": item_id,
            "restored": item_id in opening_stock,
            "opening_stock": opening_stock.get(item_id, 0),
            "closing_stock": stock,
            "txn_count": txn_counts[item_id],
            "rejected_count": rejection_counts[item_id],
        }
        for item_id, stock in (
            opening_stock | {row["key"]: row["stock"] for row in ledger_rows}
        ).items()
    ]
    assert_rows_equal(ledger.restore_stock_from_feed(spark, data.path), expected)


def test_stream_alert_enrichment(spark, data):
    inventory = slow.build_inventory_snapshot(data.rows("inventory_feed"))
    expected = [
        {
            **inventory.get(alert["key_item_id"], {}),
            "log_offset": alert["log_offset"],
            "item_id": alert["key_item_id"],
            "rejected_count": alert["rejected_count"],
            "item_known": alert["key_item_id"] in inventory,
        }
        for alert in slow.decode_valid_records(
            data.rows("alert_feed"), slow.ALERT_PARSER
        )
    ]
    assert_rows_equal(feeds.stream_alert_enrichment(spark, data.path), expected)


def test_stream_alert_notifications(spark, data):
    last_notified_at = {}
    muted_counts = Counter()
    expected = []
    for alert in slow.decode_valid_records(data.rows("alert_feed"), slow.ALERT_PARSER):
        item_id = alert["key_item_id"]
        logged_at = alert["logged_at"]
        if item_id is None:
            continue
        if item_id in last_notified_at and logged_at < last_notified_at[
            item_id
        ] + timedelta(minutes=10):
            muted_counts[item_id] += 1
            continue
        last_notified_at[item_id] = logged_at
        expected.append(
            {
                **alert,
                "item_id": item_id,
                "notified_at": logged_at,
                "muted_before": muted_counts.pop(item_id, 0),
            }
        )
    assert_rows_equal(feeds.stream_alert_notifications(spark, data.path), expected)


def test_audit_inventory_feed(spark, data):
    published_stock, expected = {}, []
    for row in slow.feed_updates(data.rows("inventory_feed")):
        item_id = row["key_item_id"]
        latest_txn = row["latest_transaction"]
        previous_stock, published_stock[item_id] = (
            published_stock.get(item_id),
            row["stock"] or 0,
        )
        if previous_stock is None or not latest_txn or not latest_txn["request_type"]:
            continue
        if slow.is_missing_quantity(latest_txn):
            continue
        stock, state = slow.step(previous_stock, latest_txn)
        if (stock, state) != (row["stock"], latest_txn["txn_state"]):
            mismatch = {
                "item_id": item_id,
                "previous_stock": previous_stock,
                "txn_state": latest_txn["txn_state"],
            }
            expected.append(
                {**row, **mismatch, "expected_stock": stock, "expected_state": state}
            )
    assert_rows_equal(feeds.audit_inventory_feed(spark, data.path), expected)


def build_repaired_log(data):
    rows = slow.decode_valid_records(
        data.rows("transaction_log"), slow.TRANSACTION_PARSER
    )
    half_day = timedelta(hours=12)
    for row in rows:
        txn_time = row["txn_time"]
        logged_at = row["logged_at"]
        if txn_time is None:
            repair = logged_at.replace(microsecond=0), "filled"
        elif txn_time.hour < 12 and txn_time + half_day <= logged_at + timedelta(
            seconds=60
        ):
            repair = txn_time + half_day, "shifted"
        else:
            repair = txn_time, "kept"
        row["wire_time"], (row["repaired_time"], row["repair_kind"]) = txn_time, repair
    return rows


def test_repair_wire_times(spark, data):
    assert_rows_equal(
        feeds.repair_wire_times(spark, data.path), build_repaired_log(data)
    )


def test_repaired_time_alerts(spark, data):
    ledger_rows = slow.replay(
        [{**row, "txn_time": row["repaired_time"]} for row in build_repaired_log(data)]
    )
    assert_rows_equal(
        feeds.repaired_time_alerts(spark, data.path), slow.alerts(ledger_rows)
    )


def test_log_quality_report(spark, data):
    log = data.rows("transaction_log")
    daily_counts = defaultdict(Counter)
    max_txn_time = None
    for record in log:
        daily_counts[record["logged_at"].date()]["delivered_rows"] += 1
    for row in slow.decode(log, slow.TRANSACTION_PARSER):
        is_valid = row["status"] == "ok"
        key = row["key_item_id"]
        txn_time = row["txn_time"]
        counts = daily_counts[row["logged_at"].date()]
        counts["record_count"] += 1
        for status in ("bad_key", "empty", "malformed", "ok"):
            counts[f"{status}_count"] += row["status"] == status
        counts["keyless_count"] += is_valid and key is None
        counts["key_mismatch_count"] += (
            is_valid and key is not None and key != row["item_id"]
        )
        counts["unquantified_count"] += slow.is_missing_quantity(row)
        counts["timeless_count"] += is_valid and txn_time is None
        counts["out_of_order_count"] += bool(
            txn_time and max_txn_time and txn_time < max_txn_time
        )
        max_txn_time = max(filter(None, (max_txn_time, txn_time)), default=None)
    expected = [
        {"log_date": log_date, **counts} for log_date, counts in daily_counts.items()
    ]
    assert_rows_equal(feeds.log_quality_report(spark, data.path), expected)


def test_ledger_job(spark, data):
    ledger_rows = slow.replay(
        slow.decode_valid_records(data.rows("transaction_log"), slow.TRANSACTION_PARSER)
    )
    expected = [{**row, "last_update": row["txn_time"]} for row in ledger_rows]
    assert_rows_equal(streams.ledger_job(spark, data.path), expected)


def test_upsert_inventory_table(spark, data):
    latest_by_item = {
        row["key"]: {
            **row,
            "item_id": row["key"],
            "last_update": row["txn_time"],
            "last_state": row["txn_state"],
            "last_offset": row["log_offset"],
        }
        for row in slow.replay(
            slow.decode_valid_records(
                data.rows("transaction_log"), slow.TRANSACTION_PARSER
            )
        )
    }
    assert_rows_equal(
        streams.upsert_inventory_table(spark, data.path), list(latest_by_item.values())
    )


def test_hopping_fraud_job(spark, data):
    expected = slow.alerts(slow.replay_timed_log(data.rows("transaction_log")))
    assert_rows_equal(streams.hopping_fraud_job(spark, data.path), expected)


def test_tumbling_fraud_job(spark, data):
    expected = slow.alerts(slow.replay_timed_log(data.rows("transaction_log")), hop=20)
    assert_rows_equal(streams.tumbling_fraud_job(spark, data.path), expected)


def test_broker_fraud_job(spark, data):
    alerts = slow.alerts(slow.replay_timed_log(data.rows("transaction_log")))
    alerts.sort(key=lambda alert: (alert["window_end"], alert["item_id"]))
    expected = [{"log_offset": offset, **alert} for offset, alert in enumerate(alerts)]
    assert_rows_equal(streams.broker_fraud_job(spark, data.path), expected)


def test_switch_window_rule_restart(spark, data, tmp_path):
    """Windows switch from tumbling to hopping at the stream time reached by the first batch."""
    ledger_rows = slow.replay_timed_log(data.rows("transaction_log"))
    result = streams.switch_window_rule_restart(spark, data.path, folder=tmp_path)
    first_batch_offsets = {
        row["log_offset"]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/inbox/batch=0"))
    }
    stream_times = (
        row["clock"]
        for row in ledger_rows
        if row["log_offset"] in first_batch_offsets and row["clock"]
    )
    switch_time = max(stream_times, default=slow.EPOCH)
    tumbling_alerts = [
        a | {"run": 0}
        for a in slow.alerts(ledger_rows, hop=20)
        if a["window_end"] <= switch_time
    ]
    hopping_alerts = [
        a | {"run": 1}
        for a in slow.alerts(ledger_rows)
        if a["window_end"] > switch_time
    ]
    assert_rows_equal(result, tumbling_alerts + hopping_alerts)


def test_catch_up_fraud_job(spark, data):
    log = slow.decode(data.rows("transaction_log"), slow.TRANSACTION_PARSER)
    ledger_rows = slow.replay_timed_log(data.rows("transaction_log"))
    window_ends = [alert["window_end"] for alert in slow.alerts(ledger_rows)]
    batch_size, expected, stream_time, total_alerts = (
        max(1, -(-len(log) // 5)),
        [],
        None,
        0,
    )
    for start in range(0, len(log), batch_size):
        batch = log[start : start + batch_size]
        first_offset, last_offset = batch[0]["log_offset"], batch[-1]["log_offset"]
        updates = [
            row
            for row in ledger_rows
            if first_offset <= row["log_offset"] <= last_offset
        ]
        rejected = [row for row in updates if row["txn_state"] == "REJECTED"]
        stream_time = updates[-1]["clock"] if updates else stream_time
        previous_total = total_alerts
        total_alerts = sum(end <= stream_time for end in window_ends if stream_time)
        expected.append(
            {
                "commit_no": len(expected) + 1,
                "first_offset": first_offset,
                "last_offset": last_offset,
                "record_count": len(batch),
                "backlog": len(log) - start - len(batch),
                "unreadable_count": len(get_expected_quarantine_rows(batch)),
                "skipped_count": len(batch)
                - len(get_expected_quarantine_rows(batch))
                - len(updates),
                "update_count": len(updates),
                "rejected_count": len(rejected),
                "late_count": sum(map(slow.missed_a_window, rejected)),
                "alert_count": total_alerts - previous_total,
                "stream_time": stream_time,
            }
        )
    result = streams.catch_up_fraud_job(spark, data.path)
    assert_rows_equal(result, expected)
    assert not expected or result.columns == list(expected[0])


def classify_record(record):
    if record["status"] != "ok":
        return record["status"]
    if record["key_item_id"] is None:
        return "keyless"
    return "unquantified" if slow.is_missing_quantity(record) else "replayed"


def get_invalid_offsets(log):
    return [
        row["log_offset"]
        for row in log
        if classify_record(row) not in ("keyless", "replayed")
    ]


def test_strict_ledger_job(spark, data):
    log = slow.decode(data.rows("transaction_log"), slow.TRANSACTION_PARSER)
    ledger_by_offset = {
        row["log_offset"]: row
        for row in slow.replay([r for r in log if r["status"] == "ok"])
    }
    failure_offset = min(get_invalid_offsets(log), default=2**63)
    expected = [
        {
            **ledger_by_offset.get(offset := row["log_offset"], {}),
            "log_offset": offset,
            "phase": (
                "strict"
                if offset < failure_offset
                else "failed" if offset == failure_offset else "resumed"
            ),
            "outcome": classify_record(row),
            "key_item_id": row["key_item_id"],
        }
        for row in log
    ]
    assert_rows_equal(streams.strict_ledger_job(spark, data.path), expected)


def test_reprocess_quarantine(spark, data):
    log = slow.decode(data.rows("transaction_log"), slow.TRANSACTION_PARSER)
    stock_by_item = {
        r["key"]: r["stock"]
        for r in slow.replay([r for r in log if r["status"] == "ok"])
    }
    quarantined_offsets = set(get_invalid_offsets(log))
    resolved_offsets = set()
    expected = []
    for correction in sorted(
        data.rows("record_corrections"), key=itemgetter("correction_id")
    ):
        [row] = slow.decode([correction], slow.TRANSACTION_PARSER)
        if row["log_offset"] not in quarantined_offsets:
            outcome_fields = {"outcome": "not_quarantined"}
        elif row["log_offset"] in resolved_offsets:
            outcome_fields = {"outcome": "duplicate"}
        elif classify_record(row) != "replayed":
            outcome_fields = {"outcome": "invalid"}
        else:
            resolved_offsets.add(row["log_offset"])
            item_id = row["key_item_id"]
            outcome_fields = {
                **row,
                "outcome": "applied",
                "item_id": item_id,
                "stock_before": stock_by_item.get(item_id, 0),
            }
            stock_by_item[item_id], outcome_fields["txn_state"] = slow.step(
                outcome_fields["stock_before"], row
            )
            outcome_fields["stock_after"] = stock_by_item[item_id]
        expected.append(correction | outcome_fields)
    assert_rows_equal(streams.reprocess_quarantine(spark, data.path), expected)


def test_restore_fraud_job(spark, data):
    opening_stock = {
        k: row["stock"] or 0
        for k, row in slow.build_inventory_snapshot(data.rows("inventory_feed")).items()
    }
    ledger_rows = slow.replay_timed_log(data.rows("transaction_log"), opening_stock)
    update_counts = Counter(row["key"] for row in ledger_rows)
    rejection_counts = Counter(
        row["key"] for row in ledger_rows if row["txn_state"] == "REJECTED"
    )
    alert_counts = Counter(alert["item_id"] for alert in slow.alerts(ledger_rows))
    expected = [
        {
            "item_id": item_id,
            "restored": item_id in opening_stock,
            "opening_stock": opening_stock.get(item_id, 0),
            "closing_stock": stock,
            "update_count": update_counts[item_id],
            "rejected_count": rejection_counts[item_id],
            "alert_count": alert_counts[item_id],
        }
        for item_id, stock in (
            opening_stock | {row["key"]: row["stock"] for row in ledger_rows}
        ).items()
    ]
    assert_rows_equal(streams.restore_fraud_job(spark, data.path), expected)


@pytest.mark.data("awkward", "sf0.001")
def test_stock_lot_costs(spark, data):
    lots_by_item, expected = defaultdict(list), []
    with localcontext(prec=60):
        for row in slow.replay(get_transaction_history(data), "item_id"):
            lots, cost = lots_by_item[row["item_id"]], 0
            stock_delta = max(row["stock"], 0) - sum(units for _, units, _ in lots)
            if stock_delta > 0:
                lots.append((row["seq"], stock_delta, row["price"] or 0))
            while stock_delta < 0:
                seq, units, price = lots.pop(0)
                cost += min(units, -stock_delta) * price
                stock_delta += units
                if stock_delta > 0:
                    lots.insert(0, (seq, stock_delta, price))
            metrics = {
                "stock_after": row["stock"],
                "cost": cost,
                "lot_count": len(lots),
                "stock_value": sum(units * price for _, units, price in lots),
                "oldest_lot_seq": lots[0][0] if lots else None,
            }
            expected.append(row | metrics)
    assert_rows_equal(ledger.stock_lot_costs(spark, data.path), expected)


def test_requests_to_alerts(spark, data):
    single_requests = slow.ingest_single(data.rows("request_bodies"))
    bulk_requests = slow.ingest_bulk(data.rows("request_batches"))
    keyed_requests = [
        ((r["received_at"], 0, r["request_id"], 0), r) for r in single_requests
    ]
    keyed_requests += [
        ((r["received_at"], 1, r["batch_id"], r["element_index"]), r)
        for r in bulk_requests
    ]
    log = [row for _, row in sorted(keyed_requests) if row["outcome"] == "accepted"]
    expected = slow.alerts(slow.replay(log, "item_id"))
    assert_rows_equal(streams.requests_to_alerts(spark, data.path), expected)


def test_stream_dual_window_alerts(spark, data):
    """Each window count is bounded by the counts excluding and including late rejections."""
    ledger_rows = slow.replay(get_transaction_history(data), "item_id")
    all_on_time_rows = [{**row, "clock": slow.EPOCH} for row in ledger_rows]
    all_on_time_rows += [{**row, "txn_state": None} for row in ledger_rows[-1:]]
    result = collect_rows(streams.stream_dual_window_alerts(spark, data.path))

    def get_counts_by_window(alerts):
        window_key = itemgetter("item_id", "window_start", "window_end")
        return {window_key(alert): alert["rejected_count"] for alert in alerts}

    for window_kind, hop in (("tumbling", 20), ("hopping", 2)):
        rows = [row for row in result if row["window_kind"] == window_kind]
        actual = get_counts_by_window(rows)
        lower_bounds, upper_bounds = (
            get_counts_by_window(slow.alerts(entries, hop=hop))
            for entries in (ledger_rows, all_on_time_rows)
        )
        assert len(actual) == len(rows)
        assert lower_bounds.keys() <= actual.keys() <= upper_bounds.keys()
        assert all(
            lower_bounds.get(key, 10) <= count <= upper_bounds[key]
            for key, count in actual.items()
        )
