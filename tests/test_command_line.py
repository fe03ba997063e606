"""End-to-end CLI tests. All requests, including the malformed one, are synthetic."""

import json
import os

from shelfwatch.cli import main
from shelfwatch.plans import records
from shelfwatch.sources.topics import ALERTS_TOPIC, TRANSACTIONS_TOPIC, FolderTopics
from tests.support.deployment import to_log_records
from tests.support.scenarios import add, history, make_shipping_request

NOON_EPOCH_SECONDS = 1_704_110_400


def write_request_file(path, body: str, offset_seconds: int) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(body)
    os.utime(
        path, (NOON_EPOCH_SECONDS + offset_seconds, NOON_EPOCH_SECONDS + offset_seconds)
    )


def request(item_id: int, request_type: str, quantity: int) -> dict:
    return {
        "itemId": item_id,
        "price": 2.675,
        "quantity": quantity,
        "requestState": request_type,
    }


def test_request_files_produce_alerts_across_two_runs(spark, tmp_path, capsys):
    requests_dir = tmp_path / "calls"
    home_args = ["--home", f"{tmp_path}/home"]

    def process_and_tail(topic: str) -> str:
        main(["submit", str(requests_dir), "--spacing", "1", *home_args])
        main(["run", "--window", "tumbling", *home_args])
        main(["tail", topic, *home_args])
        return capsys.readouterr().out

    write_request_file(
        requests_dir / "restock.json", json.dumps(request(5, "add", 40), indent=2), 0
    )
    write_request_file(requests_dir / "broken.json", '{"itemId": 5 "quantity": 1}', 1)
    write_request_file(
        requests_dir / "burst.json", json.dumps([request(5, "shipping", 30)] * 12), 2
    )
    output = process_and_tail("inventory")
    assert "13 inventory updates so far" in output
    assert json.loads(output.splitlines()[-1])["latest_transaction"] == {
        "item_id": 5,
        "quantity": 30,
        "price": 2.67,
        "txn_time": "2024-01-01T12:00:13.000Z",
        "txn_state": "REJECTED",
        "request_type": "SHIPPING",
    }

    write_request_file(
        requests_dir / "later.json", json.dumps(request(6, "SHIPPING", 1)), 20
    )
    assert "itemId 5 Count 11" in process_and_tail("potential-fraud-alert")
    [quarantined] = spark.read.parquet(f"{tmp_path}/home/gateway/quarantine").collect()
    assert (
        quarantined.call_id.endswith("broken.json")
        and quarantined.reason == "malformed"
    )


def test_tail_prints_every_record_once(spark, tmp_path, capsys):
    alerts_df = spark.range(120).selectExpr(
        "id as log_offset",
        "id % 7 as item_id",
        "10L as rejected_count",
        "'too many' as message",
    )
    encoded_df = records.encode_records(alerts_df, records.ALERT_LAYOUT, ["log_offset"])
    FolderTopics(spark, f"{tmp_path}/topics").publish(ALERTS_TOPIC, encoded_df, 0)
    for expected_offsets in (range(120), ()):
        main(["tail", ALERTS_TOPIC, "--home", str(tmp_path)])
        lines = capsys.readouterr().out.splitlines()
        assert [json.loads(line)["log_offset"] for line in lines] == list(
            expected_offsets
        )


def test_correction_applies_after_seeded_run_with_small_commits(
    spark, tmp_path, capsys
):
    value_expr = """cast('{"quantity":40}' as binary) as record_value"""
    to_log_records(history(spark, [add(5, 1)])).selectExpr(
        "* except (record_value)", value_expr
    ).write.parquet(f"{tmp_path}/feed")
    log = to_log_records(
        history(spark, [make_shipping_request(5, None), make_shipping_request(5, 30)])
    )
    FolderTopics(spark, f"{tmp_path}/topics").publish(TRANSACTIONS_TOPIC, log, 0)
    corrections_df = to_log_records(
        history(spark, [make_shipping_request(5, 7)])
    ).selectExpr("*", "1L as correction_id")
    corrections_df.write.parquet(f"{tmp_path}/entered")

    options = ["--home", str(tmp_path), "--window", "none"]
    main(["run", "--seed-from", f"{tmp_path}/feed", "--max-records", "1", *options])
    main(["correct", f"{tmp_path}/entered", *options])
    assert "1 corrections applied" in capsys.readouterr().out
    main(["tail", "inventory", *options[:2]])
    assert [
        json.loads(line)["stock"] for line in capsys.readouterr().out.splitlines()
    ] == [10, 3]


def test_lists_and_runs_queries(spark, data, tmp_path, capsys):
    main(["queries"])
    assert "convert_wire_times" in capsys.readouterr().out
    main(["query", "convert_wire_times", data.path, "--output", f"{tmp_path}/times"])
    assert spark.read.parquet(f"{tmp_path}/times").count() == len(
        data.rows("stock_transactions")
    )
