"""Ledger and alert tests on small transaction histories with hand-computed expected results."""

from decimal import Decimal

import pytest

from shelfwatch.operators.windows import HOPPING, TUMBLING, WindowRule
from shelfwatch.plans import alerts, ledger
from shelfwatch.plans.event_time import transaction_timeline, timed_rejections
from tests.support.frames import collect_rows, settings, collect_sorted_tuples
from tests.support.scenarios import (
    add,
    timestamp_at,
    make_oversized_shipments,
    history,
    make_shipping_request,
    format_alert_windows,
)


def format_decisions(decisions_df) -> str:
    """Format each decision as its state's first letter and the resulting stock, in `seq` order."""
    rows = collect_sorted_tuples(decisions_df, "seq", "txn_state", "stock_after")
    return " ".join(f"{state[0]}{stock}" for _, state, stock in rows)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ([1000, -200, -100, -5200], "A1000 A800 A700 R700"),
        ([40, -200, -45, -40, 50, -40, -30], "A40 R40 R40 A0 A50 A10 R10"),
        (
            [-1, 2**62, 2**53 + 1, -(2**62)],
            f"R0 A{2**62} A{2**62 + 2**53 + 1} A{2**53 + 1}",
        ),
    ],
)
def test_rejected_shipment_leaves_stock_unchanged(spark, changes, expected):
    rows = [
        add(1, change) if change > 0 else make_shipping_request(1, -change)
        for change in changes
    ]
    assert format_decisions(ledger.decide(history(spark, rows))) == expected


def test_ledger_handles_quantity_type_and_state_edge_cases(spark):
    transactions_df = history(
        spark,
        [
            make_shipping_request(1, 0),
            add(1, None),
            add(1, 5, txn_state="REJECTED"),
            make_shipping_request(1, 6),
            make_shipping_request(1, 5),
            make_shipping_request(1, -3),
            add(1, -4),
            make_shipping_request(1, 0),
            make_shipping_request(1, 9, request_type=None),
            make_shipping_request(1, 9, request_type=None, txn_state="REJECTED"),
            make_shipping_request(1, None),
            add(None, 3),
        ],
    )
    assert (
        format_decisions(ledger.decide(transactions_df))
        == "A0 A0 A5 R5 A0 A3 A-1 R-1 C-1 R-1"
    )
    invalid_rows = collect_sorted_tuples(
        ledger.filter_invalid_transactions(transactions_df), "seq", "reason"
    )
    assert invalid_rows == [(10, "quantity_required"), (11, "missing_item")]
    with pytest.raises(Exception, match="shipment at seq 10 has no quantity"):
        format_decisions(ledger.decide(ledger.require_quantities(transactions_df)))


def test_late_rejection_updates_name_price_and_timestamp(spark):
    rows = [
        add(1, 5, 60),
        make_shipping_request(1, 6, 10, item_name=None, price=Decimal("1.50")),
    ]
    [item] = collect_rows(ledger.current_inventory(history(spark, rows)))
    assert (item["stock"], item["item_name"], item["price"]) == (
        5,
        None,
        Decimal("1.50"),
    )
    assert (item["last_update"], item["last_state"]) == (timestamp_at(10), "REJECTED")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_raises_when_stock_overflows_64_bits(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        decisions_df = ledger.decide(history(spark, [add(1, 2**63 - 1), add(1, 1)]))
        with pytest.raises(Exception, match="overflows 64 bits"):
            decisions_df.collect()


def test_hopping_windows_detect_burst_split_across_tumbling_windows(spark):
    transactions_df = history(
        spark,
        make_oversized_shipments(200, 14, 0) + make_oversized_shipments(250, 15, 14),
    )
    assert format_alert_windows(
        alerts.fraud_alerts(transactions_df, TUMBLING, True)
    ) == {200: "0:14"}
    assert format_alert_windows(alerts.fraud_alerts(transactions_df, HOPPING)) == {
        200: "-10:10 -8:12 -6:14 -4:14 -2:14 0:14 2:12 4:10",
        250: "4:10 6:12 8:14",
    }
    alert_inputs = timed_rejections(transactions_df)
    assert format_alert_windows(alerts.pending(*alert_inputs, HOPPING)) == {
        250: "10:15 12:15 14:15 16:13 18:11"
    }
    coverage = collect_sorted_tuples(
        alerts.compare_window_coverage(*alert_inputs, HOPPING), "item_id", "caught_by"
    )
    assert coverage == [(200, "both"), (250, "hopping_only")]


@pytest.mark.parametrize(
    ("first_second", "tumbling", "hopping"),
    [
        (8, {1: "0:12"}, "-2:10 0:12 2:14 4:16 6:17 8:17 10:15 12:13 14:11"),
        (11, {}, "2:11 4:13 6:15 8:17 10:17 12:16 14:14 16:12 18:10"),
    ],
)
def test_tumbling_alerts_depend_on_burst_start_time(
    spark, first_second, tumbling, hopping
):
    transactions_df = history(spark, make_oversized_shipments(1, 17, first_second))
    assert (
        format_alert_windows(
            alerts.fraud_alerts(transactions_df, TUMBLING, include_open=True)
        )
        == tumbling
    )
    assert format_alert_windows(
        alerts.fraud_alerts(transactions_df, HOPPING, include_open=True)
    ) == {1: hopping}


def test_only_a_later_rejection_closes_a_window(spark):
    burst = make_oversized_shipments(7, 28, 0, pace=0)
    assert alerts.fraud_alerts(
        history(spark, [*burst, add(8, 1, 900)]), TUMBLING
    ).isEmpty()

    transactions_df = history(spark, [*burst, make_shipping_request(8, 1, 20)])
    [alert] = collect_rows(alerts.fraud_alerts(transactions_df, TUMBLING))
    assert alert["message"].startswith(
        "Within 20 seconds and rejected times>=10, Tumbling"
    )
    assert alert["message"].endswith("itemId 7 Count 28")
    assert (
        collect_sorted_tuples(
            alerts.fraud_alerts(transactions_df, HOPPING), "rejected_count"
        )
        == [(28,)] * 10
    )


def test_handles_late_events_and_missing_timestamps(spark):
    events = [(9, None), (1, 1), (2, 25), (1, 2), (2, 3), (3, None), (1, 46)]
    transactions_df = history(
        spark, [make_shipping_request(item_id, 1, second) for item_id, second in events]
    )
    timeline_rows = collect_sorted_tuples(
        transaction_timeline(transactions_df), "seq", "window_time", "stream_time"
    )
    expected = [(None, None), (1, 1), (25, 25), (2, 25), (25, 25), (25, 25), (46, 46)]
    assert [row[1:] for row in timeline_rows] == [
        (timestamp_at(window_time), timestamp_at(stream_time))
        for window_time, stream_time in expected
    ]

    def get_alert_windows(grace):
        return format_alert_windows(
            alerts.fraud_alerts(transactions_df, WindowRule.tumbling(20, grace, 1))
        )

    assert (
        get_alert_windows(grace=0)
        == get_alert_windows(grace=5)
        == {1: "0:1", 2: "20:2", 3: "20:1"}
    )
    assert get_alert_windows(grace=6) == {1: "0:2", 2: "20:2", 3: "20:1"}
    assert get_alert_windows(grace=7) == {1: "0:2"}


@pytest.mark.parametrize(
    "setting", [{"hop": 0}, {"hop": 21}, {"grace": -1}, {"threshold": 0}]
)
def test_rejects_invalid_window_rules(setting):
    with pytest.raises(ValueError, match="needs"):
        WindowRule(**setting)
