"""Builders for test transactions. Times are in seconds after ``START``, a window boundary."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from shelfwatch.sources.tables import SCHEMAS
from tests.support.frames import create_df, collect_sorted_tuples

START = datetime(2024, 1, 1)


def timestamp_at(second: float | None) -> datetime | None:
    return None if second is None else START + timedelta(seconds=second)


def add(
    item: int | None, quantity: int | None, second: float | None = 0, **fields
) -> dict:
    return make_shipping_request(
        item, quantity, second, **{"request_type": "ADD", **fields}
    )


def make_shipping_request(
    item: int | None, quantity: int | None, second: float | None = 0, **fields
) -> dict:
    return {
        "item_id": item,
        "item_name": "lamp",
        "quantity": quantity,
        "price": Decimal("9.99"),
        "txn_time": timestamp_at(second),
        "txn_state": "CREATED",
        "request_type": "SHIPPING",
        "logged_at": timestamp_at(second or 0),
        **fields,
    }


def make_oversized_shipments(
    item: int, count: int, start_second: float, pace: float = 1
) -> list[dict]:
    """Build shipping requests whose quantities exceed any stock level in these tests."""
    return [
        make_shipping_request(item, 10_000 + i, start_second + i * pace)
        for i in range(count)
    ]


def history(spark, rows: list[dict]) -> DataFrame:
    """Create a transactions DataFrame, assigning ``seq`` in input order."""
    numbered_rows = [{"seq": seq, **row} for seq, row in enumerate(rows)]
    return create_df(spark, numbered_rows, SCHEMAS["stock_transactions"])


def format_alert_windows(alerts_df: DataFrame) -> dict[int, str]:
    """Format each item's alerts as ``start:count`` pairs, ordered by window start."""
    windows_by_item = {}
    for item, start, count in collect_sorted_tuples(
        alerts_df, "item_id", "window_start", "rejected_count"
    ):
        windows_by_item.setdefault(item, []).append(
            f"{(start - START).total_seconds():.0f}:{count}"
        )
    return {item: " ".join(windows) for item, windows in windows_by_item.items()}
