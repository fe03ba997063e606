"""Small edge-case tables that violate the usual assumptions about production traffic.

All data is synthetic, including the deliberately corrupted records. One hot key accounts for over
a third of the rows, arrival times are tied or out of order, event times have fractional seconds,
offsets are negative or very large, and one record is delivered hundreds of times.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 2, 26)
DAYS = 14
HOT_ITEM_ID = 7
ITEM_IDS = [
    -(2**63),
    -5,
    0,
    1,
    2,
    3,
    11,
    12,
    13,
    14,
    15,
    16,
    2**53 + 1,
    2**53 + 2,
    2**63 - 1,
]
ITEM_NAMES = [None, "", "lamp", "Lamp", "lamp "]
ITEM_NAMES += ["caf\u00e9", "cafe\u0301", 'a"b\\c/\n\x1f\x7f', "\U0001f4e6"]

_INT = pa.int64()
_TEXT = pa.string()
_BYTES = pa.binary()
_TIME = pa.timestamp("us", "UTC")
_RECORD_SCHEMA = {
    "log_offset": _INT,
    "record_key": _BYTES,
    "record_value": _BYTES,
    "logged_at": _TIME,
}
SCHEMAS = {
    "stock_transactions": {
        "seq": _INT,
        "item_id": _INT,
        "item_name": _TEXT,
        "quantity": _INT,
        "price": pa.decimal128(18, 2),
        "sender_count": pa.int32(),
        "txn_time": _TIME,
        "txn_state": _TEXT,
        "request_type": _TEXT,
        "logged_at": _TIME,
    },
    "stock_requests": {
        "request_id": _INT,
        "received_at": _TIME,
        "item_id": _INT,
        "item_name": _TEXT,
        "quantity": _INT,
        "price": pa.float64(),
        "request_state": _TEXT,
    },
    "request_bodies": {"request_id": _INT, "received_at": _TIME, "body": _TEXT},
    "request_batches": {"batch_id": _INT, "received_at": _TIME, "body": _TEXT},
    "transaction_log": _RECORD_SCHEMA,
    "inventory_feed": _RECORD_SCHEMA,
    "rejected_feed": _RECORD_SCHEMA,
    "alert_feed": _RECORD_SCHEMA,
    "fraud_reviews": {
        "review_id": _INT,
        "item_id": _INT,
        "activity_date": pa.date32(),
        "is_fraud": pa.bool_(),
        "reviewed_at": _TIME,
    },
    "record_corrections": {
        "correction_id": _INT,
        "log_offset": _INT,
        "record_key": _BYTES,
        "record_value": _BYTES,
        "corrected_at": _TIME,
    },
    "events": {
        "event_id": _INT,
        "ts": pa.timestamp("us"),
        "user_id": _INT,
        "event_type": _TEXT,
        "value": pa.float64(),
    },
}

_INVALID_DATE = "31-02-2024 01:00:00"
_INVALID_VALUES = [
    "5",
    "",
    "add",
    5.5,
    7,
    2**31,
    2**63,
    1e17,
    True,
    [],
    {},
    None,
    _INVALID_DATE,
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, default, *alternatives, chance=0.06):
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def item(self):
        return (
            HOT_ITEM_ID if self.random.random() < 0.4 else self.random.choice(ITEM_IDS)
        )

    def units(self, in_burst: bool) -> int:
        return self.random.randint(1, 6) + 30 * in_burst

    def arrivals(self, num_singles: int, num_bursts: int):
        """Return (time, item_id, in_burst) tuples. Bursts target one item or a recurring group."""
        arrivals = []
        for _ in range(num_singles):
            arrivals.append(
                (self.random.uniform(0, DAYS * 86_400 - 60), self.item(), False)
            )
        item_groups = [(1, 2), (2, 3), (11, 12, 13), (14, 15), (HOT_ITEM_ID, 16)]
        for index in range(num_bursts):
            burst_start = (
                self.random.uniform(0, DAYS * 86_400 - 60)
                if index
                else DAYS * 86_400 - 60
            )
            interval = self.random.choice([0, 0.3, 0.6, 2, 20]) if index else 0.3
            for item_id in self.pick((self.item(),), *item_groups, chance=0.5):
                arrivals += [
                    (burst_start + n * interval, item_id, True)
                    for n in range(self.random.randint(8, 24))
                ]
        arrivals.sort(key=lambda arrival: arrival[0])
        return [
            (START + timedelta(seconds=round(elapsed, 3)), *rest)
            for elapsed, *rest in arrivals
        ]

    def jolt(self, time: datetime, chance: float) -> datetime:
        seconds = self.pick(
            0, -200_000, -4_000, -45, -15, -7, -3, -0.25, 4, chance=chance
        )
        return time + timedelta(seconds=seconds)

    def transactions(self, num_singles: int, num_bursts: int) -> list[dict]:
        rows, seq = [], -500
        for time, item_id, in_burst in self.arrivals(num_singles, num_bursts):
            is_shipping = in_burst or self.random.random() < 0.65
            truncated_time = time.replace(microsecond=0)
            row = {
                "item_id": self.pick(item_id, None, chance=0.01),
                "item_name": self.pick("lamp", *ITEM_NAMES),
                "quantity": self.pick(self.units(in_burst), None, 0, -3, 2),
                "price": self.pick(
                    Decimal("9.99"), None, Decimal(0), Decimal("-9999999999999.99")
                ),
                "sender_count": self.pick(None, 1, -(2**31)),
                "txn_time": self.pick(
                    self.jolt(truncated_time, 0.1), None, chance=0.03
                ),
                "txn_state": self.pick(
                    "CREATED", "APPROVED", "REJECTED", None, chance=0.2
                ),
                "request_type": self.pick(
                    "SHIPPING" if is_shipping else "ADD", None, None, "add"
                ),
            }
            if in_burst and item_id in (3, 13) and row["txn_time"]:
                row["txn_time"] -= timedelta(seconds=4 if item_id == 3 else 23)
            if len(rows) < 4:
                row["txn_time"] = None
            for _ in range(self.pick(1, 2, chance=0.02)):
                seq += self.random.randint(1, 9)
                rows.append({"seq": seq, **row, "logged_at": self.jolt(time, 0.05)})
        rows[-1]["seq"] = 2**62
        return rows

    def wire_time(self, time: datetime | None):
        return time and time.strftime(
            self.pick("%d-%m-%Y %H:%M:%S", "%d-%m-%Y %I:%M:%S")
        )

    def transaction_json(self, row: dict) -> dict:
        return {
            "itemId": self.pick(row["item_id"], 99, None),
            "itemName": row["item_name"],
            "quantity": row["quantity"],
            "price": self.pick(9.99, None, 1.005, 2.5e-7, 12, -0.125),
            "count": row["sender_count"],
            "time": self.wire_time(row["txn_time"]),
            "state": row["txn_state"],
            "transactionRequest": row["request_type"],
        }

    def spoil_fields(self, record: dict, chance: float = 0.03) -> dict:
        field_name = self.random.choice(list(record))
        without_field = {
            key: value for key, value in record.items() if key != field_name
        }
        mistyped = {**record, field_name: self.random.choice(_INVALID_VALUES)}
        with_extra_field = {
            "extra": {"price": "x", "state": [1]},
            **dict(reversed(record.items())),
        }
        return self.pick(
            record,
            without_field,
            without_field,
            mistyped,
            mistyped,
            with_extra_field,
            chance=2 * chance,
        )

    def spoil_text(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.pick(False, True), indent=self.pick(None, 2)
        )
        corrupted = [
            None,
            "null",
            " null\n",
            "",
            "no luck",
            "5",
            text[:-3],
            f"[{text}]",
            f"{text} x",
        ]
        corrupted += [
            text + text,
            f"{text},{text}",
            text.replace('"', "'"),
            text.replace(",", " ", 1),
        ]
        return self.pick(text, *corrupted, chance=0.03)

    def records(self, rows: list[dict], values: list[dict | None]) -> list[dict]:
        records = []
        for row, value in zip(rows, values):
            text = value and self.spoil_text(self.spoil_fields(value))
            item_id = row["item_id"]
            key = None if item_id is None else item_id.to_bytes(8, "big", signed=True)
            payload = None if text is None else text.encode()
            record = {
                "log_offset": row["seq"],
                "record_key": self.pick(key, b"", b"123456789", chance=0.01),
                "record_value": self.pick(
                    payload, b'{"other":"\xff\xfe"}', chance=0.005
                ),
                "logged_at": row["logged_at"],
            }
            records += [record] * self.pick(1, 2, 3, chance=0.02)
        return records + [records[len(records) // 2]] * 400

    def transaction_records(self, num_singles: int, num_bursts: int) -> list[dict]:
        rows = self.transactions(num_singles, num_bursts)
        return self.records(rows, [self.transaction_json(row) for row in rows])

    def inventory_records(self) -> list[dict]:
        rows = self.transactions(700, 2)
        for row in rows:
            row["item_id"] = self.pick(row["item_id"], *range(100, 130), chance=0.1)
        updates = [
            {
                "itemId": row["item_id"],
                "itemName": row["item_name"],
                "quantity": self.pick(self.random.randint(0, 3), None, -4),
                "price": 3.145,
                "lastUpdate": self.wire_time(row["txn_time"]),
                "latestTransaction": self.spoil_fields(
                    self.transaction_json(row)
                    | {"state": self.pick("REJECTED", "APPROVED", chance=0.5)}
                ),
            }
            for row in rows
        ]
        return self.records(
            rows, [self.pick(update, None, chance=0.15) for update in updates]
        )

    def alert_records(self) -> list[dict]:
        rows = self.transactions(300, 20)
        alerts = [
            {
                "itemId": row["item_id"],
                "rejectedTransactionCount": row["quantity"],
                "message": row["item_name"],
            }
            for row in rows
        ]
        return self.records(rows, alerts)

    def corrections(self, log: list[dict]) -> list[dict]:
        """Generate about three corrections per offset, whether or not its record is valid.

        Each correction copies the key and value of a randomly chosen record.
        """
        offsets = sorted({record["log_offset"] for record in log})
        return [
            {
                **self.random.choice(log[:-400]),
                "correction_id": 3 * index - 40,
                "log_offset": self.pick(self.random.choice(offsets), None, 10**9),
                "corrected_at": START + timedelta(days=DAYS + 1),
            }
            for index in range(3 * len(offsets))
        ]

    def request(self, item_id: int, in_burst: bool, chance: float) -> dict:
        prices = [
            None,
            0.005,
            0.125,
            2.675,
            -2.665,
            1e-320,
            1e16,
            1234567890123456.75,
            7,
        ]
        states = [None, "", " ADD", "ADD\n", "\uff21\uff24\uff24", "aDd", "Shipping"]
        default_state = "SHIPPING" if in_burst or self.random.random() < 0.6 else "ADD"
        return {
            "itemId": self.pick(item_id, None, chance=chance / 4),
            "itemName": self.pick("lamp", *ITEM_NAMES),
            "quantity": self.pick(self.units(in_burst), None, -2, chance=chance),
            "price": self.pick(
                self.random.randint(0, 99_999) / 1000, *prices, chance=chance
            ),
            "requestState": self.pick(default_state, *states, chance=chance),
        }

    def element(self, item_id: int, in_burst: bool):
        request = self.spoil_fields(self.request(item_id, in_burst, 0.02), 0.01)
        return self.pick(request, None, 4, chance=0.01)

    def request_tables(self) -> dict[str, list[dict]]:
        parsed_rows, single_rows, bulk_rows = [], [], []
        for index, (time, item_id, in_burst) in enumerate(self.arrivals(500, 12)):
            time = self.jolt(time, 0.05)
            request = self.request(item_id, in_burst, 0.1)
            row = dict(zip(SCHEMAS["stock_requests"], [index, time, *request.values()]))
            parsed_rows.append(
                {**row, "price": self.pick(row["price"], float("nan"), float("-inf"))}
            )
            body = self.spoil_text(self.spoil_fields(request))
            single_rows.append({"request_id": index, "received_at": time, "body": body})
            if index % 5 == 0:
                elements = [
                    self.element(item_id, in_burst)
                    for _ in range(self.random.randint(0, 14))
                ]
                body = self.spoil_text(self.pick(elements, request))
                bulk_rows.append(
                    {"batch_id": -index, "received_at": time, "body": body}
                )
        return {
            "stock_requests": parsed_rows,
            "request_bodies": single_rows,
            "request_batches": bulk_rows,
        }

    def reviews(self) -> list[dict]:
        return [
            {
                "review_id": index,
                "item_id": self.pick(item_id, 4040),
                "activity_date": time.date(),
                "is_fraud": self.random.choice([True, False, False, None]),
                "reviewed_at": time + timedelta(days=2),
            }
            for index, (time, item_id, _) in enumerate(self.arrivals(200, 0))
        ]

    def events(self) -> list[dict]:
        rows = []
        event_types = ["signup", "error", "error", "view", "Error", None]
        for index, (time, user_id, _) in enumerate(self.arrivals(900, 0)):
            row = {
                "event_id": index // 3,
                "ts": self.pick(
                    time, None, time - timedelta(days=6), time + timedelta(hours=20)
                ),
                "user_id": self.pick(user_id, None),
                "event_type": self.random.choice(event_types),
                "value": self.pick(
                    self.random.uniform(0, 50), None, -3.5, 1e12, float("nan")
                ),
            }
            rows += [row] * self.pick(1, 2)
        return rows + [{**rows[400], "user_id": 1, "value": 0.5}] * 400


def write(output_dir: Path, empty: bool = False, seed: int = 5) -> None:
    """Write every table as Parquet in random row order, or with no rows if ``empty`` is set."""
    generator = _TableGenerator(seed)
    tables = {
        "stock_transactions": generator.transactions(1500, 60),
        "transaction_log": generator.transaction_records(600, 30),
        "rejected_feed": generator.transaction_records(300, 4),
        "inventory_feed": generator.inventory_records(),
        "alert_feed": generator.alert_records(),
        "fraud_reviews": generator.reviews(),
        "events": generator.events(),
        **generator.request_tables(),
    }
    tables["record_corrections"] = generator.corrections(tables["transaction_log"])
    output_dir.mkdir(parents=True)
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist([] if empty else rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
