"""Pure-Python reference implementations of the record jobs, processing one record at a time."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

EPOCH = datetime(1970, 1, 1)
CENT = Decimal("0.01")
HALF_DAY = "%d-%m-%Y %I:%M:%S"
FULL_DAY = "%d-%m-%Y %H:%M:%S"


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("mistyped")


def _parse_integer(value, bits=64):
    _require(type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1))
    return value


def _parse_text(value):
    _require(isinstance(value, str))
    return value


def _parse_double(value):
    _require(type(value) in (int, Decimal))
    return float(value)


def _parse_price(value):
    _require(
        type(value) in (int, Decimal) and abs(value) < Decimal("9999999999999999.995")
    )
    return Decimal(value).quantize(CENT, ROUND_HALF_UP)


def _parse_time(value):
    _require(
        re.fullmatch(r"\d\d-\d\d-\d{4} \d\d:\d\d:\d\d", _parse_text(value), re.ASCII)
        is not None
    )
    time = datetime.strptime(value, "%d-%m-%Y %H:%M:%S")
    return time.replace(hour=0) if time.hour == 12 else time


def _enum_parser(*allowed):
    return lambda value: allowed[allowed.index(value)]


def _record_parser(**fields):
    def parse(value):
        _require(isinstance(value, dict))
        parsed = {}
        for name, (json_key, field_parser, *default) in fields.items():
            raw_value = value.get(json_key, *default)
            parsed[name] = None if raw_value is None else field_parser(raw_value)
        return parsed

    return parse


REQUEST_PARSER = _record_parser(
    item_id=("itemId", _parse_integer),
    item_name=("itemName", _parse_text),
    quantity=("quantity", _parse_integer),
    price=("price", _parse_double),
    request_state=("requestState", _parse_text),
)
TRANSACTION_PARSER = _record_parser(
    item_id=("itemId", _parse_integer),
    item_name=("itemName", _parse_text),
    quantity=("quantity", _parse_integer),
    price=("price", _parse_price, 0),
    sender_count=("count", lambda value: _parse_integer(value, 32)),
    txn_time=("time", _parse_time),
    txn_state=("state", _enum_parser("CREATED", "APPROVED", "REJECTED"), "CREATED"),
    request_type=("transactionRequest", _enum_parser("ADD", "SHIPPING")),
)
INVENTORY_PARSER = _record_parser(
    item_id=("itemId", _parse_integer, 0),
    item_name=("itemName", _parse_text, ""),
    stock=("quantity", _parse_integer, 0),
    price=("price", _parse_price, 0),
    last_update=("lastUpdate", _parse_time),
    latest_transaction=("latestTransaction", TRANSACTION_PARSER),
)
ALERT_PARSER = _record_parser(
    item_id=("itemId", _parse_integer),
    rejected_count=("rejectedTransactionCount", _parse_integer),
    message=("message", _parse_text),
)


def _parse_json(text: str):
    return json.loads(
        text, parse_float=Decimal, parse_constant=lambda _: _require(False)
    )


def decode(records: list[dict], parser) -> list[dict]:
    """Deduplicate records by offset and decode them in offset order."""
    rows = []
    for _, record in sorted(
        {record["log_offset"]: record for record in records}.items()
    ):
        key = record["record_key"]
        value = record["record_value"]
        row = defaultdict(lambda: None, record, status="bad_key")
        rows.append(row)
        if key is not None and len(key) != 8:
            continue
        row["key_item_id"] = key and int.from_bytes(key, "big", signed=True)
        try:
            parsed = None if value is None else _parse_json(value.decode())
            row.update(
                {"status": "empty"}
                if parsed is None
                else {**parser(parsed), "status": "ok"}
            )
        except ValueError:
            row["status"] = "malformed"
    return rows


def decode_valid_records(records: list[dict], parser) -> list[dict]:
    return [row for row in decode(records, parser) if row["status"] == "ok"]


def _serialize_value(value, time_format: str) -> str:
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, datetime):
        value = value.strftime(time_format)
    escaped = json.dumps(value, ensure_ascii=False)
    return re.sub(r"(?<=\\u00)[01][a-f]", lambda match: match[0].upper(), escaped)


def _serialize_fields(row: dict, time_format: str, **columns: str) -> str:
    return ",".join(
        f'"{json_key}":{_serialize_value(row[name], time_format)}'
        for json_key, name in columns.items()
    )


def transaction_json(row: dict, time_format: str) -> str:
    fields = _serialize_fields(
        row,
        time_format,
        itemId="item_id",
        itemName="item_name",
        quantity="quantity",
        price="price",
        count="sender_count",
        time="txn_time",
        state="txn_state",
        transactionRequest="request_type",
    )
    return f"{{{fields}}}"


def inventory_json(row: dict, time_format: str) -> str:
    fields = _serialize_fields(
        row,
        time_format,
        itemId="item_id",
        itemName="item_name",
        quantity="stock",
        price="price",
        lastUpdate="txn_time",
    )
    return f'{{{fields},"latestTransaction":{transaction_json(row, time_format)}}}'


def to_keyed_record(row: dict, record_json: str) -> dict:
    key_hex = None if row["item_id"] is None else f"{row['item_id'] % 2**64:016X}"
    return {"seq": row["seq"], "key_hex": key_hex, "record_json": record_json}


def _judge(request: dict, received_at: datetime) -> dict:
    request_type = (request["request_state"] or "").upper()
    if request_type not in ("ADD", "SHIPPING"):
        return {"outcome": "invalid_type"}
    if request["price"] is None:
        return {"outcome": "price_required"}
    if request["quantity"] is None:
        return {"outcome": "quantity_required"}
    if abs(request["price"]) >= 1e16:
        return {"outcome": "price_out_of_range"}
    return {
        **request,
        "outcome": "accepted",
        "price": Decimal(request["price"]).quantize(CENT, ROUND_HALF_EVEN),
        "request_type": request_type,
        "txn_state": "CREATED",
        "txn_time": received_at.replace(microsecond=0),
    }


def ingest_single(raw_requests: list[dict]) -> list[dict]:
    rows = []
    for raw_request in raw_requests:
        try:
            rows.append(
                raw_request
                | _judge(
                    REQUEST_PARSER(_parse_json(raw_request["body"] or "")),
                    raw_request["received_at"],
                )
            )
        except ValueError:
            rows.append(raw_request | {"outcome": "malformed"})
    return rows


def ingest_bulk(batches: list[dict]) -> list[dict]:
    rows = []
    for batch in batches:
        try:
            elements = _parse_json(batch["body"] or "")
            _require(isinstance(elements, list))
            requests = [
                REQUEST_PARSER({} if element is None else element)
                for element in elements
            ]
        except ValueError:
            rows.append(batch | {"element_index": -1, "outcome": "malformed"})
            continue
        aborted = False
        for index, request in enumerate(requests):
            result = (
                {"outcome": "not_reached"}
                if aborted
                else _judge(request, batch["received_at"])
            )
            aborted = result["outcome"] != "accepted"
            rows.append(batch | result | {"element_index": index})
    return rows


def step(stock: int, row: dict) -> tuple[int, str]:
    if row["request_type"] == "ADD":
        return stock + (row["quantity"] or 0), "APPROVED"
    if row["request_type"] != "SHIPPING":
        return stock, row["txn_state"]
    if stock < row["quantity"]:
        return stock, "REJECTED"
    return stock - row["quantity"], "APPROVED"


def is_missing_quantity(row: dict) -> bool:
    return row["request_type"] == "SHIPPING" and row["quantity"] is None


def _max_time(*times):
    return max(filter(None, times), default=None)


def replay(
    rows: list[dict], key: str = "key_item_id", opening: dict | None = None
) -> list[dict]:
    """Replay transactions into ledger rows with ``key``, ``stock``, ``window_time`` and ``clock``."""
    stock_by_item = dict(opening or {})
    time_by_item = {}
    max_event_time = None
    stream_time = None
    ledger = []
    for row in rows:
        max_event_time = _max_time(max_event_time, row["txn_time"])
        item_id = row[key]
        if item_id is None or is_missing_quantity(row):
            continue
        stock_by_item[item_id], state = step(stock_by_item.get(item_id, 0), row)
        window_time = time_by_item[item_id] = _max_time(
            time_by_item.get(item_id), row["txn_time"] or max_event_time
        )
        if state == "REJECTED":
            stream_time = _max_time(stream_time, window_time)
        outcome = {
            "stock": stock_by_item[item_id],
            "txn_state": state,
            "window_time": window_time,
            "clock": stream_time,
        }
        ledger.append({**row, **outcome, "key": item_id})
    return ledger


def replay_timed_log(records: list[dict], opening: dict | None = None) -> list[dict]:
    rows = decode_valid_records(records, TRANSACTION_PARSER)
    first_timestamped_index = next(
        (n for n, row in enumerate(rows) if row["txn_time"]), len(rows)
    )
    return replay(rows[first_timestamped_index:], opening=opening)


def missed_a_window(rejection: dict, hop: timedelta = timedelta(seconds=2)) -> bool:
    time = rejection["window_time"]
    return bool(time) and time - (time - EPOCH) % hop + hop <= rejection["clock"]


def alerts(ledger: list[dict], size=20, hop=2, grace=0, threshold=10) -> list[dict]:
    window_duration, hop_duration, grace_period = (
        timedelta(seconds=seconds) for seconds in (size, hop, grace)
    )
    counts = Counter()
    for row in ledger:
        if row["txn_state"] == "REJECTED" and row["window_time"]:
            start = row["window_time"] - (row["window_time"] - EPOCH) % hop_duration
            while start + window_duration > row["window_time"]:
                counts[row["key"], start] += (
                    start + window_duration + grace_period > row["clock"]
                )
                start -= hop_duration
    message_prefix = "Hopping Window captured Potential Fraud Alerts"
    if hop == size:
        message_prefix = (
            f"Within {size} seconds and rejected times>={threshold}, "
            "Tumbling Window captured rejected inventory transactions"
        )
    return [
        {
            "item_id": item_id,
            "window_start": start,
            "window_end": start + window_duration,
            "rejected_count": count,
            "message": f"{message_prefix} as itemId {item_id} Count {count}",
        }
        for (item_id, start), count in counts.items()
        if count >= threshold
        and start + window_duration + grace_period <= ledger[-1]["clock"]
    ]


def feed_updates(records: list[dict]) -> list[dict]:
    rows = decode(records, INVENTORY_PARSER)
    return [
        r
        for r in rows
        if r["key_item_id"] is not None and r["status"] in ("ok", "empty")
    ]


def build_inventory_snapshot(records: list[dict]) -> dict[int, dict]:
    snapshot = {}
    for row in feed_updates(records):
        item_id = row["key_item_id"]
        snapshot.pop(item_id, None)
        if row["status"] == "ok":
            snapshot[item_id] = {
                **row,
                "item_id": item_id,
                "last_offset": row["log_offset"],
            }
    return snapshot
