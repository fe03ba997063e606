"""Edge cases for prices, keys, timestamps and JSON. The malformed payloads are synthetic."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.keys import decode_key, encode_key
from shelfwatch.functions.prices import round_price
from shelfwatch.functions.times import parse_wire_time
from shelfwatch.plans import records, requests
from shelfwatch.sources.tables import RECORD_SCHEMA, SCHEMAS
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.scenarios import START, history, make_shipping_request


def decode_values(spark, *values: str, strict: bool = False):
    rows = [
        {"log_offset": n, "record_value": value.encode()}
        for n, value in enumerate(values)
    ]
    decoded_df = records.decode_records(
        create_df(spark, rows, RECORD_SCHEMA), records.TRANSACTION_LAYOUT, strict
    )
    return collect_rows(decoded_df.orderBy("log_offset"))


def test_prices_round_by_their_exact_binary_value(spark):
    rng = random.Random(7)
    half_cent_prices = [n / 1000 for n in range(-3_005, 3_005, 10)]
    prices = [
        math.nextafter(p, towards) for p in half_cent_prices for towards in (-9, p, 9)
    ]
    prices += [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 16) for _ in range(5_000)]
    prices += [2.0**40 + eighths / 8 for eighths in range(8)] + [
        5e-324,
        math.nextafter(1e16, 0),
    ]
    rows = [
        {
            "price": price,
            "cents": Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_EVEN),
        }
        for price in prices
    ]
    rows += [{"price": price} for price in (None, 1e16, -1e300, math.inf)]
    df = create_df(spark, rows, "price double")
    assert_rows_equal(df.withColumn("cents", round_price(F.col("price"))), rows)


def test_keys_are_signed_big_endian(spark):
    item_ids = [-(2**63), -1, 0, 100, 2**53 + 1, 2**63 - 1]
    rows = [
        {"item": n, "key": n.to_bytes(8, "big", signed=True), "back": n}
        for n in item_ids
    ] + [{}]
    encoded_df = create_df(spark, rows, "item bigint").withColumn(
        "key", encode_key("item")
    )
    assert_rows_equal(encoded_df.withColumn("back", decode_key("key")), rows)


def test_parses_only_valid_wire_timestamps(spark):
    rows = [
        {"text": "29-02-2024 12:30:00", "time": datetime(2024, 2, 29, 0, 30)},
        {"text": "12-12-2012 13:12:12", "time": datetime(2012, 12, 12, 13, 12, 12)},
        {"text": "31-12-1969 00:00:01", "time": datetime(1969, 12, 31, 0, 0, 1)},
    ]
    invalid_times = [
        "29-02-2023 01:00:00",
        "01-01-2024 24:00:00",
        "01-01-2024 01:00:60",
    ]
    invalid_times += [
        "1-01-2024 01:00:00",
        "01-01-2024 01:00:00\n",
        "2024-01-01 01:00:00",
        "",
        None,
    ]
    rows += [{"text": text} for text in invalid_times]
    df = create_df(spark, rows, "text string")
    assert_rows_equal(
        df.withColumn("time", parse_wire_time("text", twelve_hour=True)), rows
    )


def test_defaults_apply_to_missing_fields_but_not_explicit_nulls(spark):
    default_row, null_row = decode_values(
        spark, '{"unknown":{"price":1}}', '{"price":null,"state":null}'
    )
    assert (default_row["status"], default_row["price"], default_row["txn_state"]) == (
        "ok",
        0,
        "CREATED",
    )
    assert (null_row["status"], null_row["price"], null_row["txn_state"]) == (
        "ok",
        None,
        None,
    )


def test_invalid_values_are_marked_malformed_without_coercion(spark):
    fields = [
        '"quantity":"5"',
        '"quantity":5.5',
        '"itemId":9223372036854775808',
        '"itemName":5',
    ]
    fields += [
        '"itemName":{}',
        '"price":"1.5"',
        '"price":1e16',
        '"price":NaN',
        '"price":true',
    ]
    fields += [
        '"count":2147483648',
        '"state":"created"',
        '"transactionRequest":""',
        '"time":0',
    ]
    payloads = [f"{{{field}}}" for field in fields] + [
        "",
        "[]",
        "[{}]",
        "{} {}",
        "{},",
        "{'count':1}",
    ]
    assert [row["status"] for row in decode_values(spark, *payloads)] == [
        "malformed"
    ] * len(payloads)


def test_rejects_json_injection_into_parser_wrapper(spark):
    request = '{"itemId":1,"quantity":2,"price":1.5,"requestState":"ADD"}'
    suffixes = [
        ",null]} trailing prose",
        ",null]}",
        ',null],"more":[1',
        "]}",
        ",{}]}",
        ",[{}]]}",
    ]

    def collect_outcomes(validate, *values):
        bodies = [{"body": value + suffix} for value in values for suffix in suffixes]
        validated_df = validate(create_df(spark, bodies, SCHEMAS["request_bodies"]))
        return {row["outcome"] for row in collect_rows(validated_df)}

    assert collect_outcomes(requests.validate_bodies, request, "null") == {"malformed"}
    assert collect_outcomes(
        requests.validate_bulk_bodies, f"[{request}]", "[]", "null"
    ) == {"malformed"}
    payloads = [
        value + suffix for value in ('{"itemId":1}', "null") for suffix in suffixes
    ]
    assert {row["status"] for row in decode_values(spark, *payloads)} == {"malformed"}


def test_prices_parse_at_full_precision_in_any_notation(spark):
    expected_prices = {
        "1.2345678901234567e15": "1234567890123456.70",
        "0.00499999999999999999999999999999999999999": "0.00",
        "-999999999999999999.4E-2": "-9999999999999999.99",
        "1005e-3": "1.01",
        "1e-999999999": "0.00",
    }
    decoded_rows = decode_values(
        spark,
        *(f'{{"itemName":"a","price":{raw_price}}}' for raw_price in expected_prices),
    )
    assert [row["price"] for row in decoded_rows] == list(
        map(Decimal, expected_prices.values())
    )
    overflow_rows = decode_values(
        spark, '{"price":9.999999999999999995e15}', '{"price":1e999999999}'
    )
    assert [row["status"] for row in overflow_rows] == ["malformed"] * 2
    value = b'{"price":1e0,"latestTransaction":{"price":1.2345678901234567e15}}'
    raw_df = create_df(spark, [{"record_value": value}], RECORD_SCHEMA)
    [update] = collect_rows(records.decode_records(raw_df, records.INVENTORY_LAYOUT))
    assert (update["price"], update["latest_transaction"]["price"]) == (
        1,
        decoded_rows[0]["price"],
    )


def test_strict_mode_raises_with_offset_of_unreadable_record(spark):
    assert [row["status"] for row in decode_values(spark, "{}", strict=True)] == ["ok"]
    with pytest.raises(Exception, match="offset 1 is unreadable: empty"):
        decode_values(spark, "{}", "null", strict=True)
    with pytest.raises(Exception, match="offset 1 is unreadable: malformed"):
        decode_values(spark, "{}", '{"itemId":1 "quantity":2}', strict=True)


def test_default_wire_format_round_trips_transactions_for_every_hour(spark):
    noon = 12 * 3_600
    name = 'a "b" \\ \n \x01 \U0001f4e6'
    hourly_requests = [
        make_shipping_request(1, 1, 3_600 * hour - 1) for hour in range(1, 25)
    ]
    transactions_df = history(
        spark,
        [
            make_shipping_request(-1, 2**63 - 1, noon, item_name=name),
            *hourly_requests,
            {},
        ],
    )
    encoded_df = records.encode_records(
        transactions_df, records.TRANSACTION_LAYOUT, ["seq"]
    )
    decoded_df = records.decode_records(encoded_df, records.TRANSACTION_LAYOUT)
    assert_rows_equal(
        decoded_df.select("seq", *records.TRANSACTION_COLUMNS),
        collect_rows(transactions_df),
    )


def test_bulk_validation_stops_at_first_error(spark):
    valid_request = '{"requestState":"aDd","price":2.675,"quantity":1}'
    bodies = [
        f'[{valid_request},{{"requestState":"Shipping"}},{valid_request}]',
        '[{"requestState":" ADD"}]',
        '[{"requestState":"ADD","price":1e16}]',
        f'[{valid_request},{{"quantity":"many"}}]',
        "[]",
    ]
    batches = [
        {"batch_id": n, "received_at": START, "body": body}
        for n, body in enumerate(bodies)
    ]
    validated_df = requests.validate_bulk_bodies(
        create_df(spark, batches, SCHEMAS["request_batches"])
    )
    assert collect_sorted_tuples(
        validated_df, "batch_id", "element_index", "outcome"
    ) == [
        (0, 0, "accepted"),
        (0, 1, "price_required"),
        (0, 2, "not_reached"),
        (1, 0, "invalid_type"),
        (2, 0, "quantity_required"),
        (3, -1, "malformed"),
    ]
