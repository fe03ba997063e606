"""Schemas, decoding and encoding for keyed JSON records in batch or streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import strict_json as sj
from shelfwatch.functions.keys import decode_key, encode_key
from shelfwatch.functions.prices import PRICE_TYPE
from shelfwatch.functions.strict_json import Field, RecordSchema, NestedField
from shelfwatch.functions.times import WIRE_12H, WIRE_24H
from shelfwatch.operators.partitions import partition_keys

RECORD_COLUMNS = ("log_offset", "record_key", "record_value", "logged_at")
STATES = ("CREATED", "APPROVED", "REJECTED")
REQUEST_TYPES = ("ADD", "SHIPPING")

_PRICE = Field("price", "price", sj.decimal_type(PRICE_TYPE), default="0.00")


def transaction_layout(twelve_hour: bool = False) -> RecordSchema:
    """Return the Transaction schema. With ``twelve_hour``, hour 12 is parsed as 00."""
    return (
        Field("itemId", "item_id", sj.BIGINT),
        Field("itemName", "item_name", sj.TEXT),
        Field("quantity", "quantity", sj.BIGINT),
        _PRICE,
        Field("count", "sender_count", sj.INT),
        Field("time", "txn_time", sj.wire_time(twelve_hour)),
        Field("state", "txn_state", sj.enum_type(*STATES), default="'CREATED'"),
        Field("transactionRequest", "request_type", sj.enum_type(*REQUEST_TYPES)),
    )


def inventory_layout(twelve_hour: bool = False) -> RecordSchema:
    """Return the Inventory schema, with the latest transaction as a nested record."""
    return (
        Field("itemId", "item_id", sj.BIGINT, default="0"),
        Field("itemName", "item_name", sj.TEXT, default="''"),
        Field("quantity", "stock", sj.BIGINT, default="0"),
        _PRICE,
        Field("lastUpdate", "last_update", sj.wire_time(twelve_hour)),
        NestedField(
            "latestTransaction", "latest_transaction", transaction_layout(twelve_hour)
        ),
    )


TRANSACTION_LAYOUT = transaction_layout()
TRANSACTION_COLUMNS = tuple(field.name for field in TRANSACTION_LAYOUT)
INVENTORY_LAYOUT = inventory_layout()
TRANSACTION_LAYOUT_12H = transaction_layout(twelve_hour=True)
INVENTORY_LAYOUT_12H = inventory_layout(twelve_hour=True)
ALERT_LAYOUT = (
    Field("itemId", "item_id", sj.BIGINT),
    Field("rejectedTransactionCount", "rejected_count", sj.BIGINT),
    Field("message", "message", sj.TEXT),
)


def record_columns(records: DataFrame) -> list[str]:
    """Return the raw record column names, including any partition keys."""
    return [*partition_keys(records), *RECORD_COLUMNS]


def deduplicate_by_offset(records: DataFrame) -> DataFrame:
    """Select the ``record_columns`` and drop redelivered records, which are exact duplicates."""
    return records.select(*record_columns(records)).distinct()


def with_columns_no_pushdown(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions, using a generator to block predicate pushdown.

    Catalyst would otherwise inline the full JSON parse into every downstream filter, once per use.
    """
    struct_args = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({struct_args})))")


def with_parsed_record(df: DataFrame, json_sql: str, schema: RecordSchema) -> DataFrame:
    """Parse the JSON object in the SQL expression ``json_sql`` into ``record`` and ``malformed``.

    ``record`` is null for malformed input and for the JSON ``null``.
    """
    malformed = (
        f"{sj.is_malformed('_parsed')} or {sj.is_mistyped('_raw', '_typed', schema)}"
    )
    parsed = (
        df.selectExpr("*", f"{sj.parse_document(json_sql, schema)} as _parsed")
        .selectExpr("*", f"{sj.extract_value('_parsed')} as _raw")
        .selectExpr(
            "*", f"{sj.read_record('_raw', schema, sj.Source(json_sql))} as _typed"
        )
        .selectExpr("*", f"{malformed} as _malformed")
    )
    return with_columns_no_pushdown(
        parsed,
        malformed="_malformed",
        record="if(_malformed or _raw is null, null, _typed)",
    ).drop("_parsed", "_raw", "_typed", "_malformed")


def decode_records(
    records: DataFrame, schema: RecordSchema, strict: bool = False
) -> DataFrame:
    """Add ``status``, ``key_item_id`` and the schema's fields to keyed records.

    ``status`` is the first match among ``bad_key`` (neither null nor 8 bytes), ``empty`` (no
    value, or the JSON null), ``malformed`` (not one JSON object, or a field of the wrong type)
    and ``ok``. Fields are null unless it is ``ok``. In ``strict`` mode any other status fails
    the job instead.
    """
    parsed = with_parsed_record(
        records, "try_validate_utf8(string(record_value))", schema
    )
    validated = parsed.withColumn("key_item_id", decode_key("record_key")).selectExpr(
        "*",
        """case when record_key is not null and key_item_id is null then 'bad_key'
                when record_value is not null and malformed then 'malformed'
                when record is null then 'empty'
                else 'ok' end as status""",
    )
    if strict:
        message_sql = (
            "format_string('record at offset %d is unreadable: %s', log_offset, status)"
        )
        validated = validated.filter(
            f"assert_true(status = 'ok', {message_sql}) is null"
        )
    return validated.selectExpr(
        *records.columns,
        "status",
        "key_item_id",
        *(
            f"if(status = 'ok', record.{field.name}, null) as {field.name}"
            for field in schema
        ),
    )


def deduplicate_and_decode(
    records: DataFrame, schema: RecordSchema, strict: bool = False
) -> DataFrame:
    """Deduplicate and decode records, setting ``record_value`` to null for ``ok`` rows."""
    decoded = decode_records(deduplicate_by_offset(records), schema, strict)
    return decoded.withColumn(
        "record_value", F.expr("if(status = 'ok', null, record_value)")
    )


def split_unreadable(
    decoded: DataFrame, empty_deletes: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split records into (readable, unreadable). Only the latter have raw bytes and a ``reason``.

    ``empty_deletes`` treats empty records as readable, for feeds that use them as tombstones.
    """
    is_readable = F.col("status").isin(["ok", "empty"] if empty_deletes else ["ok"])
    raw_columns = record_columns(decoded)
    return (
        decoded.filter(is_readable).drop("record_key", "record_value"),
        decoded.filter(~is_readable).selectExpr(
            *raw_columns, "key_item_id", "status as reason"
        ),
    )


def encode_records(
    df: DataFrame,
    schema: RecordSchema,
    passthrough_columns: Sequence[Column | str],
    key_column: str = "item_id",
    twelve_hour: bool = False,
) -> DataFrame:
    """Serialize rows to ``record_key`` and ``record_value``, retaining ``passthrough_columns``.

    Values are compact UTF-8 JSON with explicit nulls. Timestamps use the 24-hour format unless
    ``twelve_hour`` selects the lossy format that legacy consumers expect.
    """
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": WIRE_12H if twelve_hour else WIRE_24H,
    }
    record = F.expr(sj.to_wire_struct(schema))
    return df.select(
        *passthrough_columns,
        encode_key(key_column).alias("record_key"),
        F.to_json(record, options).cast("binary").alias("record_value"),
    )
