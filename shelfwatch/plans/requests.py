"""Convert client requests to transactions: parsing, validation, rounding and timestamping.

Every step is a narrow transformation, so it runs in batch or streaming without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import strict_json as sj
from shelfwatch.functions.prices import PRICE_LIMIT, round_price
from shelfwatch.functions.strict_json import Field
from shelfwatch.functions.times import truncate
from shelfwatch.plans.records import (
    REQUEST_TYPES,
    TRANSACTION_COLUMNS,
    with_columns_no_pushdown,
    with_parsed_record,
)

REQUEST_LAYOUT = (
    Field("itemId", "item_id", sj.BIGINT),
    Field("itemName", "item_name", sj.TEXT),
    Field("quantity", "quantity", sj.BIGINT),
    Field("price", "price", sj.DOUBLE),
    Field("requestState", "request_state", sj.TEXT),
)

IS_ACCEPTED = "outcome = 'accepted'"


def normalized_type_sql(request_state: str = "request_state") -> str:
    """Build SQL that normalizes the request type to ``ADD`` or ``SHIPPING``, ignoring case.

    Any other value, including one with surrounding whitespace, becomes null.
    """
    when_clauses = (
        rf"when {request_state} rlike r'(?iu)\A{name}\z' then '{name}'"
        for name in REQUEST_TYPES
    )
    return f"case {' '.join(when_clauses)} end"


def _outcome_sql(prefix: str = "") -> str:
    return f"""case when {normalized_type_sql(prefix + "request_state")} is null then 'invalid_type'
                    when {prefix}price is null then 'price_required'
                    when {prefix}quantity is null then 'quantity_required'
                    when not abs({prefix}price) < {PRICE_LIMIT} then 'price_out_of_range'
                    else 'accepted' end"""


def validate(requests: DataFrame, error_sql: str = "null") -> DataFrame:
    """Validate parsed requests, adding ``outcome``, ``request_type`` and ``txn_time``.

    The outcome is the value of ``error_sql`` if non-null, else the first validation error, else
    ``accepted``. ``price`` is rounded to cents. For accepted requests, ``txn_time`` is
    ``received_at`` truncated to the second.
    """
    return requests.withColumns(
        {
            "outcome": F.expr(f"coalesce({error_sql}, {_outcome_sql()})"),
            "request_type": F.expr(normalized_type_sql()),
            "price": round_price(F.col("price")),
        }
    ).withColumn("txn_time", F.when(F.expr(IS_ACCEPTED), truncate("received_at")))


def validate_bodies(bodies: DataFrame) -> DataFrame:
    """Parse and validate calls whose ``body`` is a single JSON request."""
    requests = with_parsed_record(bodies, "body", REQUEST_LAYOUT).select(
        "*", "record.*"
    )
    return validate(requests, "if(record is null, 'malformed', null)").drop(
        "record", "malformed"
    )


def validate_bulk_bodies(bodies: DataFrame) -> DataFrame:
    """Parse and validate JSON array bodies, returning one row per ``element_index``.

    A bulk call stops at its first invalid element, so later elements are ``not_reached``. Each
    element is re-serialized as its row's ``body``. A body that cannot be parsed is preserved in a
    single ``malformed`` row with index -1.
    """
    mistyped = f"zip_with(_raw, _typed, (sent, read) -> {sj.is_mistyped('sent', 'read', REQUEST_LAYOUT)})"
    document = sj.parse_document("body", REQUEST_LAYOUT, in_array=True)
    malformed = sj.is_malformed("_parsed", in_array=True)
    parsed = (
        bodies.selectExpr("*", f"{document} as _parsed")
        .selectExpr("*", f"{sj.extract_value('_parsed')} as _raw")
        .selectExpr(
            "*",
            f"transform(_raw, sent -> {sj.read_record('sent', REQUEST_LAYOUT)}) as _typed",
        )
    )
    validated = with_columns_no_pushdown(
        parsed,
        _malformed=f"{malformed} or _raw is null or array_contains({mistyped}, true)",
        _reached=f"array_position(transform(_typed, r -> {_outcome_sql('r.')} != 'accepted'), true)",
    )
    elements = validated.selectExpr(
        *bodies.drop("body").columns,
        "if(_malformed, body, null) as body",
        "_malformed",
        "_reached",
        "posexplode(if(_malformed, array(null), _typed)) as (_index, _request)",
    ).selectExpr(
        "* except (body, _request)",
        f"if(_malformed, body, to_json({sj.to_wire_struct(REQUEST_LAYOUT, '_request.')})) as body",
        "if(_malformed, -1, _index) as element_index",
        "_request.*",
    )
    error_sql = """case when _malformed then 'malformed'
                      when _reached between 1 and _index then 'not_reached' end"""
    return validate(elements, error_sql).drop("_malformed", "_reached", "_index")


def validate_calls(calls: DataFrame, interval_seconds: int = 0) -> DataFrame:
    """Validate single and bulk (``in_bulk``) calls, returning one row per ``element_index``.

    The elements of a bulk call are timestamped ``interval_seconds`` apart.
    """
    single = validate_bodies(calls.filter("not in_bulk")).withColumn(
        "element_index", F.lit(0)
    )
    txn_time = F.expr(
        f"timestamp_seconds(unix_seconds(txn_time) + element_index * {interval_seconds}L)"
    )
    bulk = validate_bulk_bodies(calls.filter("in_bulk")).withColumn(
        "txn_time", txn_time
    )
    return single.unionByName(bulk)


def accepted_transactions(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert accepted requests to ``CREATED`` transactions, retaining ``passthrough_columns``."""
    return (
        validated.filter(IS_ACCEPTED)
        .withColumns(
            {"txn_state": F.lit("CREATED"), "sender_count": F.lit(None).cast("int")}
        )
        .select(*passthrough_columns, *TRANSACTION_COLUMNS)
    )


def invalid_requests(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and a ``reason`` for each request that was not accepted."""
    return validated.filter(f"not {IS_ACCEPTED}").selectExpr(
        *passthrough_columns, "outcome as reason"
    )
