"""Map account events to the stock transaction schema to reuse the ledger and its alerts."""

from pyspark.sql import DataFrame

from shelfwatch.sources.scratch import materialize


def account_transactions(events_df: DataFrame) -> DataFrame:
    """Convert sign-ups to deposits and other events to withdrawals, treating each user as an item.

    Event IDs are not unique, so ``seq`` is a struct of all the fields that distinguish events. Its
    last field breaks ties between exact duplicates, whose order does not matter, so even a large
    number of duplicates can be split into segments. The rows are materialized to keep those
    generated IDs stable.
    """
    valid_df = events_df.filter(
        "user_id is not null and ts is not null and abs(value) < 1e12"
    )
    movements_df = valid_df.selectExpr(
        "event_id",
        "ts",
        "user_id",
        "not event_type <=> 'signup' as withdraws",
        "floor(value) + 1 as units",
        "monotonically_increasing_id() as copy",
    )
    return materialize(movements_df).selectExpr(
        "struct(event_id, ts, user_id, withdraws, units, copy) as seq",
        "user_id as item_id",
        "if(withdraws, 'SHIPPING', 'ADD') as request_type",
        "units as quantity",
        "'CREATED' as txn_state",
        "ts as txn_time",
    )
