"""A capacity-limited ledger, implemented as a custom rule for the generic fold operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.rules import StepRule


def stock_movements(transactions: DataFrame) -> DataFrame:
    """Return a signed ``change`` for each addition or shipment with a positive quantity."""
    return transactions.filter(
        "item_id is not null and quantity > 0 and request_type in ('ADD', 'SHIPPING')"
    ).selectExpr(
        "item_id", "seq", "if(request_type = 'ADD', quantity, -quantity) as change"
    )


def capacity_rule(capacity: int) -> StepRule:
    """Build a rule that fully rejects any change taking stock below 0 or above ``capacity``."""

    def step(state: tuple[int, int], change: int) -> tuple[int, int]:
        stock, rejection_streak = state
        return (
            (stock + change, 0)
            if 0 <= stock + change <= capacity
            else (stock, rejection_streak + 1)
        )

    return StepRule(
        ["change"], "struct<stock: bigint, refusal_run: bigint>", (0, 0), step
    )


def capacity_summary(movements: DataFrame) -> DataFrame:
    """Return each item's final stock, rejection counts and longest rejection streak.

    ``movements`` must include the ``shelf`` state column produced by the fold.
    """
    return movements.groupBy("item_id").agg(
        F.max_by("shelf.stock", "seq").alias("stock"),
        F.expr("count_if(shelf.refusal_run > 0 and change > 0) as refused_additions"),
        F.expr("count_if(shelf.refusal_run > 0 and change < 0) as refused_shipments"),
        F.max("shelf.refusal_run").alias("longest_refusal_run"),
    )
