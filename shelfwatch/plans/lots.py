"""FIFO inventory costing: the cost of each shipment and the value of the remaining stock.

An item's lots add up to its on-hand quantity (its stock, floored at zero). An increase opens a lot
at the transaction's price, and a decrease consumes units from the oldest lots. Sums are exact.
"""

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.asof import asof_join
from shelfwatch.operators.fold import scan_segments
from shelfwatch.operators.rules import StepRule
from shelfwatch.operators.running import (
    previous_row,
    settled,
    tally,
    total,
    with_running_aggregates,
)
from shelfwatch.operators.segments import SEGMENT_COL, Segments
from shelfwatch.plans import ledger
from shelfwatch.sources.scratch import materialize

_WIDE_DECIMAL = "decimal(38,0)"


class Lots:
    """FIFO queue of one item's open lots, each stored as ``[seq, units, cents per unit]``."""

    def __init__(self):
        self.open: deque[list[int]] = deque()
        self.value = 0
        self.last_cost = 0

    def move(self, seq: int, quantity_delta: int, unit_price_cents: int) -> "Lots":
        """Apply a change in on-hand quantity in place."""
        self.last_cost = 0
        if quantity_delta > 0:
            self.open.append([seq, quantity_delta, unit_price_cents])
            self.value += quantity_delta * unit_price_cents
        while quantity_delta < 0:
            oldest_lot = self.open[0]
            consumed_units = min(-quantity_delta, oldest_lot[1])
            oldest_lot[1] -= consumed_units
            quantity_delta += consumed_units
            self.last_cost += consumed_units * oldest_lot[2]
            if not oldest_lot[1]:
                self.open.popleft()
        self.value -= self.last_cost
        return self

    def figures(self) -> tuple:
        return (
            self.last_cost,
            len(self.open),
            self.value,
            self.open[0][0] if self.open else None,
        )


LOT_RULE = StepRule(
    reads=["seq", "change", "cents"],
    result_type=f"struct<cost: {_WIDE_DECIMAL}, lot_count: bigint, value: {_WIDE_DECIMAL}, oldest: bigint>",
    initial=Lots,
    step=Lots.move,
    result=Lots.figures,
)


def lot_costs(transactions: DataFrame) -> DataFrame:
    """Return the FIFO ``cost`` of each ledger row and a summary of the item's remaining lots.

    Items are processed with ``LOT_RULE``. An item too large for one task may also have too much lot
    state to pass between tasks, so the same results are computed from running totals instead.
    """
    segments = ledger.plan_item_segments(transactions)
    movements = ledger.decide(transactions, segments).selectExpr(
        "seq",
        "item_id",
        "stock_after",
        "greatest(stock_after, 0) - greatest(stock_before, 0) as change",
        "bigint(coalesce(price, 0) * 100) as cents",
    )
    segmented = settled(segments.label(movements), segments)
    is_hot_key = segments.in_chain if segments.has_cuts else F.lit(False)
    costs = scan_segments(
        segmented.filter(~is_hot_key), segments, {"lots": LOT_RULE}, openings={}
    )
    costs = costs.select("seq", "item_id", "stock_after", "lots.*")
    if segments.has_cuts:
        costs = costs.unionByName(
            _lot_costs_from_running_totals(
                segmented.filter(is_hot_key).drop(SEGMENT_COL), segments
            )
        )
    return costs.selectExpr(
        "seq",
        "item_id",
        "stock_after",
        "cast(cost * 0.01 as decimal(38,2)) as cost",
        "lot_count",
        "cast(value * 0.01 as decimal(38,2)) as stock_value",
        "oldest as oldest_lot_seq",
    )


def _lot_costs_from_running_totals(
    movements: DataFrame, segments: Segments
) -> DataFrame:
    """Compute FIFO costs by as-of joining cumulative consumed units to the oldest open lot."""
    received_units = F.expr(f"cast(greatest(change, 0) as {_WIDE_DECIMAL})")
    running_totals = materialize(
        with_running_aggregates(
            movements,
            segments,
            received=total(received_units),
            paid=total(received_units * F.col("cents")),
            opened=tally(F.col("change") > 0),
        ).withColumn("taken", F.expr("received - greatest(stock_after, 0)"))
    )
    lots = running_totals.filter("change > 0").withColumn(
        "start", F.expr("received - change")
    )
    cumulative_cost_expr = (
        "coalesce(match.paid - (match.received - taken) * match.cents, 0) as spent"
    )
    matched = materialize(
        asof_join(
            running_totals, lots, ["item_id"], ("taken", "seq"), ("start", "seq")
        ).selectExpr(
            "seq",
            "item_id",
            "stock_after",
            "paid",
            cumulative_cost_expr,
            "if(stock_after > 0, opened - match.opened + 1, 0) as lot_count",
            "if(stock_after > 0, match.seq, null) as oldest",
        )
    )
    return with_running_aggregates(
        matched, segments, before=previous_row("spent")
    ).selectExpr(
        "* except (paid, spent, before)",
        "spent - coalesce(before.spent, 0) as cost",
        "paid - spent as value",
    )
