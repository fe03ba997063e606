"""The ledger's state transition, with three fast paths to propagate stock across hot-key segments.

One speculative run of a segment determines the exact closing stock for any opening stock that

* produces the same decisions as the guess, e.g. during a long streak of rejected shipments;
* is close to the guess, e.g. when an item sells down to a remainder smaller than its pack size;
* is high enough that only the largest shipments can be rejected.
"""

import zlib
from collections.abc import Iterable, MutableMapping, Sequence
from math import inf

import numpy as np

from shelfwatch.operators.rules import Rule, SpeculativeResult

IS_SHIPMENT = "request_type <=> 'SHIPPING'"
UNITS = "if(request_type in ('ADD', 'SHIPPING'), coalesce(quantity, 0), 0)"

SegmentSummary = np.ndarray
"""A segment reduced to its largest shipments, assuming all other transactions are approved.

There is one row per large shipment, plus a trailing zero-quantity sentinel. The columns are the
minimum running total of the other transactions since the previous large shipment, their current
running total, and the requested units.
"""

OPENING_STOCK_RADIUS = 4_096

_MAX_SUMMARY_SHIPMENTS = 255
_EMPTY_SUMMARY: SegmentSummary = np.zeros((1, 3), dtype=np.int64)


class StockRule(Rule):
    """Compute the stock before each row. Additions always apply; shipments need enough stock."""

    reads = (IS_SHIPMENT, UNITS)
    result_type = "bigint"
    initial = 0

    def scan(
        self,
        stocks: MutableMapping,
        items: Iterable,
        shipment_mask: list[bool],
        units: list[int],
    ) -> list[int]:
        stocks_before = []
        for item, is_shipment, quantity in zip(items, shipment_mask, units):
            stocks_before.append(stock := stocks[item])
            if not is_shipment:
                stocks[item] = stock + quantity
            elif stock >= quantity:
                stocks[item] = stock - quantity
        return stocks_before

    def attempt(
        self, opening: int, chunks: Iterable[Sequence[list]]
    ) -> SpeculativeResult:
        """Run a segment from a guessed opening stock, collecting data for the three fast paths."""
        stock = opening
        min_surplus = inf
        min_shortfall = inf
        runs = _SpeculativeRuns(opening)
        summary = _EMPTY_SUMMARY
        for shipment_mask, units in chunks:
            for is_shipment, quantity in zip(shipment_mask, units):
                if not is_shipment:
                    stock += quantity
                elif stock >= quantity:
                    stock -= quantity
                    if stock < min_surplus:
                        min_surplus = stock
                elif quantity - stock < min_shortfall:
                    min_shortfall = quantity - stock
            runs.advance(shipment_mask, units)
            summary = _extend_summary(
                summary, np.array(shipment_mask), np.array(units, dtype=np.int64)
            )
        opening_bounds = opening - min_surplus, opening + min_shortfall
        return SpeculativeResult(
            opening, stock, (*opening_bounds, runs.closings_beyond(stock), summary)
        )

    def predict(self, opening: int, result: SpeculativeResult) -> tuple[int, bool]:
        """Return the closing stock for ``opening`` and whether it is exact.

        If no fast path applies, the item sells out, so ``result.closing`` is a close estimate.
        """
        low, high, compressed_deltas, summary = result.detail
        if low <= opening < high:
            return result.closing + opening - result.opening, True
        if compressed_deltas is not None and opening in (
            candidates := _candidate_opening_stocks(result.opening)
        ):
            deltas = np.frombuffer(zlib.decompress(compressed_deltas), np.int64)
            return (
                result.closing + int(deltas[: opening - candidates.start + 1].sum()),
                True,
            )
        closing = (
            None if summary is None else _closing_stock_from_summary(summary, opening)
        )
        return (result.closing, False) if closing is None else (closing, True)


def _candidate_opening_stocks(guess: int) -> range:
    return range(
        max(guess - OPENING_STOCK_RADIUS, min(guess, 0)), guess + OPENING_STOCK_RADIUS
    )


class _SpeculativeRuns:
    """Simulate all opening stocks near a guess at once, merging runs whose stocks converge.

    Stocks are stored as offsets from the minimum, so each row costs one addition unless it is a
    shipment that only some runs can fill.
    """

    _MERGE_EVERY = 16
    _WIDEST = 2**61

    def __init__(self, guess: int):
        openings = _candidate_opening_stocks(guess)
        self.lowest = openings.start
        self.above: np.ndarray | None = np.arange(len(openings))
        self.run_of_opening = np.arange(len(openings))

    def advance(self, shipment_mask: Sequence[bool], units: Sequence[int]) -> None:
        if self.above is None or len(self.above) == 1:
            return
        min_stock = self.lowest
        offsets = self.above
        max_offset = int(self.above.max())
        splits = 0
        for is_shipment, quantity in zip(shipment_mask, units):
            if not is_shipment:
                min_stock += quantity
            elif min_stock >= quantity:
                min_stock -= quantity
            elif min_stock + max_offset >= quantity:
                if max_offset + abs(quantity) > self._WIDEST:
                    self.above = None
                    return
                offsets[offsets >= quantity - min_stock] -= quantity
                shift = int(offsets.min())
                offsets -= shift
                min_stock = min_stock + shift
                max_offset = int(offsets.max())
                splits = splits + 1
                if splits % self._MERGE_EVERY == 0 or not max_offset:
                    offsets, inverse_indices = np.unique(offsets, return_inverse=True)
                    self.run_of_opening = inverse_indices[self.run_of_opening]
        self.lowest, self.above = min_stock, offsets

    def closings_beyond(self, closing: int) -> bytes | None:
        """Return each run's closing stock relative to ``closing``, delta-encoded and compressed."""
        if self.above is None:
            return None
        base = 0 if len(self.above) == 1 else self.lowest - closing
        return zlib.compress(
            np.diff(self.above[self.run_of_opening] + base, prepend=0).tobytes()
        )


def _extend_summary(
    summary: SegmentSummary | None, shipment_mask: np.ndarray, units: np.ndarray
) -> SegmentSummary | None:
    """Return the summary extended with more rows, or None if its sums could overflow int64."""
    if summary is None:
        return None
    magnitudes = np.abs(summary, dtype=float)
    if (
        magnitudes.max() + magnitudes[:, 2].sum() + np.abs(units, dtype=float).sum()
        >= 2**62
    ):
        return None
    totals = summary[-1, 1] + np.cumsum(np.append(units * ~shipment_mask, 0))
    minima, totals, requested = np.vstack(
        [summary, np.c_[totals, totals, np.append(units * shipment_mask, 0)]]
    ).T

    cutoff_rank = max(len(requested) - 1 - _MAX_SUMMARY_SHIPMENTS, 0)
    is_large = requested > max(np.partition(requested, cutoff_rank)[cutoff_rank], 0)
    is_large[-1] = True
    small_quantities = requested * ~is_large
    shipped = np.cumsum(small_quantities)
    minima = np.minimum(minima + small_quantities, totals) - shipped
    totals = totals - shipped
    indices = np.flatnonzero(is_large)
    return np.c_[
        np.minimum.reduceat(minima, np.append(0, indices[:-1] + 1)),
        totals[indices],
        requested[indices],
    ]


def _closing_stock_from_summary(summary: SegmentSummary, opening: int) -> int | None:
    """Return the exact closing stock, or None if stock falls too low for the smaller shipments."""
    remaining = opening
    for min_total, total, requested in summary.tolist():
        if remaining + min_total < 0:
            return None
        if remaining + total >= requested:
            remaining -= requested
    return remaining + total
