"""Running aggregates over ordered groups of any size, including an entire table.

Implemented as a two-level prefix scan. Each segment of a skewed group is reduced to a partial
aggregate, the partials are accumulated into a carry-in value per segment, and that value is
combined with the result of a window function within the segment.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwatch.operators.segments import SEGMENT_COL, Segments, pack_columns
from shelfwatch.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running aggregate that ignores nulls. Create one with the factory functions below.

    ``within`` evaluates it over a window. ``summary`` aggregates a whole segment, given the order
    column. ``merge`` combines two partial values on the driver, the one farther from the current
    row first, and ``combine`` does the same for columns.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[object, object], object]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def _cumulative_window(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def highest(column: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Return a running maximum, including the current row if ``inclusive``."""
    return RunningAggregate(
        within=lambda window: F.max(column).over(_cumulative_window(window, inclusive)),
        summary=lambda _: F.max(column),
        merge=max,
        combine=F.greatest,
    )


def tally(condition: Column | str | None = None) -> RunningAggregate:
    """Return a running count of all rows, or of those matching ``condition``."""
    count = F.count("*") if condition is None else F.count_if(condition)
    return RunningAggregate(
        within=lambda window: count.over(_cumulative_window(window, True)),
        summary=lambda _: count,
        merge=operator.add,
        combine=lambda carry, current: F.coalesce(carry, F.lit(0)) + current,
    )


def total(column: Column | str) -> RunningAggregate:
    """Return a running sum."""
    return RunningAggregate(
        within=lambda window: F.sum(column).over(_cumulative_window(window, True)),
        summary=lambda _: F.sum(column),
        merge=operator.add,
        combine=lambda carry, current: F.coalesce(carry + current, carry, current),
    )


def latest(column: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Forward-fill the last non-null value, including the current row if ``inclusive``."""
    return RunningAggregate(
        within=lambda window: F.last(column, ignorenulls=True).over(
            _cumulative_window(window, inclusive)
        ),
        summary=lambda order_col: F.max_by(
            column, F.when(F.isnotnull(column), order_col)
        ),
        merge=lambda _, current: current,
        combine=lambda carry, current: F.coalesce(current, carry),
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return ``columns`` of the previous row as a struct (lag); null for a group's first row."""
    return latest(F.struct(*columns), inclusive=False)


def next_row(*columns: str) -> RunningAggregate:
    """Return ``columns`` of the next row as a struct (lead); null for a group's last row."""
    row_struct = F.struct(*columns)
    return RunningAggregate(
        within=lambda window: F.lead(row_struct).over(window),
        summary=lambda order_col: F.min_by(row_struct, order_col),
        merge=lambda _, current: current,
        combine=lambda carry, current: F.coalesce(current, carry),
        looks_ahead=True,
    )


def with_running_aggregates(
    rows: DataFrame, segments: Segments, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, grouped by ``segments.keys`` and ordered by ``segments.order``.

    If a key is split, ``rows`` is read a second time to aggregate its segments, so pass expensive
    input through ``settled`` first.
    """
    segmented_df = segments.label(rows)
    window = Window.partitionBy(*segments.grouping).orderBy(*segments.order)
    windowed_df = segments.distribute(segmented_df).withColumns(
        {name: agg.within(window) for name, agg in aggregates.items()}
    )
    if not segments.has_cuts:
        return windowed_df.drop(SEGMENT_COL)
    carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    return (
        windowed_df.join(
            F.broadcast(_compute_carry_ins(segmented_df, segments, carry_aggs)),
            SEGMENT_COL,
            "left",
        )
        .withColumns(
            {
                n: agg.combine(F.col(f"_carried_{n}"), F.col(n))
                for n, agg in aggregates.items()
            }
        )
        .drop(SEGMENT_COL, *carry_aggs)
    )


def settled(rows: DataFrame, segments: Segments) -> DataFrame:
    """Materialize ``rows`` only if processing ``segments`` would read them more than once."""
    return materialize(rows) if segments.has_cuts else rows


def _compute_carry_ins(
    rows: DataFrame, segments: Segments, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return each segment's carry-in from the rest of its key, in at most ``MAX_SEGMENTS`` rows."""
    partials = (
        rows.filter(segments.in_chain)
        .groupBy(SEGMENT_COL)
        .agg(
            *(
                agg.summary(pack_columns(segments.order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .toArrow()
    )
    partials_by_segment = {row[SEGMENT_COL]: row for row in partials.to_pylist()}
    carry_ins = {segment: {SEGMENT_COL: segment} for segment in partials_by_segment}
    for name, aggregate in aggregates.items():
        for chain in segments.chains:
            carry = None
            for segment in reversed(chain) if aggregate.looks_ahead else chain:
                if segment not in partials_by_segment:
                    continue
                carry_ins[segment][name] = carry
                if (value := partials_by_segment[segment][name]) is not None:
                    carry = value if carry is None else aggregate.merge(carry, value)
    schema = pa.schema([field.with_nullable(True) for field in partials.schema])
    return rows.sparkSession.createDataFrame(
        pa.Table.from_pylist([*carry_ins.values()], schema)
    )
