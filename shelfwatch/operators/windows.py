"""Tumbling and hopping window counts, with lateness evaluated per record.

Window ``n`` is ``[n * hop, n * hop + size)`` in epoch time. A row always belongs to consecutive
windows, so rows are pre-aggregated by *range* of window indices and only exploded into individual
windows after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import MICROS, floor_div

_BLOCK = "_block"
_WINDOWS_PER_BLOCK = 128


@dataclass(frozen=True)
class WindowRule:
    """Windows of ``size`` seconds that start every ``hop`` seconds and alert at ``threshold`` rows.

    A window closes once the watermark (``clock``) reaches its end plus ``grace`` seconds. Any of
    the four fields can be a column, so a backtest can evaluate many rules in one pass.
    """

    size: int | Column = 20
    hop: int | Column = 2
    grace: int | Column = 0
    threshold: int | Column = 10

    def __post_init__(self) -> None:
        if any(isinstance(value, Column) for value in vars(self).values()):
            return
        if not 0 < self.hop <= self.size or self.grace < 0 or self.threshold < 1:
            raise ValueError(
                f"{self} needs 0 < hop <= size, grace >= 0 and threshold >= 1"
            )

    @classmethod
    def tumbling(
        cls, size: int = 20, grace: int = 0, threshold: int = 10
    ) -> WindowRule:
        """Create a rule with contiguous, non-overlapping windows."""
        return cls(size, size, grace, threshold)

    def first_window(self, time_col: Column | str) -> Column:
        """Return the index of the earliest window containing ``time_col``."""
        return (
            self._last_starting_by(F.unix_micros(time_col) - _to_micros(self.size)) + 1
        )

    def last_window(self, time_col: Column | str) -> Column:
        """Return the index of the latest window containing ``time_col``."""
        return self._last_starting_by(F.unix_micros(time_col))

    def first_open(self, clock: Column | str) -> Column:
        """Return the index of the earliest window still open at ``clock``."""
        return (
            self._last_starting_by(
                F.unix_micros(clock) - _to_micros(self.size + self.grace)
            )
            + 1
        )

    def bounds(self, window_index: Column | str = "window") -> list[Column]:
        """Return the ``window_start`` and ``window_end`` columns for a window index."""
        start = (
            F.col(window_index) if isinstance(window_index, str) else window_index
        ) * self.hop
        return [
            F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(start + self.size).alias("window_end"),
        ]

    def start(self, window_index: Column) -> Column:
        """Return the start timestamp for a window index."""
        return F.timestamp_seconds(window_index * self.hop)

    def _last_starting_by(self, micros: Column) -> Column:
        return floor_div(micros, _to_micros(self.hop))


HOPPING = WindowRule()
TUMBLING = WindowRule.tumbling()


def _to_micros(seconds: int | Column) -> int | Column:
    return (seconds.cast("bigint") if isinstance(seconds, Column) else seconds) * MICROS


def with_window_range(
    df: DataFrame, rule: WindowRule, time_col: str, clock: str | None = None
) -> DataFrame:
    """Add ``first_window`` and ``last_window``, the inclusive range of windows for each row.

    If a ``clock`` column is given, windows already closed when the row arrived are excluded. A row
    that is too late for all of its windows has ``first_window`` > ``last_window``.
    """
    first = rule.first_window(time_col)
    if clock:
        first = F.greatest(first, rule.first_open(clock))
    valid_df = df.filter(F.isnotnull(time_col))
    return valid_df.withColumns(
        {"first_window": first, "last_window": rule.last_window(time_col)}
    )


def count_by_window_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key and window range as ``row_count``."""
    return df.groupBy(*keys, "first_window", "last_window").agg(
        F.count("*").alias("row_count")
    )


def _explode_windows(
    ranges_df: DataFrame, keys: Sequence[str], at_least: int | Column | None = None
) -> DataFrame:
    """Explode each range count into one row per ``window``, partitioned by key and block.

    A block is a fixed number of consecutive windows, which spreads a hot key across many tasks.
    Blocks with a total row count below ``at_least`` are pruned before their ranges are exploded.
    """
    first = F.col("first_window")
    last = F.col("last_window")
    blocks = F.sequence(
        floor_div(first, _WINDOWS_PER_BLOCK), floor_div(last, _WINDOWS_PER_BLOCK)
    )
    blocks_df = (
        ranges_df.filter(first <= last)
        .withColumn(_BLOCK, F.explode(blocks))
        .repartition(*keys, _BLOCK)
    )
    if at_least is not None:
        block_total = F.sum("row_count").over(Window.partitionBy(*keys, _BLOCK))
        blocks_df = (
            blocks_df.withColumn("_dense", block_total >= at_least)
            .filter("_dense")
            .drop("_dense")
        )
    block_start = F.col(_BLOCK) * _WINDOWS_PER_BLOCK
    block_end = block_start + (_WINDOWS_PER_BLOCK - 1)
    windows = F.sequence(F.greatest(first, block_start), F.least(last, block_end))
    return blocks_df.withColumn("window", F.explode(windows))


def sum_window_counts(
    ranges_df: DataFrame, keys: Sequence[str], at_least: int | Column | None = None
) -> DataFrame:
    """Sum range counts per key and ``window``, dropping totals below ``at_least`` if given."""
    totals_df = (
        _explode_windows(ranges_df, keys, at_least)
        .groupBy(*keys, _BLOCK, "window")
        .agg(F.sum("row_count").alias("row_count"))
        .drop(_BLOCK)
    )
    return (
        totals_df
        if at_least is None
        else totals_df.filter(F.col("row_count") >= at_least)
    )


def find_bursts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rule: WindowRule,
    clock: str | None = None,
) -> DataFrame:
    """Return each key and ``window``, open or closed, whose ``row_count`` meets the threshold."""
    ranges_df = count_by_window_range(
        with_window_range(df, rule, time_col, clock), keys
    )
    return sum_window_counts(ranges_df, keys, rule.threshold)
