"""Merge each key's time intervals into contiguous runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfwatch.operators.running import highest, tally, with_running_aggregates
from shelfwatch.operators.segments import plan_segments

RUN_COL = "_run"


def group_runs(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_micros: int = 0,
    tie_break: Sequence[str] = (),
) -> GroupedData:
    """Group each key's intervals into runs when they overlap or are within ``max_gap_micros``.

    The result is grouped by ``keys`` and ``RUN_COL``. ``df`` is read more than once. If many rows
    can share a key and start time, pass ``tie_break`` columns so they can be split across tasks.
    """
    segments = plan_segments(df, keys, [start_col, *tie_break])
    max_end_df = with_running_aggregates(
        df, segments, _reach=highest(end_col, inclusive=False)
    )
    is_new_run = F.unix_micros(start_col) - F.unix_micros("_reach") > max_gap_micros
    return with_running_aggregates(
        max_end_df, segments, **{RUN_COL: tally(is_new_run)}
    ).groupBy(*keys, RUN_COL)
