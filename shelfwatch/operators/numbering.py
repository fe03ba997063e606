"""Assign consecutive row numbers across an entire table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.running import tally, with_running_aggregates
from shelfwatch.operators.segments import RowStats


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    first: int = 0,
    row_count: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``df`` with row numbers in ``output_col``, along with the total row count.

    Numbering starts at ``first`` and follows ``order_cols``. ``df`` is read more than once;
    passing a known ``row_count`` saves one scan.
    """
    stats = RowStats(df.select(*order_cols), row_count)
    numbered_df = with_running_aggregates(
        df, stats.plan([], order_cols), _ordinal=tally()
    )
    return (
        numbered_df.withColumn(output_col, F.col("_ordinal") + first - 1).drop(
            "_ordinal"
        ),
        stats.total,
    )
