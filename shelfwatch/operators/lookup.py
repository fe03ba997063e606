"""Join a potentially skewed DataFrame to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwatch.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a derived ``lookup_df`` without forcing a hot key into a single task.

    The lookup table is materialized first, so Spark knows its actual size and broadcasts it if it
    is small. Otherwise adaptive query execution (AQE) splits the skewed partitions of ``df``, which
    it cannot do when the other side of the join is an aggregation.
    """
    return df.join(materialize(lookup_df), list(join_keys), how)
