"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str, **aggregates: Column
) -> DataFrame:
    """Return each key's row with the highest ``order_col``, nulls included, plus any aggregates.

    Uses an aggregation instead of a ranking window, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_cols), order_col).alias("_latest"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )
