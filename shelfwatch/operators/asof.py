"""An as-of join that makes one sorted pass over both inputs instead of joining rows pairwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.running import latest, with_running_aggregates
from shelfwatch.operators.segments import plan_segments


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    probe_order: tuple[str, str],
    history_order: tuple[str, str],
) -> DataFrame:
    """Add a ``match`` struct to each probe: its key's latest history row at or before its time.

    Each order names a time column and a unique id column; ties in history time resolve to the
    highest id. ``match`` is null for unmatched probes. Both inputs are read more than once.
    """

    def to_timeline(
        df: DataFrame, order_cols: tuple[str, str], is_probe: bool
    ) -> DataFrame:
        return df.select(
            *keys,
            F.col(order_cols[0]).alias("_time"),
            F.lit(is_probe).alias("_is_probe"),
            F.col(order_cols[1]).alias("_id"),
            F.struct(*df.drop(*keys).columns).alias(
                "_probe" if is_probe else "_history"
            ),
        )

    timeline = to_timeline(probes, probe_order, True).unionByName(
        to_timeline(
            history.dropna(subset=[*keys, history_order[0]]), history_order, False
        ),
        allowMissingColumns=True,
    )
    segments = plan_segments(timeline, keys, ["_time", "_is_probe", "_id"])
    matched = with_running_aggregates(timeline, segments, match=latest("_history"))
    return matched.filter("_is_probe").select(*keys, "_probe.*", "match")
