"""Logs with several partitions, each with its own positions and clocks.

Rows belong to such a log if they have the column ``log_partition``. All partitions are worked on
in one plan, with that column as a further key.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COL = "log_partition"
UNPARTITIONED_KEY = "all"


def partition_keys(rows: DataFrame) -> list[str]:
    """The column that tells the rows' partitions apart, if they have any."""
    return [PARTITION_COL] if PARTITION_COL in rows.columns else []


class Marks(dict[str, int]):
    """A position or clock for each partition that has one yet, or for the ``WHOLE_LOG``."""

    def raised_to(self, other: Mapping[str, int]) -> "Marks":
        """The higher mark of each partition."""
        raised = {name: max(mark, self.get(name, mark)) for name, mark in other.items()}
        return Marks(self | raised)

    def shifted(self, by: int) -> "Marks":
        return Marks({name: mark + by for name, mark in self.items()})

    @property
    def column(self) -> Column:
        """The mark of a row's partition, or null."""
        if self.keys() <= {UNPARTITIONED_KEY}:
            return F.lit(self.get(UNPARTITIONED_KEY)).cast("bigint")
        listed = [self.get(str(number)) for number in range(max(map(int, self)) + 1)]
        return F.get(
            F.from_json(F.lit(json.dumps(listed)), "array<bigint>"), PARTITION_COL
        )

    @property
    def instant(self) -> Column:
        """The same for clocks, which are kept in epoch microseconds, as a timestamp."""
        return F.timestamp_micros(self.column)


def aggregate_by_partition(
    rows: DataFrame, aggregates: Mapping[str, str], observed: Mapping | None = None
) -> dict[str, Marks]:
    """Integer SQL aggregates per partition. Without partitions, ``observed`` ones save the job."""
    keys = partition_keys(rows)
    if observed is not None and not keys:
        found = [observed]
    else:
        columns = (F.expr(sql).alias(name) for name, sql in aggregates.items())
        found = [row.asDict() for row in rows.groupBy(*keys).agg(*columns).collect()]
    named = {str(row.get(PARTITION_COL, UNPARTITIONED_KEY)): row for row in found}
    return {
        name: Marks(
            {key: row[name] for key, row in named.items() if row[name] is not None}
        )
        for name in aggregates
    }
