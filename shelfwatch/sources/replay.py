"""Replay a stored table as an ordered stream."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.batch_log import BatchLog, stream_folder


def split_by_range(table: DataFrame, order_by: str, num_ranges: int) -> list[DataFrame]:
    """Split a table on ``order_by`` into ``num_ranges`` ranges with roughly equal row counts."""
    return [
        table.filter(predicate)
        for predicate in _range_predicates(table, order_by, num_ranges)
    ]


def _range_predicates(table: DataFrame, order_by: str, num_ranges: int) -> list[Column]:
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        table.agg(F.percentile_approx(order_by, quantiles, 100 * num_ranges)).first()[0]
        if quantiles
        else None
    )
    if bounds is None:
        return [F.lit(True)]
    order_col = F.col(order_by)
    inner_ranges = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [order_col <= bounds[0], *inner_ranges, order_col > bounds[-1]]


class Replay:
    """Writes a table to ``landing_dir`` in batches, ordered by a column.

    Each iteration writes the next batch and yields a stream over the directory. Batches are
    written atomically, so a job that runs after each write sees its input in order.
    """

    def __init__(
        self, table: DataFrame, order_by: str, landing_dir: str, pieces: int = 3
    ):
        self.table = table
        self.inbox = landing_dir
        self.ranges = _range_predicates(table, order_by, pieces)

    def __iter__(self) -> Iterator[DataFrame]:
        spark = self.table.sparkSession
        log = BatchLog(spark, self.inbox)
        for batch_id, predicate in enumerate(self.ranges):
            log.append(self.table.filter(predicate), batch_id)
            yield stream_folder(spark, self.inbox, self.table.schema)
