"""Skew-aware partitioning for ordered groups of any size.

Order-dependent operations cannot use random salting, so a skewed key is range-partitioned at
sampled boundaries instead. Each range is a *segment* and runs in its own task; all other keys are
hash-partitioned into additional segments of similar size. A row's segment is a pure function of
its key and order columns, so it is stable across task retries and a plan is valid for any subset
of the rows it was built from. With no skewed keys, operators fall back to plain per-key processing.
"""

import json
from base64 import b64encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SEGMENT_COL = "_segment"

MIN_ROWS_CONF = "spark.shelfwatch.segment.minRows"
MAX_ROWS_CONF = "spark.shelfwatch.segment.maxRows"
# A single task processes this many rows in less time than it takes to plan a split.
DEFAULT_MIN_ROWS = 250_000
DEFAULT_MAX_ROWS = 2_000_000

# Segments grow beyond the configured size rather than exceed this count. Together, these limits
# bound everything that is collected or broadcast, regardless of input size.
MAX_SEGMENTS = 100_000
MAX_SAMPLE_ROWS = 2_000_000

# Schedule several tasks per core to balance uneven task durations.
_TASK_WAVES = 3
_SAMPLES_PER_SEGMENT = 256
_MIN_TASK_ROWS = 10_000


@dataclass(frozen=True, eq=False)
class Segments:
    """A partitioning plan for rows grouped by ``keys`` and sorted by ``order``.

    ``chains`` holds the ordered segment IDs of each skewed key, numbered from 0 across all skewed
    keys. ``starts`` holds the lower bound (key and order values) of each of these segments, with
    schema ``start_type``. All other keys are hashed into the ``shared`` segments that follow.
    """

    keys: Sequence[str]
    order: Sequence[str]
    shared: int
    chains: Sequence[range] = ()
    starts: Sequence[dict] = ()
    start_type: StructType | None = None

    @property
    def grouping(self) -> list[str]:
        """The columns that identify a task-sized group of segmented rows."""
        return (
            [*self.keys, SEGMENT_COL]
            if self.chains or not self.keys
            else list(self.keys)
        )

    @property
    def has_cuts(self) -> bool:
        """Whether any key is split, so that state must be carried between segments."""
        return len(self.starts) > len(self.chains)

    @property
    def in_chain(self) -> Column:
        """Whether a segmented row belongs to a skewed key."""
        return F.col(SEGMENT_COL) < len(self.starts)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment ID as ``SEGMENT_COL``."""
        if not self.chains:
            # With no keys there is a single group, and its row count is known to fit one segment.
            return rows.withColumn(SEGMENT_COL, F.lit(0))
        segment_id = F.col(SEGMENT_COL)
        if self.keys:
            segment_key = F.get(self._constant(self.starts, self.keys), SEGMENT_COL)
            bucket = F.pmod(F.hash(*self.keys), F.lit(self.shared)) + len(self.starts)
            segment_id = F.when(
                segment_key.eqNullSafe(pack_columns(self.keys)), segment_id
            ).otherwise(bucket)
        # Catalyst cannot push a filter through a generator, so it cannot inline the binary search.
        return self._with_last_start(rows).withColumn(
            SEGMENT_COL, F.explode(F.array(segment_id))
        )

    def distribute(self, segmented_df: DataFrame) -> DataFrame:
        """Repartition so that rows with the same ``grouping`` values are in the same partition."""
        if self.chains:
            return segmented_df.repartitionById(
                len(self.starts) + self.shared, F.col(SEGMENT_COL)
            )
        return segmented_df.repartition(self.shared, *self.grouping)

    def _with_last_start(self, rows: DataFrame) -> DataFrame:
        """Binary search ``starts`` for each row, unrolled so that it stays in generated code."""
        columns = [*self.keys, *self.order]
        rows = rows.withColumn(SEGMENT_COL, F.lit(0))
        for bit in reversed(range((len(self.starts) - 1).bit_length())):
            pivots = self._constant(self.starts[1 << bit :: 2 << bit], columns)
            bit_value = F.when(
                F.get(pivots, SEGMENT_COL) <= pack_columns(columns), 1
            ).otherwise(0)
            rows = rows.withColumn(SEGMENT_COL, F.col(SEGMENT_COL) * 2 + bit_value)
        return rows

    def _constant(self, boundaries: Sequence[dict], columns: Sequence[str]) -> Column:
        """Return ``columns`` of ``boundaries`` as a typed array, constant-folded from JSON."""
        array_type = ArrayType(StructType([self.start_type[name] for name in columns]))
        array = F.from_json(
            F.lit(json.dumps(boundaries, default=_to_json_string)), array_type
        )
        return array[columns[0]] if len(columns) == 1 else array


def _to_json_string(value: object) -> str:
    """Convert a value that is not JSON-serializable to the string Spark's JSON reader expects."""
    return b64encode(value).decode() if isinstance(value, bytes) else str(value)


def pack_columns(columns: Sequence[str]) -> Column:
    """Combine one or more columns into a single comparable column."""
    return F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)


class RowStats:
    """The row count of a DataFrame, plus a sample if it is too large for one task.

    Pass only the key and order columns, and the ``total`` row count if known. One instance can be
    reused for several plans.
    """

    def __init__(self, rows: DataFrame, total: int | None = None):
        spark = rows.sparkSession
        min_rows = int(spark.conf.get(MIN_ROWS_CONF, str(DEFAULT_MIN_ROWS)))
        max_rows = int(spark.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS)))
        self._schema = rows.schema
        self._cores = spark.sparkContext.defaultParallelism
        self.total = rows.count() if total is None else total
        target_size = min(
            max(self.total // (_TASK_WAVES * self._cores), min_rows), max_rows
        )
        self._size = max(target_size, ceil(2 * self.total / MAX_SEGMENTS))
        self._rate = min(
            _SAMPLES_PER_SEGMENT / self._size, MAX_SAMPLE_ROWS / (self.total + 1), 1.0
        )
        self._sample = (
            rows.sample(self._rate, 0).toArrow() if self.total > self._size else None
        )

    def plan(self, keys: Sequence[str], order_cols: Sequence[str]) -> Segments:
        """Build a plan that splits skewed groups. With no keys, all rows form one group.

        Rows that tie on ``order_cols`` stay in the same segment, so the ordering should be unique.
        """
        # A key within one core's share of the work is not a straggler if it gets its own task.
        max_unsplit_rows = min(self.total // self._cores, _TASK_WAVES * self._size)
        chains = []
        starts = []
        remaining_rows = self.total
        for sample in self._oversized(keys, order_cols):
            estimated_rows = len(sample) / self._rate
            num_segments = (
                1
                if estimated_rows <= max_unsplit_rows
                else ceil(estimated_rows / self._size)
            )
            boundaries = sample.take(
                [i * len(sample) // num_segments for i in range(num_segments)]
            )
            first, *rest = boundaries.to_pylist()
            chains.append(range(len(starts), len(starts) + num_segments))
            starts += [first | dict.fromkeys(order_cols), *rest]
            remaining_rows -= estimated_rows
        free_cores = min(
            self._cores - len(starts), ceil(remaining_rows / _MIN_TASK_ROWS)
        )
        num_shared = max(ceil(remaining_rows / self._size), free_cores, 1)
        return Segments(keys, order_cols, num_shared, chains, starts, self._schema)

    def _oversized(
        self, keys: Sequence[str], order_cols: Sequence[str]
    ) -> Iterator[pa.Table]:
        """Yield the sorted sample of each group that exceeds the segment size, in key order."""
        if self._sample is None:
            return
        sample = _sorted(
            self._sample.select([*keys, *order_cols]), [*keys, *order_cols]
        )
        group_sizes = sample.group_by(keys).aggregate([([], "count_all")])
        offset = 0
        for size in _sorted(group_sizes, keys)["count_all"].to_pylist():
            if size / self._rate > self._size:
                yield sample.slice(offset, size)
            offset += size


def _sorted(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort ascending with nulls first, matching Spark's ordering."""
    sort_keys = [(name, "ascending") for name in columns]
    return table.sort_by(sort_keys, null_placement="at_start") if columns else table


def plan_segments(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Segments:
    """Build a segment plan for ``rows``, reading only the key and order columns."""
    return RowStats(rows.select(*keys, *order_cols)).plan(keys, order_cols)
