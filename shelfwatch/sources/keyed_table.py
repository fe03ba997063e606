"""Upserts and deletes by key on plain Parquet."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.latest import latest_per_key
from shelfwatch.operators.partitions import partition_keys
from shelfwatch.sources.batch_log import BATCH_COLUMN, BatchLog

DELETED_COLUMN = "deleted"
NUM_BUCKETS = 64

_BUCKET_COLUMN = "key_bucket"
_SEED = -1


class KeyedTable:
    """A merge-on-read table with one row per key (and per log partition, if present).

    A merge writes only its changes, so its cost is independent of the table size. Reads return
    the latest row per key from the last snapshot and subsequent merges. Every ``snapshot_every``
    merges, that result is compacted into a new snapshot. Rows are bucketed by key hash, so key
    lookups read only the matching buckets. Data this instance wrote before its second-to-last
    snapshot is deleted.

    A row with ``deleted`` set to true is a tombstone for its key. With a ``version`` column, the
    highest version wins regardless of merge order, so replaying an old load is idempotent.
    Otherwise the later batch wins, and keys must be unique within each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: str | None = None,
        partition_by: Sequence[str] = (),
        snapshot_every: int = 16,
    ):
        self.keys = list(keys)
        self.version = version
        self.snapshot_every = snapshot_every
        self.changes = BatchLog(spark, f"{path}/changes", partition_by)
        self.snapshots = BatchLog(
            spark, f"{path}/snapshots", partition_by or [_BUCKET_COLUMN]
        )

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot. Requires unique keys and a table with no prior merges."""
        self.snapshots.append(self._as_stored(df), _SEED)

    def is_seeded(self) -> bool:
        return self.snapshots.has(_SEED)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply ``changes`` as the given batch, defaulting to the next batch ID."""
        if batch_id is None:
            batch_id = self.changes.next_batch()
        if self.version:
            changes = latest_per_key(changes, self._identity(changes), self.version)
        self.changes.append(
            self._as_stored(changes).sortWithinPartitions(_BUCKET_COLUMN), batch_id
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self.snapshots.append(
                self._as_stored(self._newest_rows(batch_id + 1)), batch_id
            )
            # Retain the previous snapshot and subsequent changes in case this batch is retried.
            self.snapshots.expire(before=batch_id - self.snapshot_every)
            self.changes.expire(before=batch_id - self.snapshot_every + 1)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the current state, or the state before a recent batch; None if there was none yet.

        ``only`` filters the result to the keys it contains, before any shuffle.
        """
        before = self.changes.next_batch() if before is None else before
        if before == 0 and not self.is_seeded():
            return None
        return (
            self._newest_rows(before, only)
            .filter(f"not {DELETED_COLUMN}")
            .drop(DELETED_COLUMN)
        )

    def _newest_rows(self, before: int, only: DataFrame | None = None) -> DataFrame:
        candidate_ids = reversed(range(_SEED, before, self.snapshot_every))
        snapshot_ids = next(
            ([batch_id] for batch_id in candidate_ids if self.snapshots.has(batch_id)),
            [],
        )
        change_ids = range(snapshot_ids[0] + 1 if snapshot_ids else 0, before)
        sources = ((self.snapshots, snapshot_ids), (self.changes, change_ids))
        dfs = (
            log.read(batch_ids, with_batch=True)
            for log, batch_ids in sources
            if batch_ids
        )
        df = reduce(DataFrame.unionByName, dfs)
        key_columns = self._identity(df)
        if only is not None:
            keys_df = only.select(*key_columns).to(df.select(*key_columns).schema)
            buckets = [
                bucket
                for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
            ]
            df, keys_df = (
                df.filter(F.col(_BUCKET_COLUMN).isin(buckets)),
                keys_df.distinct(),
            )
            df = df.join(
                keys_df, [df[k].eqNullSafe(keys_df[k]) for k in key_columns], "semi"
            )
        df = df.drop(_BUCKET_COLUMN)
        if len(snapshot_ids) + len(change_ids) > 1:
            order_by = (
                F.struct(self.version, BATCH_COLUMN) if self.version else BATCH_COLUMN
            )
            df = latest_per_key(df, key_columns, order_by)
        return df.drop(BATCH_COLUMN)

    def _identity(self, df: DataFrame) -> list[str]:
        return [*partition_keys(df), *self.keys]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(NUM_BUCKETS)).cast("int")

    def _as_stored(self, df: DataFrame) -> DataFrame:
        flagged_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        return flagged_df.withColumn(_BUCKET_COLUMN, self._bucket())
