"""DataFrame helpers for text operators: size-bounded Arrow batches and broadcast ID tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.sources.scratch import materialize_with_metrics

ARROW_BATCH_BYTES = 1 << 22
SLICE_SIZE = 1 << 19
MAX_BROADCAST_IDS = 2_000_000

BatchFunction = Callable[[pa.Array], Mapping[str, object]]


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def lottery(text: str) -> Column:
    """Hash a text column to a value in [0, 1) for deterministic sampling without a shuffle."""
    return F.pmod(F.xxhash64(F.lit("lottery"), text), F.lit(1 << 52)) / (1 << 52)


def sample_excerpt(text: str, length: int) -> Column:
    """Return ``length`` characters from a hash-derived offset, or the whole text if shorter."""
    num_offsets = F.greatest(F.length(text) - length + 1, F.lit(1))
    return F.substring(
        text, F.pmod(F.xxhash64(text), num_offsets).cast("int") + 1, length
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it matches no lowercased column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(rows, "computed")
    struct_df = rows.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def with_batch_columns(
    rows: DataFrame, input_col: Column, schema: str, batch_fn: BatchFunction
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to non-null strings or arrays.

    Only ``input_col`` is sent to the Python worker. ``batch_fn`` receives about ``SLICE_SIZE``
    bytes or elements per call. Values are never split, so its memory usage scales with the
    longest value rather than the batch size.
    """
    _limit_arrow_batches(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slice_batch(batch):
                result = batch_fn(batch_slice)
                arrays = [_to_arrow(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Catalyst does not inline it into every filter on its result.
    return expand_struct(
        rows, F.arrow_udf(process_batches, return_type).asNondeterministic()(input_col)
    )


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures a limit.

    Spark's default allows text batches of up to 64 MB, and each task holds several off-heap
    copies of a batch across the JVM and the Python worker.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)


def _slice_batch(batch: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(batch).to_numpy()) // SLICE_SIZE
    for start, stop in iter_key_runs(slice_ids):
        yield batch[start:stop]


def _to_arrow(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of consecutive equal keys."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return zip([0, *boundaries], [*boundaries, len(keys)]) if len(keys) else iter(())


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def materialize_id_table(ids: DataFrame) -> DataFrame:
    """Materialize a narrow table of per-document numbers for joining back to the documents.

    Tables of up to ``MAX_BROADCAST_IDS`` rows are broadcast to avoid shuffling the document text.
    For larger tables, the join shuffles both sides.
    """
    ids_df, metrics = materialize_with_metrics(ids, count="count(*)")
    return F.broadcast(ids_df) if metrics["count"] <= MAX_BROADCAST_IDS else ids_df


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected
