"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.folders import Location, TemporaryFolder
from shelfwatch.sources.measured import write_with_metrics

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the ``spark.checkpoint.dir`` directory. Only a local session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = _get_local_folder()
    return Location(spark, path)


@cache
def _get_local_folder() -> str:
    """Return a directory shared by this process's local sessions and deleted on exit."""
    path = tempfile.mkdtemp(prefix="shelfwatch-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for a one-off run's outputs and checkpoints."""
    return (get_shared_folder(spark) / f"shelfwatch-{purpose}-{uuid4().hex}").path


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    temp_dir = TemporaryFolder(get_shared_folder(spark))
    if (temp_dirs := _scope.get()) is not None:
        temp_dirs.append(temp_dir)
    return (temp_dir / "rows").path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary Parquet table and return a scan of it."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return SQL aggregates computed during the write."""
    spark = rows.sparkSession
    path = temporary_path(spark)
    metrics = write_with_metrics(rows, path, metric_exprs)
    return spark.read.schema(rows.schema).parquet(path), metrics


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's temporary tables on exit so long-running jobs do not accumulate them."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()
