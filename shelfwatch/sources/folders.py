"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def create_once(self, write_fn: Callable[[Location], None]) -> OwnedLocation | None:
        """Create this file or directory atomically, or return None if it already exists.

        ``write_fn`` writes to a hidden sibling staging path, which is then renamed. Nothing is
        overwritten, so a retried step keeps the output that its first attempt completed.
        """
        if self.exists():
            return None
        staging = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        write_fn(staging)
        if self.exists() or not self._files.rename(staging._handle, self._handle):
            raise OSError(f"cannot create {self.path}; is another job writing to it?")
        return OwnedLocation(self.spark, self.path)


class OwnedLocation(Location):
    """A file or directory created by this run. Only these locations can be deleted."""

    def discard(self) -> None:
        self._files.delete(self._handle, True)


class TemporaryFolder(OwnedLocation):
    """A randomly named directory, deleted on application exit unless discarded earlier."""

    def __init__(self, parent: Location):
        super().__init__(
            parent.spark, f"{parent.path}/shelfwatch-scratch-{uuid4().hex}"
        )
        self.make_folder()
        self._files.deleteOnExit(self._handle)

    def discard(self) -> None:
        super().discard()
        self._files.cancelDeleteOnExit(self._handle)
