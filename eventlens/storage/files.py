"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging directory and move it to this path in a single rename if the block succeeds."""
        staging = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.writing-{uuid.uuid4().hex}"
        )
        try:
            yield staging
            staging.move_to(self)
        except Exception:
            staging.remove()
            raise

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self.path} to {target.path}; is another writer running?"
            )

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created earlier in the same run."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
