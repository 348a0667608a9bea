"""File operations missing from the DataFrame API, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        prefix = f"{self.uri}/"
        other_prefix = f"{other.uri}/"
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last child matching a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus((self / pattern)._path)
        return (
            Location(self._spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} was written by someone else")

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[str]:
        """Create this folder, which must not exist yet, and delete it when the block exits."""
        self.create_temporary_folder()
        try:
            yield self.uri
        finally:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)
