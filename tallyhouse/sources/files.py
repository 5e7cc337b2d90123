"""Basic file operations for jobs, on any file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system: local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._system.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._at(pattern)) or ()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if there is no match."""
        statuses = self._system.globStatus(self._at(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes when the file or subdirectory is replaced or files are added to it."""
        path = self._at(name)
        summary = self._system.getContentSummary(path)
        mtime = self._system.getFileStatus(path).getModificationTime()
        return f"{self.path}/{name}: {summary.getFileCount()} files, {summary.getLength()} bytes, changed {mtime}"

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Like ``create_text``, but for binary content."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it recursively on exit."""
        name = f"run-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._at(name), True)
