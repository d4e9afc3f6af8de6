"""Paths on any file system Spark is configured for: local, HDFS or an object store."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A thin Hadoop FileSystem wrapper for the file operations that readers and commits need."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._text = spark, path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{child}")

    def exists(self) -> bool:
        """Return whether anything matches the path, which may be a glob."""
        return bool(self._files.globStatus(self._path))

    def absolute(self) -> str:
        """Return the fully qualified URI, resolved against the working directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List a directory's entry names, or a file's own name, skipping those hidden to Spark."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return [name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create a directory that is deleted when Spark exits. The path must not already exist.

        Return a callback that deletes it early. This class cannot delete any other path.
        """
        if self.exists():
            raise FileExistsError(self._text)
        self.make_folder()
        self._files.deleteOnExit(self._path)

        def remove() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return remove

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, value: Any) -> None:
        """Write a small metadata value as a single line of JSON."""
        self.write_bytes(f"{json.dumps(value)}\n".encode())

    def read_note(self) -> Any:
        """Read a JSON metadata value. Return `None` if the file is missing or partially written."""
        if not self._files.exists(self._path):
            return None
        stream = self._files.open(self._path)
        try:
            line = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return json.loads(line) if line.endswith(b"\n") else None
