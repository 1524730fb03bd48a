"""Small-file I/O on any file system that Spark writes to (local, HDFS or an object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.getFileStatus(self._root).isFile()

    def mounted_path(self) -> str | None:
        """Return the directory's local path, or None if it is not on the local file system."""
        uri = self._fs.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return (
            self._fs.getContentSummary(self._root).getLength() if self.exists() else 0
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._path_type(self._root, name))

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._root)]

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a file as bytes."""
        stream = self._fs.open(self._path_type(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Write a new file atomically, raising `FileExistsError` if it already exists.

        This is only safe against concurrent writers on a file system whose rename never
        overwrites, such as HDFS. Object stores give no such guarantee.
        """
        temp_path = self._path_type(self._root, f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path_type(self._root, name)
        ):
            raise FileExistsError(
                f"Another writer created {name} in {self._root.toString()}"
            )

    def publish_as(self, path: str) -> None:
        """Move a newly written directory to its final path, which must not exist yet."""
        target = self._path_type(path)
        if self._fs.exists(target) or not self._fs.rename(self._root, target):
            raise FileExistsError(f"Cannot move {self._root.toString()} to {path}")

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on one the caller has just created."""
        self._fs.delete(self._root, True)
