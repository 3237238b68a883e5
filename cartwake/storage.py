"""File system operations that Spark's readers and writers do not provide, for any Hadoop path.

Existing files are never overwritten, and a path can only be deleted by the instance that created it.
"""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


class Storage:
    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def arrow_address(self, path: str) -> str:
        """Return `path` in a form that tasks can open with Arrow, converting Hadoop's `s3a:` and `file:` schemes."""
        return re.sub(r"\As3a:", "s3:", self.absolute(path).removeprefix("file:"))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> bool:
        """Write `text` to `path` atomically. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )


class TrackedStorage(Storage):
    """Storage that tracks the folders and files it creates and can delete only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._made: set[str] = set()

    def new_folder(self, prefix: str) -> str:
        """Track and return an unused random folder path starting with `prefix`, for the caller to write to."""
        while self.exists(folder := self.absolute(f"{prefix}-{uuid.uuid4().hex[:16]}")):
            continue
        self._made.add(folder)
        return folder

    def write_new(self, path: str, text: str) -> bool:
        if is_written := super().write_new(path, text):
            self._made.add(path)
        return is_written

    def made_as(self, path: str) -> str | None:
        """Return the tracked path that equals or contains `path`, or None if there is none."""
        if ".." in path.split("/"):
            return None
        while path not in self._made:
            if path == (path := posixpath.dirname(path)):
                return None
        return path

    def remove(self, path: str) -> None:
        if not self.made_as(path):
            raise ValueError(f"{path} was not made by this run and may not be removed")
        self._system.delete(self._path(path), True)
        self._made.discard(path)
