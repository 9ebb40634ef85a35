"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Maps each output folder written by this application to the names of the entries it created.
_owned_outputs: dict[str, list[str]] = {}


class Folder:
    """A folder on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(os.fspath(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def create(self) -> Folder:
        """Create the folder and any missing parents; raise if the path is a file."""
        if self._fs.isFile(self._location):
            raise NotADirectoryError(f"{self.path} exists but is not a folder")
        self._fs.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._fs.isDirectory(self._location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )

    def file_sizes(self, suffix: str) -> dict[str, int]:
        """Map each entry ending in `suffix` to its size in bytes; empty for a missing folder."""
        if not self._fs.isDirectory(self._location):
            return {}
        entries = (
            (status.getPath().getName(), status)
            for status in self._fs.listStatus(self._location)
        )
        return {
            name: status.getLen() for name, status in entries if name.endswith(suffix)
        }

    def has(self, name: str) -> bool:
        """Return whether a path exists within the folder."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically, never overwriting an existing one."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder; the target must not exist."""
        target = self._entry(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise FileExistsError(f"{self.path}/{new_name} is already taken")

    def _entry(self, name: str):
        return self._path_class(self._location, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


@contextmanager
def own_output(spark: SparkSession, new_path: str) -> Iterator[str]:
    """Track what the block writes to a new folder for later cleanup, even if the block fails."""
    folder = Folder(spark, new_path)
    if folder._fs.exists(folder._location):
        raise FileExistsError(f"{folder.path} is already taken")
    try:
        yield folder.path
    finally:
        _owned_outputs[folder.path] = folder.names()


def release_output_ownership(path: str) -> None:
    """Stop tracking a folder so that cleanup can't delete it once others depend on it."""
    _owned_outputs.pop(path, None)


def remove_owned_output(spark: SparkSession, path: str) -> bool:
    """Delete what this application wrote to a folder; return whether the folder was deleted too."""
    if path not in _owned_outputs:
        return False
    folder = Folder(spark, path)
    for name in _owned_outputs.pop(path):
        folder._fs.delete(folder._entry(name), True)
    return not folder.names() and folder._fs.delete(folder._location, False)
