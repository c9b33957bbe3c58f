"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._location = f"{self}/{name}"
        return child

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def _path(self) -> JavaObject:
        return self._to_path(self._location)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def children(self, pattern: str) -> list[SharedPath]:
        """List the entries in this folder that match a glob pattern, sorted by name."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def new_name(self, prefix: str) -> SharedPath:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid4().hex}"

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a temporary subfolder and delete it when the context exits."""
        folder = self.new_name(prefix)
        folder.make_folder()
        try:
            yield folder
        finally:
            self._files.delete(folder._path, True)

    def application_folder(self, prefix: str) -> SharedPath:
        """Create a subfolder that is deleted when the application exits."""
        folder = self.new_name(prefix)
        folder.make_folder()
        self._files.deleteOnExit(folder._path)
        return folder
