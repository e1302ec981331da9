"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# By default, file streams skip restored or moved files whose modification time is over a week old.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Location:
    """A file or folder path. Like streaming checkpoints, commits rely on atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def set_modified(self, epoch_milliseconds: int) -> None:
        self._system.setTimes(self._path, epoch_milliseconds, -1)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._text)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []

    def children(self, pattern: str = "*") -> list[Location]:
        """List the entries that match a glob pattern, sorted by name."""
        return [self / status.getPath().getName() for status in self._matches(pattern)]

    def count_children(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def last_descendant(self, pattern: str, depth: int = 1) -> Location | None:
        """Return the lexicographically last path ``depth`` levels down that matches the glob at every level, if any."""
        matches = self._matches(pattern)
        for index in reversed(range(len(matches))):
            child = self / matches[index].getPath().getName()
            if descendant := (
                child if depth == 1 else child.last_descendant(pattern, depth - 1)
            ):
                return descendant
        return None

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, contents: bytes) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(contents))
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a unique, hidden staging path under this folder. Anything left there is deleted on exit."""
        staging_folder = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_folder
        finally:
            staging_folder._system.delete(staging_folder._path, True)
