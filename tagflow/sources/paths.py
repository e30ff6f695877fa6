"""A lightweight path wrapper for any file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PATH_DELIMITER = "\0"


class StoragePath:
    """A path that supports listing, renaming and small marker files via a Spark session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._is_own = False

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = StoragePath(self._spark, f"{self}/{name}")
        child._fs = self._fs
        return child

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, for use in path comparisons."""
        return self._fs.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the folder is missing."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        return not any(self._visible_names())

    def partitions(self, column: str) -> dict[str | None, str]:
        """Map each partition value of `column` to its directory name. Nulls and empty strings share a directory."""
        partition_dirs = {}
        for name in self.names():
            key, _, value = name.partition("=")
            if key == column:
                partition_dirs[None if value == NULL_PARTITION else unquote(value)] = (
                    name
                )
        return partition_dirs

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_own_folder(self) -> None:
        """Create a folder that only this instance may remove. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self._text)
        self.make_folder()
        self._is_own = True

    def remove_own_folder(self) -> None:
        if not self._is_own:
            raise PermissionError(f"{self} was not created here, and is not removed")
        self._fs.delete(self._path, True)

    def make_folder_until_exit(self) -> None:
        """Create a new folder that is removed when the application exits."""
        self.make_own_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[StoragePath]:
        """Create a new folder that is removed when the block exits."""
        self.make_own_folder()
        try:
            yield self
        finally:
            self.remove_own_folder()

    def move_to(self, target: StoragePath) -> None:
        """Rename to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def write_text(self, text: str) -> None:
        """Write a small text file. The path must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _visible_names(self) -> Iterator[str]:
        names = (path.rpartition("/")[2] for path in self._listing())
        return (name for name in names if name and not name.startswith(("_", ".")))

    def _listing(self) -> list[str]:
        """List all child paths, fetching them from the JVM as one string to avoid a Py4J round trip per entry."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        return (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_DELIMITER)
            .split(_PATH_DELIMITER)
        )

    def _java(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)


def escape_glob(name: str) -> str:
    """Escape glob metacharacters in a file or directory name so Spark's readers match it literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", name)
