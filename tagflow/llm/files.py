"""Direct binary file I/O from tasks, on any filesystem that Arrow supports: a local mount, HDFS, S3 or GCS."""

import io
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tagflow.sources.paths import StoragePath

_BUFFER_BYTES = 2**18


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an empty one, and return its fully qualified URI. Never overwrites data."""
    output_dir = StoragePath(spark, path)
    if not output_dir.is_empty():
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    return output_dir.qualified()


@contextmanager
def publishing(address: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to `address` on success.

    A failed task leaves no partial output visible to readers, and a retried task replaces its earlier output.
    """
    filesystem, path = _resolve_filesystem(address)
    directory, filename = posixpath.split(path)
    temp_path = f"{directory}/.{filename}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_seekable(address: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(address)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for `address`. Hadoop URIs are unescaped and use `s3a` for S3."""
    uri_match = re.fullmatch(
        r"([a-z][a-z0-9]*):(?://([^/]*))?(/.*)", address, re.DOTALL
    )
    if not uri_match:
        return LocalFileSystem(), posixpath.abspath(address)
    scheme, authority, path = uri_match.groups(default="")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
