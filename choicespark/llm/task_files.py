"""Files that tasks read and write themselves, on any store that Arrow can reach: HDFS, S3, GCS or a mount."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(path: str) -> pa.NativeFile:
    """Open a file, given by its full Hadoop path, for reads at any offset."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only when complete.

    A lost task leaves at most a hidden file, which readers ignore, and a repeated task publishes the same name.
    """
    file_system, location = _resolve_filesystem(path)
    folder, _, name = location.rpartition("/")
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(unfinished, location)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, authority, location = re.fullmatch(
        r"(?:([\w+.-]+):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), location
    file_system, root = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + location
