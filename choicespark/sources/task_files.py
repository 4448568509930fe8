"""Executor-side file I/O for any file system that Arrow supports: HDFS, S3, GCS or a local mount."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, given its fully qualified Hadoop path."""
    file_system, fs_path = _resolve_path(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and rename the file to ``path`` on success.

    A failed attempt deletes its temporary file. A lost task may leave one behind, but readers ignore it, and a
    retried task commits to the same path.
    """
    file_system, fs_path = _resolve_path(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def list_folder(folder: str) -> list[str]:
    """Return the names of all entries in a directory."""
    file_system, fs_path = _resolve_path(folder)
    return [
        file_info.base_name
        for file_info in file_system.get_file_info(FileSelector(fs_path))
    ]


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    scheme, authority, fs_path = re.fullmatch(
        r"(?:([\w+.-]+):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    file_system, root = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + fs_path
