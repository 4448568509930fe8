"""Driver-side file utilities for any Hadoop file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location on every node."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified path. Raise FileExistsError if it exists and is not empty."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is not empty")
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch directory that this application has just written for deletion on exit."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch directory immediately. This is a no-op unless it was registered with ``remove_at_exit``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file at or under ``path`` is added, removed or rewritten."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a report."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def claim_output_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """Return an output path that is safe to overwrite. Raise FileExistsError if it has data this library did not write.

    A hidden marker file next to the output records ownership. It is created first, so it survives a failed write.
    """
    path = f"{out_dir}/{name}"
    marker_path = f"{out_dir}/.{name}.replaceable"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by choicespark and will not be replaced"
            )
        write_text(spark, marker_path, "")
    return path
