"""A CSV sink in which each task names and commits its own part file.

Spark's text writer chooses the file extension itself, and its CSV writer does not support per-column quoting. Here
each task attempt writes to a hidden temporary file and commits by renaming it to its partition's part file name.
Writes are idempotent: a failed attempt aborts without leaving a part file, and a retried or speculative attempt
overwrites the same file, so records are never duplicated. A status file in the output directory records whether all
part files of the latest export have been committed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from choicespark.sources import files, task_files

STATUS_FILE = "_export.json"


def write_parts(records: DataFrame, header: str, folder: str) -> None:
    """Write the single column of ``records`` to a directory of UTF-8 part files, each starting with the header.

    No files are deleted: part files from a previous export are overwritten, and leftovers are truncated to the header.
    """
    spark = records.sparkSession
    folder, is_rerun = files.qualify_path(spark, folder), files.exists(spark, folder)
    files.write_text(spark, f"{folder}/{STATUS_FILE}", json.dumps({"complete": False}))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{_part_name(TaskContext.get().partitionId())}"
        yield pa.record_batch(
            {"records": [write_part(path, header, (batch[0] for batch in batches))]}
        )

    record_counts = records.mapInArrow(write_partition, "records long")
    totals = (
        record_counts.selectExpr(
            "count(*) AS parts", "coalesce(sum(records), 0) AS records"
        )
        .first()
        .asDict()
    )
    if is_rerun or not totals["parts"]:
        _empty_other_parts(spark, folder, header, totals["parts"])
    files.write_text(
        spark, f"{folder}/{STATUS_FILE}", json.dumps({"complete": True, **totals})
    )


def write_part(path: str, header: str, batches: Iterable[pa.Array]) -> int:
    """Write and commit one part file for a task attempt, and return the number of records written."""
    n_records = 0
    with task_files.publish(path) as stream:
        stream.write(f"{header}\n".encode())
        for records in filter(len, batches):
            record_list = pa.ListArray.from_arrays([0, len(records)], records)
            stream.write(
                pc.binary_join(record_list, pa.scalar("\n", records.type))[
                    0
                ].as_buffer()
            )
            stream.write(b"\n")
            n_records += len(records)
    return n_records


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise OSError if the export at ``path`` is in progress or was interrupted. Paths without a status file pass."""
    status_path = f"{path}/{STATUS_FILE}"
    if files.exists(spark, status_path) and not json.loads(
        files.read_text(spark, status_path) or "{}"
    ).get("complete"):
        raise OSError(f"the export to {path} has not finished")


def _part_name(partition: int) -> str:
    return f"part-{partition:05}.csv"


def _empty_other_parts(
    spark: SparkSession, folder: str, header: str, n_parts: int
) -> None:
    """Truncate stale part files to the header. If this export wrote no parts, also write a header-only first part."""

    def find_stale_parts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        existing_parts = {
            name
            for name in task_files.list_folder(folder)
            if re.fullmatch(r"part-.*\.csv", name)
        }
        stale_parts = (existing_parts | {_part_name(0)}).difference(
            map(_part_name, range(n_parts))
        )
        yield pa.record_batch({"name": pa.array(sorted(stale_parts), pa.string())})

    def truncate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                write_part(f"{folder}/{name}", header, [])
            yield batch

    names = spark.range(1, numPartitions=1).mapInArrow(find_stale_parts, "name string")
    names.repartition(spark.sparkContext.defaultParallelism, "name").mapInArrow(
        truncate_parts, "name string"
    ).count()
