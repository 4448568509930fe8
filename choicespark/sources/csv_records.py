"""A multiline CSV reader that supports line breaks in quoted fields and reads even a single large file in parallel.

Spark's multiline reader assigns each file to one task, because a task starting mid-file cannot tell whether it is
inside a quoted field. The parity of the preceding quote count determines this, as escaped quotes are doubled and do
not affect it. A first pass therefore counts the quotes in each split, and a second reads the records that start in
that split. Record contents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    get,
    least,
    lit,
    raise_error,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import StringType, StructType

from choicespark.functions.numeric import prevent_filter_pushdown
from choicespark.sources.csv_fields import MISSING, as_number, split_fields, unquoted
from choicespark.sources.csv_parts import require_complete
from choicespark.sources.task_files import open_file
from choicespark.workspace import checkpoint, checkpoint_and_measure

MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 128 << 20

_CHUNK_BYTES = 8 << 20
_QUOTE, _LINE_FEED = b'"\n'


def load_csv(
    spark: SparkSession, path: str, schema: StructType, split_bytes: int | None = None
) -> DataFrame:
    """Load a CSV file or directory. In string columns only an unquoted NA is null, so exports round-trip exactly.

    Each file must start with a header matching ``schema``, except that the first column (the row label) may have any
    name. Empty lines between records are skipped, and unparseable numbers become null. A malformed record raises an
    error with its file and byte offset, because record boundaries after an unmatched quote are unreliable.
    """
    records = read_records(spark, path, split_bytes).filter("record <> ''")
    text = when(col("offset") == 0, regexp_replace("record", r"\A﻿", "")).otherwise(
        col("record")
    )
    parsed_df = records.select(
        "file_name",
        "offset",
        prevent_filter_pushdown(split_fields(text)).alias("fields"),
    )

    fields = [get("fields", position) for position in range(len(schema))]
    header_matches = array(*map(unquoted, fields[1:])) == lit(schema.names[1:])
    is_valid = (size("fields") == len(schema)) & ((col("offset") > 0) | header_matches)
    error_message = format_string(
        "%s: the record at byte %d does not fit the schema", "file_name", "offset"
    )
    valid_df = parsed_df.filter(
        when(is_valid, col("offset") > 0).otherwise(raise_error(error_message))
    )

    columns = []
    for text, field in zip(fields, schema):
        is_string = isinstance(field.dataType, StringType)
        value = (
            when(text != MISSING, unquoted(text))
            if is_string
            else as_number(unquoted(text), field.dataType)
        )
        columns.append(value.alias(field.name))
    return valid_df.select(*columns)


def read_records(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read uncompressed files into rows of ``file_name``, byte ``offset`` and ``record``, without line endings."""
    require_complete(spark, path)
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file_name", "length")
        .filter("length > 0")
    )
    files_df, metrics = checkpoint_and_measure(
        files_df, size=expr("coalesce(sum(length), 1)")
    )
    parallelism = spark.sparkContext.defaultParallelism
    task_bytes = min(
        max(math.ceil(metrics["size"] / parallelism), MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    split_bytes = split_bytes or task_bytes
    n_tasks = math.ceil(metrics["size"] / task_bytes)

    splits = files_df.withColumn(
        "start", expr(f"explode(sequence(0L, length - 1, {split_bytes}L))")
    )
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "length"))
    partitioned_splits = splits.repartitionByRange(n_tasks, "file_name", "start")
    quote_counts = checkpoint(
        partitioned_splits.mapInArrow(
            _count_quotes, f"{splits.schema.toDDL()}, quotes long"
        )
    )

    quotes_before = F.sum("quotes").over(
        Window.partitionBy("file_name").orderBy("start")
    ) - col("quotes")
    split_specs = quote_counts.withColumn(
        "quotes_before", quotes_before
    ).repartitionByRange(n_tasks, "file_name", "start")
    return split_specs.drop("quotes").mapInArrow(
        _read_splits, "file_name string, offset long, record string"
    )


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_split_quotes(split: dict) -> int:
        with open_file(split["file_name"]) as source:
            offsets = range(split["start"], split["stop"], _CHUNK_BYTES)
            return sum(
                source.read_at(min(_CHUNK_BYTES, split["stop"] - pos), pos).count(
                    _QUOTE
                )
                for pos in offsets
            )

    for batch in batches:
        yield batch.append_column(
            "quotes", pa.array(map(count_split_quotes, batch.to_pylist()), pa.int64())
        )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            yield from _read_split(**split)


def _read_split(
    file_name: str, length: int, start: int, stop: int, quotes_before: int
) -> Iterator[pa.RecordBatch]:
    """Yield the records that follow a line feed in [start, stop), plus the file's first record if ``start`` is 0.

    The last record may extend far beyond ``stop``.
    """
    boundaries = np.zeros(int(start == 0), np.int64)
    buffer = bytearray()
    position = start
    with open_file(file_name) as source:
        while (
            position < stop
            or len(boundaries)
            and boundaries[0] <= stop
            and position < length
        ):
            chunk = source.read_at(
                min(
                    _CHUNK_BYTES,
                    length - position,
                    max(stop - position, len(buffer), 1),
                ),
                position,
            )
            data = np.frombuffer(chunk, np.uint8)
            quotes, newlines = np.flatnonzero(data == _QUOTE), np.flatnonzero(
                data == _LINE_FEED
            )
            boundaries = np.append(
                boundaries,
                position
                + 1
                + newlines[
                    (quotes_before + np.searchsorted(quotes, newlines)) % 2 == 0
                ],
            )
            buffer += chunk
            position, quotes_before = position + len(chunk), quotes_before + len(quotes)
            if not chunk or position == length and quotes_before % 2:
                raise ValueError(f"{file_name} is cut short, or has a stray quote")
            if position == length:
                boundaries = np.union1d(boundaries, [length])

            boundaries = boundaries[: np.searchsorted(boundaries, stop, "right") + 1]
            if len(boundaries) > 1:
                offsets = pa.py_buffer(
                    (boundaries - position + len(buffer)).astype(np.int32)
                )
                records = pa.StringArray.from_buffers(
                    len(boundaries) - 1, offsets, pa.py_buffer(bytes(buffer))
                )
                columns = [
                    pa.repeat(file_name, len(records)),
                    boundaries[:-1],
                    pc.ascii_rtrim(records, "\r\n"),
                ]
                yield pa.record_batch(columns, ["file_name", "offset", "record"])
            boundaries = boundaries[-1:]
            del buffer[: len(buffer) - (position - boundaries.min(initial=position))]
