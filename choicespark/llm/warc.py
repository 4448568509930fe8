"""Write web pages as WARC 1.1 archives, and read archives in parallel from arbitrary byte offsets.

A task that starts mid-file cannot tell whether a record header is real or part of a payload, such as a nested
archive. Tasks therefore emit only candidate records and their successor offsets. The real records are those on
the chain that starts at offset 0, and pointer jumping finds them in a logarithmic number of joins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sha1,
    sha2,
    sort_array,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from choicespark.llm.scratch import materialise
from choicespark.llm.task_files import open_file, publish
from choicespark.llm.text import bind, null_to_empty
from choicespark.llm.warc_records import Split
from choicespark.operators.lookup import Lookup
from choicespark.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BATCH_BYTES = 4 << 20
# The RFC 4648 Base32 alphabet, and the equivalent base-32 digits that ``conv`` expects.
_BASE32 = "abcdefghijklmnopqrstuvwxyz234567"
_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder, and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id is the response and
    the others are revisit records that refer to it. Rows tied for that id are all responses, and null ids rank lowest.
    A null html becomes an empty payload, a null url is read back as null, and line breaks in urls are percent-encoded.
    Payloads are never truncated. Other columns are ignored, and empty input produces an empty folder.
    """
    folder = files.create_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if compress:
            records = (
                zlib.compress(record, 3, 16 + zlib.MAX_WBITS) for record in records
            )
        for file_idx, first_record in enumerate(records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_idx:04d}.warc{'.gz' * compress}"
            with publish(path) as stream:
                n_bytes, n_records = stream.write(first_record), 1
                while n_bytes < file_bytes and (record := next(records, None)):
                    n_bytes, n_records = n_bytes + stream.write(record), n_records + 1
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    # Sort deterministically so that a retried task writes identical files.
    sorted_pages = _with_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "record_id"
    )
    records = sorted_pages.select(_build_record(warc_date).alias("record"))
    return materialise(
        records.mapInArrow(write_partition, "path string, n_records long, n_bytes long")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = 32 << 20,
    allow_damaged: bool = False,
) -> DataFrame:
    """Read all records from the ``*.warc`` and ``*.warc.gz`` files at ``path``.

    Returns path, offset, record_type, url, page_id, refers_to, header, http_header,
    payload, payload_bytes and payload_digest (hex SHA-1). A revisit record has a null payload, and reports the size
    and digest of the original payload. Raises ``ValueError`` if a record chain breaks before the end of its file,
    unless ``allow_damaged`` is set, in which case the records before the break are returned.
    """
    file_listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    archives = Lookup(
        file_listing.filter("length > 0").select(
            xxhash64("path").alias("file"), "path", "length"
        ),
        "file",
    )
    splits = archives.table.selectExpr(
        "file", "path", f"explode(sequence(0L, length - 1, {split_bytes})) AS start"
    )
    n_partitions = max(1, splits.count())

    def scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, split in _open_splits(batches, split_bytes):
            if candidates := list(split.candidates()):
                offsets, successors = zip(*candidates)
                yield pa.record_batch(
                    {
                        "file": [row["file"]] * len(candidates),
                        "offset": offsets,
                        "successor": successors,
                    }
                )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row, split in _open_splits(batches, split_bytes):
            for bounds in row["records"]:
                rows.append((row["path"], bounds["offset"], *split.record(**bounds)))
                buffered_bytes += len(rows[-1][2]) + len(rows[-1][4])
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _to_record_batch(rows)

    partitioned_splits = splits.repartitionByRange(n_partitions, "file", "start")
    reachable_records = filter_reachable_records(
        partitioned_splits.mapInArrow(
            scan_candidates, "file long, offset long, successor long"
        )
    )
    if not allow_damaged:
        end_offsets = reachable_records.groupBy("file").agg(
            F.max("successor").alias("end")
        )
        if (
            damaged_file := archives.table.join(end_offsets, "file", "left")
            .filter("NOT end <=> length")
            .first()
        ):
            raise ValueError(
                f"{damaged_file.path} is damaged: no record starts at offset {damaged_file.end or 0}"
            )

    records_by_split = reachable_records.groupBy(
        "file", expr(f"offset - offset % {split_bytes} AS start")
    ).agg(sort_array(collect_list(struct("offset", "successor"))).alias("records"))
    splits_to_read = archives.attach(records_by_split).repartitionByRange(
        n_partitions, "file", "start"
    )
    return _parse_records(
        splits_to_read.mapInArrow(
            read_records,
            "path string, offset long, header string, http_header string, payload binary",
        )
    )


def filter_reachable_records(candidates: DataFrame) -> DataFrame:
    """Return the candidates (file, offset, successor) that are reachable from offset 0 of their file.

    After k iterations every candidate points 2 ** k records ahead, and the first 2 ** k of each chain are marked.
    """
    nodes = materialise(
        candidates.selectExpr("*", "successor AS target", "offset = 0 AS reached")
    )
    while not nodes.filter("reached AND target IS NOT NULL").isEmpty():
        next_hops = nodes.selectExpr("file", "offset AS target", "target AS further")
        reached_targets = nodes.filter("reached").selectExpr(
            "file", "target AS offset", "true AS marked"
        )
        joined = nodes.join(reached_targets, ["file", "offset"], "left")
        # To avoid skew on null join keys, a node with a null target joins to itself, which leaves its target null.
        joined = joined.withColumn("target", coalesce("target", "offset")).join(
            next_hops, ["file", "target"], "left"
        )
        reached_expr = "reached OR marked IS NOT NULL AS reached"
        nodes = materialise(
            joined.selectExpr(
                "file", "offset", "successor", "further AS target", reached_expr
            )
        )
    return nodes.filter("reached").select("file", "offset", "successor")


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``record_id`` and, for revisits, the ``original`` record it refers to."""
    url = replace(replace(col("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    records = pages.select(
        col("page_id").cast("long"),
        coalesce(url, lit(_PLACEHOLDER_URL)).alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    record_hash = md5(concat_ws(" ", "content", "page_id", "url"))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", uuid)
    originals = (
        records.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.max(struct("page_id", "record_id", "url")).alias("original"),
        )
        .filter("copies > 1")
    )
    joined = Lookup(originals, "content").attach(records)
    return joined.withColumn(
        "original", expr("if(page_id <=> original.page_id, NULL, original)")
    )


def _build_record(warc_date: str) -> Column:
    """Serialise a page as a WARC record. Revisits keep the HTTP header, which preserves the payload length."""
    is_revisit = col("original").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    content_block = when(is_revisit, http_header).otherwise(
        concat(http_header, "payload")
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(content_block),
    }
    return concat(
        _build_header("WARC/1.1", warc_fields), content_block, lit(b"\r\n\r\n")
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[dict, Split]]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            [row] = batch.slice(row_idx, 1).to_pylist()
            with open_file(row["path"]) as file:
                yield row, Split(
                    file,
                    row["start"],
                    row["start"] + split_bytes,
                    row["path"].endswith(".gz"),
                )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = {
        "path": "string",
        "offset": "int64",
        "header": "string",
        "http_header": "string",
        "payload": "binary",
    }
    return pa.record_batch(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(schema.items(), zip(*rows))
        }
    )


def _hex_sha1(labelled_digest: Column) -> Column:
    """Normalise a ``sha1:...`` digest to hex. Accepts hex or Base32 (used by most crawlers); returns null otherwise."""

    def to_hex(digest: Column) -> Column:
        digits = translate(digest, _BASE32, _BASE32_DIGITS)
        hex_chunks = (
            lpad(conv(substring(digits, start, 8), 32, 16), 10, "0")
            for start in range(1, 33, 8)
        )
        return when(length(digest) == 32, lower(concat(*hex_chunks))).otherwise(digest)

    return bind(
        regexp_substr(
            lower(labelled_digest), lit(r"(?<=^sha1:)(?:[0-9a-f]{40}|[a-z2-7]{32})$")
        ),
        to_hex,
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_field(name: str, header_col: str = "header") -> Column:
        return get(
            regexp_extract_all(header_col, lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)")), 0
        )

    is_revisit = col("record_type") == "revisit"
    declared_bytes = extract_field("Content-Length", "http_header").try_cast("long")
    declared_digest = _hex_sha1(extract_field("WARC-Payload-Digest"))
    return records.withColumn("record_type", extract_field("WARC-Type")).select(
        "path",
        "offset",
        "record_type",
        nullif(extract_field("WARC-Target-URI"), lit(_PLACEHOLDER_URL)).alias("url"),
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        extract_field("Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        "header",
        "http_header",
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
    )
