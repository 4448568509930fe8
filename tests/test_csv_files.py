"""The CSV sink, and reading records that span lines. All texts, the corrupt ones too, are made up for the tests."""

import csv
import json
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from choicespark.plans import ingest
from choicespark.sources import schemas
from choicespark.sources.csv_export import export_csv
from choicespark.sources.csv_parts import STATUS_FILE, write_part
from choicespark.sources.csv_records import load_csv, read_records
from choicespark.sources.tables import load
from tests.support import assert_rows, assert_tables_equal, create_input_df

NOTES_SCHEMA = (
    StructType().add("id", "long").add("note", "string").add("weight", "double")
)
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    '"NA"',
    "\n",
    "\r",
    "\r\n\r\n",
    '"',
    '""\n"',
    "\\",
    '\\"',
    " a ",
    '\0"\0',
    "﻿￿😀\x85",
]
EDGE_CASE_TEXTS += [
    '\n"","text","lang","source","n_chars"\n"1","looks like a record",NA,NA,3\n'
]


def test_write_part_is_atomic_and_idempotent(tmp_path):
    def failing_batches():
        yield pa.array(["half"])
        raise MemoryError

    part_path = tmp_path / "part-00000.csv"
    with pytest.raises(MemoryError):
        write_part(str(part_path), "header", failing_batches())
    assert list(tmp_path.iterdir()) == []

    def batches_with_concurrent_write():
        yield pa.array(["a"])
        assert write_part(str(part_path), "header", [pa.array(["a", "b"])]) == 2
        yield pa.array(["b"])

    write_part(str(part_path), "header", batches_with_concurrent_write())
    with pytest.raises(MemoryError):
        write_part(str(part_path), "header", failing_batches())
    assert (
        list(tmp_path.iterdir()) == [part_path]
        and part_path.read_text() == "header\na\nb\n"
    )


def test_incomplete_export_is_rejected_and_smaller_rerun_overwrites_all_records(
    spark, tmp_path
):
    def create_notes_df(n_rows, n_partitions, note_expr="string(id)"):
        return spark.range(0, n_rows, numPartitions=n_partitions).selectExpr(
            "id", f"{note_expr} AS note", "id / 2 AS weight"
        )

    csv_dir = export_csv(create_notes_df(40, 4), str(tmp_path), "notes")
    assert sorted(path.name for path in tmp_path.glob("notes.csv/*.csv")) == [
        f"part-0000{n}.csv" for n in range(4)
    ]
    with pytest.raises(PySparkException, match="lost"):
        export_csv(
            create_notes_df(40, 1, "if(id = 39, raise_error('lost'), 'new')"),
            str(tmp_path),
            "notes",
        )
    with pytest.raises(OSError, match="has not finished"):
        load_csv(spark, csv_dir, NOTES_SCHEMA)

    for notes_df in (create_notes_df(6, 2), create_notes_df(6, 2).limit(0)):
        assert_tables_equal(
            load_csv(spark, export_csv(notes_df, str(tmp_path), "notes"), NOTES_SCHEMA),
            notes_df,
        )
        assert (
            json.loads((tmp_path / "notes.csv" / STATUS_FILE).read_text())["records"]
            == notes_df.count()
        )


@pytest.mark.parametrize("split_bytes", [1, 37])
def test_text_round_trips_regardless_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices('"\n\r,é', k=rng.randrange(20)))
        for _ in range(20 * split_bytes)
    ]
    rows = [
        (doc_id, text, rng.choice(EDGE_CASE_TEXTS), "web", len(text) if text else None)
        for doc_id, text in enumerate(texts)
    ]
    csv_dir = export_csv(
        create_input_df(spark, "documents", rows).repartition(3),
        str(tmp_path / "a b%20"),
        "documents",
    )
    assert_rows(load_csv(spark, csv_dir, schemas.DOCUMENTS, split_bytes), rows)


def test_large_file_is_read_in_parallel_with_records_spanning_splits(spark, tmp_path):
    rows = [
        (doc_id, 'a "line",\n' * (400_000 if doc_id == 5 else 900), "en", None, 0)
        for doc_id in range(300)
    ]
    csv_dir = export_csv(
        create_input_df(spark, "documents", rows).coalesce(1),
        str(tmp_path),
        "documents",
    )
    assert (
        read_records(spark, csv_dir).select(spark_partition_id()).distinct().count() > 2
    )
    assert_rows(load_csv(spark, csv_dir, schemas.DOCUMENTS), rows)


def test_reads_files_from_external_csv_writer(spark, tmp_path):
    rows = [
        (1, "plain", 0.5),
        (2, 'two\r\nlines, "quoted"', None),
        (3, "", -1e3),
        (4, "last\n", 7.0),
    ]
    with open(tmp_path / "notes.csv", "w", encoding="utf-8-sig", newline="") as stream:
        csv.writer(stream).writerows([NOTES_SCHEMA.names, *rows[:2], [], rows[2]])
        stream.write('4,"last\n","7"')
    assert_rows(
        load_csv(spark, str(tmp_path / "notes.csv"), NOTES_SCHEMA, split_bytes=5), rows
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (',note,weight\n1,"never closed,2\n', "stray quote"),
        (",note,weight\n1,a,2\n3,b\n", "byte 19"),
        (",weight,note\n1,2,a\n", "byte 0"),
    ],
)
def test_malformed_file_raises_error_with_location(spark, tmp_path, content, message):
    (tmp_path / "notes.csv").write_text(content)
    with pytest.raises(PySparkException, match=message):
        load_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_multiline_round_trip_preserves_selected_table(spark, awkward_dir):
    actual_df = ingest.csv_multiline_round_trip(spark, awkward_dir, table="schools")
    assert_tables_equal(actual_df, load(spark, awkward_dir, "schools"))
