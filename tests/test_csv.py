"""Reading and writing CSV. All lines here, the corrupt ones too, are made up for the tests."""

import csv
import io
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from choicespark.plans import ingest
from choicespark.sources import schemas
from choicespark.sources.csv_delivery import CsvSource
from choicespark.sources.csv_export import export_csv
from choicespark.sources.tables import load
from tests.support import assert_rows, assert_tables_equal, configured, create_input_df


def create_delivery(spark, *lines):
    numbered_lines = [
        (line_no, "test.csv", line_no, line)
        for line_no, line in enumerate(['"","s","n","x"', *lines], start=1)
    ]
    schema = StructType.fromDDL("id BIGINT, s STRING, n INT, x DOUBLE")
    return CsvSource.of(create_input_df(spark, "student_lines", numbered_lines), schema)


def test_casts_fields_and_distinguishes_empty_strings_from_nulls(spark):
    expected = {
        "1,,,": (1, "", None, None),
        '2,"",NA,"NA"': (2, "", None, None),
        "3,NA,4,5": (3, None, 4, 5),
        '"4","NA"," -7 ",-.5e-1': (4, None, -7, -0.05),
        " +5 , NA ,2147483648, 2. ": (5, " NA ", None, 2),
        '-6,"a,""b"" \\",1.0,NaN': (-6, 'a,"b" \\', None, None),
        '0000000000000000000000007,"""",\t1,0x1p3': (7, '"', None, None),
        '8,#,-2147483648,"12,5"': (8, "#", -(2**31), None),
        '9,"\uffff""\x00",1,1': (9, '\uffff"\x00', 1, 1),
        '9,"' + 'a""' * 100_000 + '",1,1': (9, 'a"' * 100_000, 1, 1),
    }
    accepted_df = create_delivery(spark, *expected).accepted()
    assert_rows(
        accepted_df,
        [
            (line_id, *record)
            for line_id, record in enumerate(expected.values(), start=2)
        ],
    )


def test_rejects_malformed_lines_with_reason(spark):
    expected_reasons = {
        None: "null_line",
        '1,"a\nb",1,1': "line_break",
        "1,a,1,1\r": "line_break",
        '1,"cut sho': "broken_quoting",
        '1,a"b,1,1': "broken_quoting",
        '1,"a" ,1,1': "broken_quoting",
        "": "wrong_field_count",
        "1,a,1": "wrong_field_count",
        "1,a,1,1,": "wrong_field_count",
        '"","s","n","x"': "no_id",
        "NA,a,1,1": "no_id",
        "1.0,a,1,1": "no_id",
        "9223372036854775808,a,1,1": "no_id",
    }
    source = create_delivery(spark, *expected_reasons)
    assert (
        dict(source.rejected().select("raw_line", "reason").collect())
        == expected_reasons
    )
    assert source.accepted().count() == 0


TRICKY_CHARACTERS = st.sampled_from('",\\ \t\x00#\x85 ﻿￿NAa')
TRICKY_TEXT = st.text(
    TRICKY_CHARACTERS | st.characters(codec="utf-8", exclude_characters="\r\n")
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(TRICKY_TEXT, st.booleans()), min_size=200, max_size=200))
def test_arbitrary_text_round_trips(spark, fields):
    lines = []
    for text, force_quotes in fields:
        quoted = '"' + text.replace('"', '""') + '"'
        lines.append(
            f"1,{quoted if force_quotes or set(text) & set(',"') else text},2,3"
        )
    expected = [
        (line_id, 1, None if text == "NA" else text, 2, 3)
        for line_id, (text, _) in enumerate(fields, start=2)
    ]
    assert_rows(create_delivery(spark, *lines).accepted(), expected)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    (csv_dir := tmp_path / "districts.csv").mkdir()
    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        (csv_dir / name).write_text(
            "".join(f"{name} {line_no}{line_ending}" for line_no in range(1, 501)),
            newline="",
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = CsvSource.open(spark, str(tmp_path), "districts").parsed
    assert lines_df.select("file_name", "split").distinct().count() > 4
    numbered_lines = [
        (line_no, f"{name} {line_no}")
        for name in ("a.csv", "b.csv")
        for line_no in range(1, 501)
    ]
    expected = [
        (line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)
    ]
    assert_rows(lines_df.select("line_id", "line_no", "raw_line"), expected)


def test_load_scans_input_once_and_drops_raw_text_of_valid_lines(spark, tmp_path):
    (tmp_path / "schools.csv").write_text("header\n1,Alpha,10,North,0,1\ncut sho\n")
    ingest.load_schools_csv(spark, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ][-30:]
    assert (
        sum(
            len(re.findall(rf"FileScan text.*{tmp_path.name[:20]}", plan))
            for plan in plans
        )
        == 1
    )
    parsed_df = CsvSource.open(spark, str(tmp_path), "schools").parsed
    assert_rows(
        parsed_df.select("line_no", "raw_line"),
        [(1, "header"), (2, None), (3, "cut sho")],
    )


def test_audit_scans_each_source_once(spark, awkward_dir, capsys):
    ingest.csv_load_audit(spark, awkward_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == 3


def test_load_is_idempotent_and_stores_each_line_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ingest.load_schools_csv(spark, awkward_dir, str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("schools", "rejected_schools")
    )
    assert rejected_df.columns == [
        "line_id",
        "file_name",
        "line_no",
        "raw_line",
        "reason",
    ]
    records_df = load(spark, awkward_dir, "school_lines").filter("line_no <> 1")
    assert_tables_equal(
        accepted_df.select("line_id").union(rejected_df.select("line_id")),
        records_df.select("line_id"),
    )


def test_students_export_round_trips(spark, sample_dir, tmp_path):
    ingest.export_students_csv(spark, sample_dir, str(tmp_path))
    assert_tables_equal(
        ingest.load_students_csv(spark, str(tmp_path)).drop("line_id"),
        load(spark, sample_dir, "students"),
    )


@pytest.mark.parametrize("tasks", [1, 5])
def test_export_writes_one_header_per_file_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path, tasks
):
    students_df = load(spark, awkward_dir, "students")
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 30}):
        for _ in range(2):
            export_csv(students_df.repartition(tasks), str(tmp_path), "students")
    exported = []
    for path in Path(tmp_path, "students.csv").glob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline="")
        )
        assert header == ["", *schemas.STUDENTS.names[1:]]
        exported += records
    expected = [
        ["NA" if value is None else str(value) for value in row]
        for row in students_df.collect()
    ]
    assert sorted(exported) == sorted(expected)
