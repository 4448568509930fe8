"""Jobs for CSV ingestion, validation and export."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from choicespark.operators import validation
from choicespark.session import run_concurrently
from choicespark.sources.csv_delivery import LINE_TABLES, CsvSource, read_raw_lines
from choicespark.sources.csv_export import csv_record, export_csv
from choicespark.sources.csv_inferred import InferredCsvSource
from choicespark.sources.csv_records import load_csv
from choicespark.sources.tables import load, store
from choicespark.workspace import new_folder


def load_students_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the student CSVs into the typed table ``students``, writing malformed lines to ``rejected_students``.

    Returns one row per valid line, including duplicates, with its ``line_id``. A line with invalid quoting, the
    wrong field count or no id is rejected and recorded with its file, line number and reason.
    """
    out_dir = out_dir or new_folder(spark, "load_students_csv")
    return _store_lines(
        CsvSource.open(spark, data_dir, "students"), "students", out_dir
    )


def load_schools_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the school CSVs into the typed table ``schools``, writing malformed lines to ``rejected_schools``.

    Returns one row per valid line, including duplicates, with its ``line_id``. An unparseable code or coordinate
    becomes null and does not cause the line to be rejected.
    """
    out_dir = out_dir or new_folder(spark, "load_schools_csv")
    return _store_lines(CsvSource.open(spark, data_dir, "schools"), "schools", out_dir)


def load_csv_inferred(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: str = ",".join(LINE_TABLES),
) -> DataFrame:
    """Ingest CSV sources with schema inference, matching columns by header name, and profile each column.

    Returns one row per source and column: the narrowest type that fits all its values, and its row, null and
    distinct counts. Each of the comma-separated ``tables`` is written under its name, alongside its rejected lines.
    """
    out_dir = out_dir or new_folder(spark, "load_csv_inferred")

    def ingest_and_profile(table: str) -> DataFrame:
        csv_source = InferredCsvSource.of(read_raw_lines(spark, data_dir, table))
        column_stats = csv_source.describe(_store_lines(csv_source, table, out_dir))
        return column_stats.select(
            lit(LINE_TABLES.get(table, table)).alias("source"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(ingest_and_profile, table) for table in tables.split(",")]
        ),
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total, accepted, rejected and duplicate line counts per file for all three CSV sources.

    Returns one row per source and file. Header, accepted and rejected counts sum to the file's line count,
    confirming that no data was lost. A line is a duplicate if an earlier line in the source has the same id.
    """
    audits = [
        CsvSource.open(spark, data_dir, table)
        .audit()
        .select(lit(source).alias("source"), "*")
        for table, source in LINE_TABLES.items()
    ]
    return reduce(lambda left, right: left.union(right), audits)


def export_students_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the students to the folder ``students.csv``, and return each one's record as written.

    The files are in the format of the deliveries, so blank text and missing values survive a reload.
    """
    students = load(spark, data_dir, "students")
    export_csv(
        students, out_dir or new_folder(spark, "export_students_csv"), "students"
    )
    return students.select("student_id", csv_record(students.schema).alias("record"))


def csv_multiline_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "documents",
) -> DataFrame:
    """Export a table with multiline strings to the ``<table>.csv`` directory and read it back.

    The round trip is lossless: null, "" and "NA" remain distinct, and a record may span any number of lines.
    """
    df = load(spark, data_dir, table)
    export_dir = export_csv(
        df, out_dir or new_folder(spark, "csv_multiline_round_trip"), table
    )
    return load_csv(spark, export_dir, df.schema)


def validate_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the students into ``clean_students`` and ``quarantined_students`` and return the validation issues.

    Returns one row per student and issue, such as a gap in the preference list, an unknown school, or a placement
    without a score. Every student is written to exactly one of the two tables.
    """
    out_dir = out_dir or new_folder(spark, "validate_students")
    validated = validation.with_issues(
        *(
            load(spark, data_dir, table)
            for table in ("students", "schools", "districts")
        )
    )
    quarantined, _ = run_concurrently(
        spark,
        [
            partial(
                store,
                validated.filter("size(issues) > 0"),
                out_dir,
                "quarantined_students",
            ),
            partial(
                store,
                validated.filter("size(issues) = 0").drop("issues"),
                out_dir,
                "clean_students",
            ),
        ],
    )
    return quarantined.select("student_id", explode("issues").alias("issue"))


def duplicate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application forms duplicated under another id, which are double-counted in every statistic.

    Returns one row per duplicate, with the lowest student id that has the same record.
    """
    return validation.duplicate_forms(load(spark, data_dir, "students"))


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched home district names, which cause null distances, and suggest likely corrections.

    Returns one row per non-empty name that is missing from the districts table.
    """
    return validation.unmatched_districts(
        load(spark, data_dir, "students"), load(spark, data_dir, "districts")
    )


def _store_lines(
    csv_source: CsvSource | InferredCsvSource, table: str, out_dir: str
) -> DataFrame:
    """Write each non-header line to either the typed table or its rejects table, and return the typed table."""
    outputs = {table: csv_source.accepted(), f"rejected_{table}": csv_source.rejected()}
    write_jobs = [partial(store, df, out_dir, name) for name, df in outputs.items()]
    return run_concurrently(outputs[table].sparkSession, write_jobs)[0]
