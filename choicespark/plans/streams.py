"""Streaming jobs. Each processes all available input files, stops, and returns its output table.

Reuse the same ``out_dir`` to resume from the previous run. If it is omitted, a job starts from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicespark.operators.choice_data import SAMPLE_SIZE
from choicespark.sources import schemas
from choicespark.sources.csv_delivery import CsvSource
from choicespark.sources.tables import load
from choicespark.streaming import live_tables
from choicespark.streaming.runner import load_stream
from choicespark.workspace import new_folder


def stream_load_students_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest student CSV lines into a typed table, deduplicating records and quarantining malformed lines.

    Returns one row per distinct record. Different records that share an id are all kept.
    """
    out_dir = out_dir or new_folder(spark, "stream_load_students_csv")
    csv_source = CsvSource.of(
        load_stream(spark, data_dir, "student_lines"), schemas.STUDENTS
    )
    return live_tables.typed_records(csv_source, out_dir, "students").catch_up()


def stream_choice_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the size, cutoff and quality of each choice as placements arrive.

    Returns one row per (school, program) with at least one admission so far.
    """
    out_dir = out_dir or new_folder(spark, "stream_choice_stats")
    return live_tables.choice_stats(
        load_stream(spark, data_dir, "students"), out_dir
    ).catch_up()


def stream_placement_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming placements, enriched with school details and the distance from home in miles.

    Returns one row per admitted student. An unmatched school or district yields nulls.
    """
    out_dir = out_dir or new_folder(spark, "stream_placement_distance")
    schools = load(spark, data_dir, "schools")
    districts = load(spark, data_dir, "districts")
    return live_tables.placements(
        load_stream(spark, data_dir, "students"), schools, districts, out_dir
    ).catch_up()


def stream_top_scorers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Keep the list of top scorers and their first choices current as exam results arrive.

    One row per chooser among the best k so far, with ties. Those who are overtaken drop out.
    """
    out_dir = out_dir or new_folder(spark, "stream_top_scorers")
    return live_tables.top_scorers(
        load_stream(spark, data_dir, "students"), out_dir, k
    ).catch_up()


def stream_first_choice_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep each school's number of first choices current as revisions and withdrawals arrive.

    One row per school that some current record names first, with how many of those records are revised.
    """
    out_dir = out_dir or new_folder(spark, "stream_first_choice_demand")
    revisions = load_stream(spark, data_dir, "student_revisions")
    return live_tables.first_choice_demand(
        load(spark, data_dir, "students"), revisions, out_dir
    ).catch_up()


def stream_daily_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count revisions by event date, including all late arrivals and ignoring duplicates.

    Returns one row per UTC day, with exact counts of revisions, withdrawals and students.
    """
    out_dir = out_dir or new_folder(spark, "stream_daily_revisions")
    return live_tables.daily_revisions(
        load_stream(spark, data_dir, "student_revisions"), out_dir
    ).catch_up()
