"""Batch jobs that keep stored tables in sync with ``student_revisions``.

Reuse the same ``out_dir`` to update its tables incrementally. If it is omitted, a job starts from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicespark.operators.list_changes import list_changes, store_listed_choices
from choicespark.operators.revisions import (
    current_students,
    split_into_batches,
    new_register,
    rebase_register,
    register_changes,
    school_changes,
)
from choicespark.sources import files
from choicespark.sources.bucketed import BucketedTable
from choicespark.sources.tables import load
from choicespark.sources.versioned import KeyedTable
from choicespark.workspace import checkpoint, new_folder


def merge_student_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the revisions into ``student_register`` and return the students who have not withdrawn.

    The full student table is written once. Each batch then commits only changed records, as does a later run
    if the ``students`` input has changed.
    """
    out_dir = out_dir or new_folder(spark, "merge_student_revisions")
    register = KeyedTable(spark, f"{out_dir}/student_register", ["student_id"])
    students = load(spark, data_dir, "students")
    register.reconcile(
        rebase_register(register.read(), students)
        if register.next_version
        else new_register(students)
    )
    for batch in split_into_batches(
        load(spark, data_dir, "student_revisions"), batches
    ):
        register.upsert(register_changes(register.read(), batch), register.next_version)
    return current_students(register.read())


def refresh_school_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the revisions to ``school_intake`` and return before and after statistics for affected schools.

    Returns one row per school that admits a revised student before or after the revision. Only schools whose
    statistics differ from the stored values, for any reason, are rewritten. Schools with no students are deleted.
    """
    out_dir = out_dir or new_folder(spark, "refresh_school_stats")
    students = load(spark, data_dir, "students")
    revisions = load(spark, data_dir, "student_revisions")
    changes = checkpoint(school_changes(students, revisions))
    updated_stats = changes.selectExpr(
        "schoolcode",
        "size_after AS size",
        "cutoff_after AS cutoff",
        "quality_after AS quality",
    )
    KeyedTable(spark, f"{out_dir}/school_intake", ["schoolcode"]).reconcile(
        updated_stats.filter("size > 0")
    )
    metric_cols = [
        f"{metric}_{suffix}"
        for metric in ("size", "cutoff", "quality")
        for suffix in ("before", "after")
    ]
    return changes.filter("affected").select("schoolcode", *metric_cols)


def application_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff each student's latest revision against ``listed_choices`` to find added, dropped and moved choices.

    Returns one row per student and changed choice. The long-format table is built on the first run and rebuilt only
    if the ``students`` files change; further revisions are compared without rebuilding or shuffling it.
    """
    out_dir = out_dir or new_folder(spark, "application_changes")
    source_fingerprint = files.listing_fingerprint(
        spark, f"{data_dir}/students.parquet"
    )
    choices_table = BucketedTable.open(spark, out_dir, "listed_choices")
    if choices_table is None or choices_table.source != source_fingerprint:
        choices_table = store_listed_choices(
            load(spark, data_dir, "students"), out_dir, source_fingerprint
        )
    return list_changes(choices_table, load(spark, data_dir, "student_revisions"))
