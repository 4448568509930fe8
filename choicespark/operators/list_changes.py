"""Diff revised choice lists against the stored long-format choices table.

Both sides are too large to broadcast. Instead, the stored table is bucketed by student and has at most one row
per student and slot, so each diff shuffles only the revisions and has no hot keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, map_from_entries, map_zip_with

from choicespark.functions.ranked_lists import SlotNumberingRule, get_slot_numbers
from choicespark.operators.applications import applications, deduplicate_choices
from choicespark.operators.revisions import latest_revisions
from choicespark.sources.bucketed import BucketedTable

# Sorting this many students' choices takes about 200 MB, so writing a bucket does not spill.
_STUDENTS_PER_BUCKET = 250_000


def listed_choices(students: DataFrame) -> DataFrame:
    """Return one row per student and distinct complete (school, program) pair, keeping the lowest ``slot``."""
    applications_df = applications(
        deduplicate_choices(students, by_program=True), SlotNumberingRule.COMPLETE_PAIR
    )
    return applications_df.select("student_id", "schoolcode", "program", "slot")


def store_listed_choices(
    students: DataFrame, out_dir: str, source: str = ""
) -> BucketedTable:
    """Write ``listed_choices`` bucketed by student. Rows are shuffled in wide format, then unpivoted."""
    parallelism = students.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(students.count() / _STUDENTS_PER_BUCKET), parallelism)
    return BucketedTable.write(
        students,
        out_dir,
        "listed_choices",
        ["student_id"],
        n_buckets,
        source,
        listed_choices,
    )


def list_changes(stored_choices: BucketedTable, revisions: DataFrame) -> DataFrame:
    """Return the choices each student's latest revision ``added``, ``dropped`` or ``moved``, with old and new slots.

    ``stored_choices`` holds ``listed_choices``. Students missing from it and withdrawals are treated as empty lists.
    """
    latest = deduplicate_choices(latest_revisions(revisions), by_program=True)
    revised = latest.select(
        "student_id", "revision_id", _entries(latest).alias("after")
    )
    grouped = stored_choices.attach(revised).groupBy(
        "student_id", "revision_id", "after"
    )
    choice_lists = grouped.agg(
        expr(
            "collect_list(nvl2(slot, struct(struct(schoolcode, program), slot), NULL)) AS before"
        )
    )

    slots_by_choice = map_zip_with(
        map_from_entries("before"),
        map_from_entries("after"),
        lambda _, before, after: array(before, after),
    )
    choices = choice_lists.select(
        "student_id", "revision_id", explode(slots_by_choice).alias("choice", "slots")
    )
    return choices.filter("NOT slots[0] <=> slots[1]").selectExpr(
        "student_id",
        "choice.*",
        "slots[0] AS slot_before",
        "slots[1] AS slot_after",
        "CASE WHEN slots[0] IS NULL THEN 'added' WHEN slots[1] IS NULL THEN 'dropped' ELSE 'moved' END AS change",
        "revision_id",
    )


def _entries(revisions: DataFrame) -> Column:
    """Return an array of (choice, slot) structs for a revision's complete slots."""
    entries = []
    for slot in get_slot_numbers(revisions):
        choice = (
            f"named_struct('schoolcode', schoolcode{slot}, 'program', program{slot})"
        )
        is_listed = (
            f"NOT withdrawn AND {SlotNumberingRule.COMPLETE_PAIR.condition(slot)}"
        )
        entries.append(
            f"if({is_listed}, named_struct('choice', {choice}, 'slot', {slot}), NULL)"
        )
    return expr(f"array_compact(array({', '.join(entries)}))")
