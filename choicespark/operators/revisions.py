"""Apply corrections, late entries and withdrawals that may be duplicated or arrive out of order.

Each revision contains the student's full record, so only the latest one matters. A *register* holds every
student with their current revision. Withdrawn students are kept as tombstones, so that a late-arriving
older revision cannot restore them.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from choicespark.operators.applications import school_admissions
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import first_per_key


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each student's latest revision by ``revised_at``, breaking ties by highest ``revision_id``."""
    return first_per_key(
        revisions, ["student_id"], [desc("revised_at"), desc("revision_id")]
    )


def new_register(students: DataFrame) -> DataFrame:
    """Create an initial register with no revisions applied."""
    return students.selectExpr(
        "*",
        "bigint(NULL) AS revision_id",
        "timestamp(NULL) AS revised_at",
        "false AS withdrawn",
    )


def register_changes(register: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the register rows to upsert for a batch of revisions. An already applied batch yields no rows.

    Only previously revised records can supersede an incoming revision, so the rest are filtered out at the scan.
    """
    current_revisions = register.filter("revision_id IS NOT NULL").selectExpr(
        "student_id AS held_student", "revised_at AS held_at", "revision_id AS held_id"
    )
    is_stale = """student_id = held_student
        AND (held_at > revised_at OR (held_at = revised_at AND held_id >= revision_id))"""
    return (
        latest_revisions(revisions)
        .join(current_revisions, expr(is_stale), "left_anti")
        .select(*register.columns)
    )


def rebase_register(register: DataFrame, students: DataFrame) -> DataFrame:
    """Rebuild the register with ``students`` as the base snapshot. Applied revisions take precedence."""
    revised = register.filter("revision_id IS NOT NULL")
    return new_register(students.join(revised, "student_id", "left_anti")).unionByName(
        revised
    )


def current_students(register: DataFrame) -> DataFrame:
    """Return the students who have not withdrawn, with their current ``revision_id``, if any."""
    return register.filter("NOT withdrawn").drop("revised_at", "withdrawn")


def split_into_batches(revisions: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a revision log into contiguous ``revision_id`` ranges that cover every row."""
    min_id, max_id = revisions.agg(F.min("revision_id"), F.max("revision_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * batch // n_batches
            for batch in range(n_batches + 1)
        }
    )
    return [
        revisions.filter(col("revision_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def school_changes(students: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each school's size, cutoff and quality before and after the revisions.

    ``affected`` flags schools that admit a revised student in either state.

    A minimum score cannot be updated by subtraction, so both states are fully recomputed in a single scan.
    """
    revised_lookup = Lookup(
        revisions.selectExpr("student_id", "true AS revised").distinct(), "student_id"
    )
    old_admissions = revised_lookup.attach(
        school_admissions(students).select("student_id", "schoolcode", "score")
    )
    new_admissions = school_admissions(
        latest_revisions(revisions).filter("NOT withdrawn")
    )
    placements = old_admissions.selectExpr(
        "schoolcode", "score", "if(revised, 'left', 'stayed') AS fate"
    ).union(new_admissions.selectExpr("schoolcode", "score", "'joined'"))
    return placements.groupBy("schoolcode").agg(
        *_conditional_admission_aggs("fate IN ('stayed', 'left')", "before"),
        *_conditional_admission_aggs("fate IN ('stayed', 'joined')", "after"),
        expr("bool_or(fate <> 'stayed') AS affected"),
    )


def _conditional_admission_aggs(condition: str, suffix: str) -> list[Column]:
    filter_clause = f"FILTER (WHERE {condition})"
    all_scored = f"count(score) {filter_clause} = count(*) {filter_clause}"
    return [
        expr(f"count(*) {filter_clause} AS size_{suffix}"),
        expr(f"if({all_scored}, min(score) {filter_clause}, NULL) AS cutoff_{suffix}"),
        expr(f"if({all_scored}, avg(score) {filter_clause}, NULL) AS quality_{suffix}"),
    ]
