"""Jobs for the school directory, admission outcomes, and the school and student statistics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from choicespark.frames import create_local_dataframe
from choicespark.functions.alternatives import OTHER_GROUP, STANDARD_COARSENING
from choicespark.operators import admissions, cohort, directory, placement, sketches
from choicespark.sources.tables import load, store
from choicespark.workspace import new_folder


def admissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the year: students, schools, programs, choices, cutoffs and quality.

    Returns one row. Quality is the mean of the per-school means, so that large schools do not dominate. Quality and
    the minimum cutoff are also reported excluding unscored admissions, which would otherwise make them null.
    """
    return cohort.summary(
        load(spark, data_dir, "students"), load(spark, data_dir, "schools")
    )


def canonical_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the school directory by code, keeping the row with the longest name.

    Ties go to the earliest row, which is kept unchanged. Codes with any null name are excluded.
    """
    return directory.canonical_schools(load(spark, data_dir, "schools"))


def fullest_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school code's candidate canonical rows: all directory rows tied for the longest name."""
    return directory.get_longest_name_rows(load(spark, data_dir, "schools"))


def school_directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school codes with conflicting directory rows or a null name.

    Returns one row per affected code, with its counts of rows, names, districts and locations. Distances for these
    schools depend on which row is selected as canonical.
    """
    return directory.directory_conflicts(load(spark, data_dir, "schools"))


def school_admission_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's number of admitted students and their minimum and mean score.

    Returns one row per code with at least one admission, including codes missing from the directory.
    ``rankplace`` is interpreted as the slot number.
    """
    return admissions.school_stats(load(spark, data_dir, "students"))


def school_size_preview(spark: SparkSession, data_dir: str, rows: int = 6) -> DataFrame:
    """Return the first rows of the school size table, in ascending order of school code."""
    preview = (
        school_admission_stats(spark, data_dir)
        .select("schoolcode", "num_stu")
        .orderBy("schoolcode")
        .take(rows)
    )
    numbered_rows = [
        (row_number, *school) for row_number, school in enumerate(preview, start=1)
    ]
    return create_local_dataframe(
        spark, numbered_rows, "row_no INT, schoolcode BIGINT, num_stu BIGINT"
    )


def choice_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``choice_stats``: the size, cutoff, quality and location of each (school, program) with admissions.

    Returns one row per ``choice``, the comma-separated school code and program. ``rankplace`` indexes the slots
    that have both, and the reported value comes from the choice's first student in input order.
    """
    stats = admissions.choice_stats(
        load(spark, data_dir, "students"), load(spark, data_dir, "schools")
    )
    return store(stats, out_dir or new_folder(spark, "choice_stats"), "choice_stats")


def admissions_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each student's admission under each of the three slot numbering rules.

    Returns one row per rule and admitted student, with the original slot and its school and program.
    """
    return admissions.admissions_by_rule(load(spark, data_dir, "students"))


def admission_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's admission count across the slot numbering rules.

    Returns one row per school, with its count under each rule and the number of students on whom the rules disagree.
    """
    return admissions.rule_comparison(load(spark, data_dir, "students"))


def admitted_score_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each admitted student's score and their school's cutoff and mean.

    Returns one row per admitted student, including the school's size, minimum score and mean score.
    """
    return admissions.score_gaps(load(spark, data_dir, "students"))


def missed_better_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit placements for higher-ranked choices that admitted a student with a lower score.

    Returns one row per student and slot. Checks the slots ranked above the admitted one for placed students, and
    all slots for unplaced students. The result is empty if placement is strictly by score.
    """
    return admissions.missed_better_choices(load(spark, data_dir, "students"))


def reachable_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the choices and seats that each student's score qualifies for.

    Returns one row per scored student. A choice is reachable if its cutoff is known and no higher than the score,
    whether or not the student listed it.
    """
    return admissions.reachable_choices(load(spark, data_dir, "students"))


def merit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by score, assigning a unique list position and a rank that is shared on ties.

    Positions are consecutive: ties keep their input order, and unscored students come last with a null rank.
    """
    return cohort.merit_list(load(spark, data_dir, "students"))


def simulate_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate merit-based admissions with the observed capacities, before and after closing the Others programs.

    Returns one row per scenario (before, after) and scored student, with the placement and its cutoff, if any.
    """
    scenarios = {
        "before": lit(True),
        "after": STANDARD_COARSENING.group() != OTHER_GROUP,
    }
    return placement.simulate_placements(load(spark, data_dir, "students"), scenarios)


def district_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate student scores and placements by home district.

    Returns one row per raw district name, including null and blank, with the mean and exact median score and the
    counts of students admitted, admitted to their first slot, and unplaced.
    """
    return cohort.district_outcomes(load(spark, data_dir, "students"))


def approx_school_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each school's admitted scores, a measure of spread robust to outliers.

    Returns one row per school with a scored admission: the exact count and the 10th, 50th and 90th percentiles.
    """
    return sketches.school_score_quantiles(load(spark, data_dir, "students"))
