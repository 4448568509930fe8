"""Data quality checks for student records that would silently misassign admissions or null or inflate statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lower, regexp_replace, xxhash64

from choicespark.functions.numeric import prevent_filter_pushdown
from choicespark.functions.ranked_lists import (
    UNPLACED,
    SlotNumberingRule,
    duplicate_slot_sql,
    slot_columns,
    get_slot_numbers,
)
from choicespark.operators.applications import applications
from choicespark.operators.lookup import Lookup
from choicespark.session import run_concurrently
from choicespark.workspace import checkpoint


def with_issues(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Add an ``issues`` array with the names of the checks each record fails; it is empty for a valid record.

    Records are checked against the listed school codes that are missing from the directory. That set is normally
    small even when the directory is large, which avoids shuffling the student records.
    """
    slots = get_slot_numbers(students)
    listed_codes = (
        applications(students, SlotNumberingRule.HAS_SCHOOL)
        .select("schoolcode")
        .distinct()
    )
    unknown_codes = listed_codes.join(
        schools.select("schoolcode").distinct(), "schoolcode", "left_anti"
    )
    district_names = (
        districts.filter("jssdistrict <> ''")
        .selectExpr("jssdistrict", "true AS known_district")
        .distinct()
    )
    unknown_code_lookup, district_lookup = run_concurrently(
        students.sparkSession,
        [
            lambda: Lookup(unknown_codes, "schoolcode"),
            lambda: Lookup(district_names, "jssdistrict"),
        ],
    )
    join_keys = {f"stray{slot}": [f"schoolcode{slot}"] for slot in slots}
    enriched = unknown_code_lookup.attach_each(
        district_lookup.attach(students), "student_id", join_keys
    ).withColumns(
        {
            "with_school": _slot_bitmask("schoolcode{} IS NOT NULL", slots),
            "with_program": _slot_bitmask("program{} <> ''", slots),
            "with_stray_code": _slot_bitmask("stray{} IS NOT NULL", slots),
        }
    )
    checks_sql = ", ".join(
        f"if({condition}, '{issue}', '')"
        for issue, condition in _issue_conditions(slots).items()
    )
    issues = expr(f"array_remove(array({checks_sql}), '')")
    return enriched.select(
        *students.columns, prevent_filter_pushdown(issues).alias("issues")
    )


def duplicate_forms(students: DataFrame) -> DataFrame:
    """Return students whose record duplicates that of ``first_student_id``, ignoring the id and skipping empty lists.

    The first pass shuffles only an 8-byte hash per record. Full records are compared only where a hash repeats.
    """
    record_columns = [name for name in students.columns if name != "student_id"]
    has_school = coalesce(
        *slot_columns("schoolcode", get_slot_numbers(students))
    ).isNotNull()
    forms = students.filter(has_school).withColumn(
        "fingerprint", xxhash64(*record_columns)
    )
    duplicate_hashes = Lookup(
        forms.groupBy("fingerprint").count().filter("count > 1").select("fingerprint"),
        "fingerprint",
    )
    candidates = checkpoint(
        duplicate_hashes.attach(forms, "left_semi").drop("fingerprint")
    )
    first_ids = Lookup(
        candidates.groupBy(*record_columns).agg(
            F.min("student_id").alias("first_student_id")
        ),
        *record_columns,
    )
    return (
        first_ids.attach(candidates)
        .filter("student_id > first_student_id")
        .select("student_id", "first_student_id")
    )


def unmatched_districts(students: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the home district names missing from the district table, with a student count for each.

    ``suggestion`` is the known name that matches when case, spacing and punctuation are ignored, if it is unique.
    """
    normalized_name = regexp_replace(lower("jssdistrict"), r"[^\p{L}\p{N}]", "")
    district_names = (
        districts.filter("jssdistrict <> ''").select("jssdistrict").distinct()
    )
    suggestions = district_names.groupBy(normalized_name.alias("letters")).agg(
        expr("if(count(*) = 1, max(jssdistrict), NULL) AS suggestion")
    )
    student_counts = (
        students.filter("jssdistrict <> ''")
        .groupBy("jssdistrict")
        .agg(count("*").alias("n_students"))
    )
    unmatched = student_counts.join(
        district_names, "jssdistrict", "left_anti"
    ).withColumn("letters", normalized_name)
    return Lookup(suggestions, "letters").attach(unmatched).drop("letters")


def _slot_bitmask(condition: str, slots: range) -> Column:
    """Build a bitmask of the slots that satisfy ``condition``, with slot 1 as the least significant bit."""
    return expr(
        " | ".join(
            f"if({condition.format(slot)}, {2 ** (slot - 1)}L, 0L)" for slot in slots
        )
    )


def _issue_conditions(slots: range) -> dict[str, str]:
    """Map each issue name to the SQL predicate that detects it."""
    is_placed = f"rankplace >= 1 AND rankplace <= {len(slots)}"
    duplicate_checks = (
        f"{duplicate_slot_sql(slot, 'schoolcode', 'program')} AND program{slot} <> ''"
        for slot in slots
    )
    return {
        "no_school": "with_school = 0",
        "list_gap": "with_school + 1 <> shiftleft(1L, bit_count(with_school))",
        "half_pair": "with_school <> with_program",
        "repeated_choice": " OR ".join(duplicate_checks),
        "unknown_school": "with_stray_code <> 0",
        "unknown_district": "known_district IS NULL",
        "bad_rank": f"NOT ({is_placed} OR rankplace = {UNPLACED})",
        "placed_in_empty_slot": f"if({is_placed}, bit_get(with_school, rankplace - 1) = 0, false)",
        "placed_without_score": f"{is_placed} AND score IS NULL",
    }
