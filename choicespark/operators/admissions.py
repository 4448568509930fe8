"""Admission outcomes and the resulting size, cutoff and quality of schools and choices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from choicespark.functions.numeric import null_if_any_null
from choicespark.functions.ranked_lists import (
    UNPLACED,
    SlotNumberingRule,
    admitting_slot,
    choice_label,
    get_slot_numbers,
    value_at_slot,
)
from choicespark.operators.applications import (
    applications,
    extract_slot_choice,
    school_admissions,
)
from choicespark.operators.directory import canonical_schools
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import accumulate_by_score

CHOICE = ("schoolcode", "program")


def compute_admission_stats(
    admitted: DataFrame, *keys: Column | str, skip_unscored: bool = False
) -> DataFrame:
    """Aggregate admitted students by key into ``size``, ``cutoff`` (minimum score) and ``quality`` (mean score).

    Any null score in a group makes its cutoff and quality null, unless ``skip_unscored`` is set.
    """
    cutoff, quality = F.min("score"), avg("score")
    if not skip_unscored:
        cutoff = null_if_any_null(cutoff, "score")
        quality = null_if_any_null(quality, "score")
    return admitted.groupBy(*keys).agg(
        count("*").alias("size"), cutoff.alias("cutoff"), quality.alias("quality")
    )


def school_intake(
    students: DataFrame, rule: SlotNumberingRule = SlotNumberingRule.SLOT
) -> DataFrame:
    """Compute size, cutoff and quality for each school with at least one admission."""
    return compute_admission_stats(school_admissions(students, rule), "schoolcode")


def choice_intake(
    students: DataFrame, rule: SlotNumberingRule = SlotNumberingRule.COMPLETE_PAIR
) -> DataFrame:
    """Compute size, cutoff and quality for each (school, program) with at least one admission."""
    return compute_admission_stats(school_admissions(students, rule), *CHOICE)


def school_stats(
    students: DataFrame, rule: SlotNumberingRule = SlotNumberingRule.SLOT
) -> DataFrame:
    """Return ``school_intake`` with the column names of the published school table."""
    return school_intake(students, rule).toDF(
        "schoolcode", "num_stu", "min_score", "avg_score"
    )


def choice_stats(
    students: DataFrame,
    schools: DataFrame,
    rule: SlotNumberingRule = SlotNumberingRule.COMPLETE_PAIR,
) -> DataFrame:
    """Return each choice's size, cutoff, quality and location, with the ``rankplace`` of its lowest ``student_id``."""
    per_choice = (
        school_admissions(students, rule)
        .groupBy(*CHOICE)
        .agg(
            min_by("rankplace", "student_id").alias("rankplace"),
            count("*").alias("size"),
            null_if_any_null(F.min("score"), "score").alias("cutoff"),
            null_if_any_null(avg("score"), "score").alias("quality"),
        )
    )
    location_cols = ("sssdistrict", "ssslong", "ssslat")
    enriched = Lookup(
        canonical_schools(schools).select("schoolcode", *location_cols), "schoolcode"
    ).attach(per_choice)
    return enriched.select(
        choice_label().alias("choice"),
        "rankplace",
        "size",
        "cutoff",
        "quality",
        *location_cols,
    )


def with_admitted_choice(
    students: DataFrame, rule: SlotNumberingRule = SlotNumberingRule.COMPLETE_PAIR
) -> DataFrame:
    """Add ``admitted_slot``, ``admitted_schoolcode`` and ``admitted_program``; null if not admitted."""
    slots = get_slot_numbers(students)
    return students.withColumn(
        "admitted_slot", admitting_slot(slots, rule)
    ).withColumns(
        {
            f"admitted_{field}": value_at_slot(field, slots, "admitted_slot")
            for field in CHOICE
        }
    )


def admissions_by_rule(students: DataFrame) -> DataFrame:
    """Resolve each student's admission under every slot numbering rule in a single scan."""
    slots = get_slot_numbers(students)
    rule_slots = [
        struct(lit(rule.value).alias("rule"), admitting_slot(slots, rule).alias("slot"))
        for rule in SlotNumberingRule
    ]
    placed = students.filter(f"rankplace BETWEEN 1 AND {len(slots)}")
    admitted = extract_slot_choice(
        placed.select("*", inline(array(*rule_slots))).filter("slot IS NOT NULL")
    )
    return admitted.select("rule", "student_id", "slot", *CHOICE, "score", "rankplace")


def rule_comparison(students: DataFrame) -> DataFrame:
    """Count each school's admissions under each rule, and the students it admits under only some of the rules."""
    slots = get_slot_numbers(students)
    school_cols = [f"school_by_{rule.value}" for rule in SlotNumberingRule]
    schools_by_rule = (
        students.filter(f"rankplace BETWEEN 1 AND {len(slots)}")
        .withColumns(
            {
                f"slot_by_{rule.value}": admitting_slot(slots, rule)
                for rule in SlotNumberingRule
            }
        )
        .select(
            *(
                value_at_slot("schoolcode", slots, f"slot_by_{rule.value}")
                for rule in SlotNumberingRule
            )
        )
        .toDF(*school_cols)
    )
    all_rules_match = " AND ".join(f"{name} <=> schoolcode" for name in school_cols)
    return (
        schools_by_rule.withColumn(
            "schoolcode", explode(array_distinct(array(*school_cols)))
        )
        .filter("schoolcode IS NOT NULL")
        .groupBy("schoolcode")
        .agg(
            *(
                expr(f"count_if({name} = schoolcode) AS n_{rule.value}")
                for rule, name in zip(SlotNumberingRule, school_cols)
            ),
            expr(f"count_if(NOT ({all_rules_match})) AS n_disputed"),
        )
    )


def score_gaps(students: DataFrame) -> DataFrame:
    """Join each admitted student to their school's statistics and add their margin over its cutoff and mean.

    The statistics are aggregated and joined back; a window would put the largest school in one task.
    """
    admitted = school_admissions(students).select("student_id", "schoolcode", "score")
    with_stats = Lookup(school_stats(students), "schoolcode").attach(admitted)
    return with_stats.selectExpr(
        "*",
        "CAST(score AS BIGINT) - min_score AS above_cutoff",
        "score - avg_score AS above_mean",
    )


def missed_better_choices(students: DataFrame) -> DataFrame:
    """Find the choices each student ranked above their outcome and missed despite scoring above the cutoff."""
    cutoffs = Lookup(
        choice_intake(students).filter("cutoff IS NOT NULL").drop("quality"),
        *CHOICE,
        weight="size",
    )
    candidates = with_admitted_choice(
        students.filter("score IS NOT NULL AND rankplace > 1")
    )
    preferred_choices = applications(
        candidates, SlotNumberingRule.COMPLETE_PAIR
    ).filter(
        f"""rankplace = {UNPLACED}
            OR (slot < admitted_slot AND (schoolcode <> admitted_schoolcode OR program <> admitted_program))"""
    )
    with_cutoffs = cutoffs.attach(
        preferred_choices.select("student_id", "slot", *CHOICE, "score"), "inner"
    )
    return with_cutoffs.filter("score > cutoff").drop("size")


def reachable_choices(students: DataFrame) -> DataFrame:
    """Count the choices and places whose cutoff each scored student meets, and find the highest quality among them.

    The result depends only on the score, so cutoffs and scores are unioned into one cumulative aggregate.
    This avoids joining students to choices.
    """
    student_scores = students.filter("score IS NOT NULL").select("student_id", "score")
    cutoffs = (
        choice_intake(students)
        .filter("cutoff IS NOT NULL")
        .selectExpr("cutoff AS score", "size AS n_places", "quality AS best_quality")
    )
    per_score = (
        cutoffs.unionByName(student_scores.select("score"), allowMissingColumns=True)
        .groupBy("score")
        .agg(
            expr("count(n_places) AS n_choices"),
            expr("coalesce(sum(n_places), 0) AS n_places"),
            expr("max(best_quality) AS best_quality"),
        )
    )
    cumulative_stats = accumulate_by_score(
        per_score, sums=["n_choices", "n_places"], maxima=["best_quality"]
    )
    return Lookup(cumulative_stats, "score").attach(student_scores)
