"""Convert ranked lists to rows: all applications, first choices or admitted choices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from choicespark.functions.numeric import prevent_filter_pushdown
from choicespark.functions.ranked_lists import (
    SlotNumberingRule,
    admitting_slot,
    first_slot,
    duplicate_slot_sql,
    slot_columns,
    get_slot_numbers,
    value_at_slot,
)


def applications(
    students: DataFrame, rule: SlotNumberingRule = SlotNumberingRule.SLOT
) -> DataFrame:
    """Explode to one row per student and slot counted by ``rule``; by default all slots, including empty ones."""
    slot_col = expr(f"explode(sequence(1, {len(get_slot_numbers(students))}))")
    return extract_slot_choice(students.withColumn("slot", slot_col)).filter(
        rule.condition()
    )


def first_choices(
    students: DataFrame, rule: SlotNumberingRule = SlotNumberingRule.HAS_SCHOOL
) -> DataFrame:
    """Return each student's first slot counted by ``rule``, dropping students who have none."""
    return _select_slot(students, first_slot(get_slot_numbers(students), rule))


def admissions(students: DataFrame, rule: SlotNumberingRule) -> DataFrame:
    """Return each placed student's admitting slot. Under ``SlotNumberingRule.SLOT`` that slot can be empty."""
    slots = get_slot_numbers(students)
    placed = students.filter(f"rankplace BETWEEN 1 AND {len(slots)}")
    if rule is SlotNumberingRule.SLOT:
        return extract_slot_choice(placed.withColumn("slot", col("rankplace")))
    return _select_slot(placed, admitting_slot(slots, rule))


def school_admissions(
    students: DataFrame, rule: SlotNumberingRule = SlotNumberingRule.SLOT
) -> DataFrame:
    """Return the admissions with a non-null ``schoolcode``."""
    admitted = admissions(students, rule)
    return (
        admitted.filter("schoolcode IS NOT NULL")
        if rule is SlotNumberingRule.SLOT
        else admitted
    )


def deduplicate_choices(students: DataFrame, *, by_program: bool = False) -> DataFrame:
    """Null the school code in slots that repeat an earlier school, or (school, program) if ``by_program`` is set."""
    dedup_keys = ("schoolcode", "program") if by_program else ("schoolcode",)
    return students.withColumns(
        {
            f"schoolcode{slot}": expr(
                f"if({duplicate_slot_sql(slot, *dedup_keys)}, NULL, schoolcode{slot})"
            )
            for slot in get_slot_numbers(students)
        }
    )


def extract_slot_choice(students: DataFrame) -> DataFrame:
    """Replace the ranked-list columns with the ``schoolcode`` and ``program`` at the position in ``slot``."""
    slots = get_slot_numbers(students)
    choice_cols = {
        field: value_at_slot(field, slots) for field in ("schoolcode", "program")
    }
    return students.withColumns(choice_cols).drop(
        *slot_columns("schoolcode", slots), *slot_columns("program", slots)
    )


def _select_slot(students: DataFrame, slot: Column) -> DataFrame:
    return extract_slot_choice(
        students.withColumn("slot", prevent_filter_pushdown(slot)).filter(
            "slot IS NOT NULL"
        )
    )
