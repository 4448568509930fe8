"""Expressions over a ranked list stored in ``schoolcode1..N`` and ``program1..N``.

Each student row contains the whole list, so slot lookups never need a join, a window or a shuffle.
"""

from __future__ import annotations

from enum import Enum
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

# Sentinel rankplace for a student who participated but was not placed.
UNPLACED = 99


class SlotNumberingRule(Enum):
    """Determines which slots are counted when mapping a rank to a slot.

    The rules agree on lists without gaps. With slots (empty, B, C) and rank 2, ``SLOT`` gives B and the
    other two give C.
    """

    SLOT = "slot"
    HAS_SCHOOL = "has_school"
    COMPLETE_PAIR = "complete_pair"

    def condition(self, slot: int | str = "") -> str:
        """Return a SQL predicate for whether the slot is counted. Omit ``slot`` for one-row-per-slot tables."""
        if self is SlotNumberingRule.SLOT:
            return "true"
        has_school = f"schoolcode{slot} IS NOT NULL"
        return (
            has_school
            if self is SlotNumberingRule.HAS_SCHOOL
            else f"{has_school} AND program{slot} <> ''"
        )


def get_slot_numbers(students: DataFrame) -> range:
    """Infer the slot numbers of a student table from its ``schoolcode`` columns."""
    columns = set(students.columns)
    end = next(slot for slot in count(1) if f"schoolcode{slot}" not in columns)
    if end == 1:
        raise ValueError(
            "a student table needs the columns schoolcode1, schoolcode2 and so on"
        )
    return range(1, end)


def slot_columns(prefix: str, slots: range) -> list[str]:
    """Return the wide-format column names for a field, such as ``program1`` to ``program6``."""
    return [f"{prefix}{slot}" for slot in slots]


def first_slot(slots: range, rule: SlotNumberingRule) -> Column:
    """Return the first slot counted by ``rule``, or null if there is none."""
    branches = " ".join(f"WHEN {rule.condition(slot)} THEN {slot}" for slot in slots)
    return expr(f"CASE {branches} END")


def admitting_slot(slots: range, rule: SlotNumberingRule) -> Column:
    """Return the slot that ``rankplace`` maps to under ``rule``, or null if there is none."""
    if rule is SlotNumberingRule.SLOT:
        slot = "rankplace"
    else:
        counted_slots = ", ".join(
            f"if({rule.condition(slot)}, {slot}, 0)" for slot in slots
        )
        slot = f"get(array_remove(array({counted_slots}), 0), rankplace - 1)"
    return expr(f"CASE WHEN rankplace BETWEEN 1 AND {len(slots)} THEN {slot} END")


def value_at_slot(prefix: str, slots: range, slot_column: str = "slot") -> Column:
    """Return the school code or program at the slot number in ``slot_column``."""
    branches = " ".join(f"WHEN {slot} THEN {prefix}{slot}" for slot in slots)
    return expr(f"CASE {slot_column} {branches} END")


def duplicate_slot_sql(slot: int, *prefixes: str) -> str:
    """Return a SQL predicate for whether the slot duplicates an earlier slot on all the given fields."""
    matches = [
        " AND ".join(f"{prefix}{slot} = {prefix}{earlier}" for prefix in prefixes)
        for earlier in range(1, slot)
    ]
    return f"({' OR '.join(matches) or 'false'})"


def choice_label() -> Column:
    """Return the key of a (school, program) choice, such as ``30201,Business``."""
    return concat_ws(",", "schoolcode", "program")
