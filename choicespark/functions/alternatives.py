"""Coarse alternatives (school area and program group) that reduce cardinality enough to fit choice models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

# Programs by group name. Any other program, including a blank one, maps to OTHER_GROUP.
PROGRAM_GROUPS = {
    "Arts": ("General Arts", "Visual Arts"),
    "Economics": ("Home Economics", "Business"),
    "Science": ("General Science",),
}
OTHER_GROUP = "Others"
# Placeholder for a null area or group in a label.
MISSING_PART = "NA"


@dataclass(frozen=True)
class Coarsening:
    """Maps ``schoolcode`` and ``program`` to a label such as ``302 Arts``.

    An integer has 1,099 possible three-character prefixes, so by default slots with a school have at most 5,495
    distinct labels, regardless of data size.
    """

    prefix_length: int = 3
    program_groups: Mapping[str, Sequence[str]] = field(
        default_factory=PROGRAM_GROUPS.copy
    )

    def area(self) -> Column:
        """Return the school code prefix, or null if the code is null."""
        return expr(f"substring(CAST(schoolcode AS STRING), 1, {self.prefix_length})")

    def group(self) -> Column:
        """Return the program's group by exact match, or null if the program is null."""
        program = col("program")
        group = when(program.isNull(), None)
        for name, programs in self.program_groups.items():
            group = group.when(program.isin(*programs), name)
        return group.otherwise(OTHER_GROUP)

    def label(self) -> Column:
        """Concatenate the area and group with a space. The result is never null."""
        placeholder = lit(MISSING_PART)
        return concat_ws(
            " ", coalesce(self.area(), placeholder), coalesce(self.group(), placeholder)
        )


STANDARD_COARSENING = Coarsening()
