"""Coarsened alternatives, their choosers, and the input formats for fitting choice models.

A *chooser* is a student with a non-null score who lists a school. Their choice is the alternative (``alt``) of
their first slot with a school, whether or not they were admitted there.

Tables with one row per alternative are broadcast, but only after ``collect_model_rows`` has checked their size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    stack,
    when,
)

from choicespark.frames import collect_model_rows, create_local_dataframe
from choicespark.functions.alternatives import (
    MISSING_PART,
    OTHER_GROUP,
    STANDARD_COARSENING,
    Coarsening,
)
from choicespark.functions.numeric import constant, null_if_any_null
from choicespark.functions.ranked_lists import (
    SlotNumberingRule,
    admitting_slot,
    first_slot,
    get_slot_numbers,
)
from choicespark.operators.admissions import CHOICE, compute_admission_stats
from choicespark.operators.applications import (
    admissions,
    applications,
    first_choices,
    extract_slot_choice,
)
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import kth_highest, top_k_with_ties
from choicespark.workspace import checkpoint, checkpoint_and_measure

# Number of top-scoring choosers used to estimate the study's models.
SAMPLE_SIZE = 20_000
# Prefix of the per-alternative column names in wide choice data.
QUALITY_PREFIX = "quality."


def coarsen(df: DataFrame, coarsening: Coarsening = STANDARD_COARSENING) -> DataFrame:
    """Add area (``scode_rev``), program group (``pgm_rev``) and label (``choice_rev``) to applications."""
    return df.withColumns(
        {
            "scode_rev": coarsening.area(),
            "pgm_rev": coarsening.group(),
            "choice_rev": coarsening.label(),
        }
    )


def coarse_applications(
    students: DataFrame, coarsening: Coarsening = STANDARD_COARSENING
) -> DataFrame:
    """Return one row per student and slot, with the coarsened columns added."""
    return coarsen(
        applications(students).select("student_id", "slot", *CHOICE), coarsening
    )


def coarse_admission_stats(
    students: DataFrame,
    coarsening: Coarsening = STANDARD_COARSENING,
    rule: SlotNumberingRule = SlotNumberingRule.HAS_SCHOOL,
) -> DataFrame:
    """Compute size, cutoff and quality for each alternative with at least one admission."""
    return compute_admission_stats(
        admissions(students, rule), coarsening.label().alias("alt")
    )


def choosers(
    students: DataFrame, coarsening: Coarsening = STANDARD_COARSENING
) -> DataFrame:
    """Return the ``student_id``, chosen ``alt`` and ``score`` of each chooser."""
    choices = first_choices(students.filter("score IS NOT NULL"))
    return choices.select("student_id", coarsening.label().alias("alt"), "score")


def program_group_choosers(
    students: DataFrame, coarsening: Coarsening = STANDARD_COARSENING
) -> DataFrame:
    """Return choosers with a non-null program, keeping all attributes and using the program group as ``alt``."""
    choices = first_choices(students.filter("score IS NOT NULL"))
    return choices.filter("program IS NOT NULL").withColumn("alt", coarsening.group())


def alternatives(
    students: DataFrame,
    top_k: int | None = None,
    coarsening: Coarsening = STANDARD_COARSENING,
) -> DataFrame:
    """Compute ``n_choosers`` and ``quality`` for each alternative with at least one chooser or admission.

    If ``top_k`` is set, only that many top-scoring choosers are counted (including ties; all if there are fewer).
    Quality always comes from all admitted students. Both metrics are computed in the same scan.
    """
    slots = get_slot_numbers(students)
    min_score = (
        kth_highest(choosers(students, coarsening), "score", top_k) if top_k else None
    )
    is_eligible = (
        col("score").isNotNull() if min_score is None else col("score") >= min_score
    )
    chosen_slot = when(is_eligible, first_slot(slots, SlotNumberingRule.HAS_SCHOOL))
    stacked_slots = stack(
        lit(2),
        lit(False),
        chosen_slot,
        lit(True),
        admitting_slot(slots, SlotNumberingRule.HAS_SCHOOL),
    )
    return (
        extract_slot_choice(
            students.select("*", stacked_slots.alias("admitted", "slot")).filter(
                "slot IS NOT NULL"
            )
        )
        .groupBy(coarsening.label().alias("alt"))
        .agg(
            expr("count_if(NOT admitted) AS n_choosers"),
            null_if_any_null(expr("avg(if(admitted, score, NULL))"), "score").alias(
                "quality"
            ),
        )
    )


def estimation_sample(
    students: DataFrame,
    k: int = SAMPLE_SIZE,
    *,
    all_if_fewer: bool = False,
    coarsening: Coarsening = STANDARD_COARSENING,
) -> DataFrame:
    """Return the top k choosers by score, including ties, with the quality of their chosen alternative."""
    sample = top_k_with_ties(
        choosers(students, coarsening), "score", k, all_if_fewer=all_if_fewer
    )
    quality_lookup = Lookup(
        coarse_admission_stats(students, coarsening).select("alt", "quality"), "alt"
    )
    return quality_lookup.attach(sample).selectExpr(
        "student_id", "alt AS choice_rev", "quality AS rev_quality", "score"
    )


def choice_frequencies(choices: DataFrame) -> DataFrame:
    """Compute the chooser count, share and score range of each alternative.

    ``one_sided`` flags alternatives chosen only at the global minimum or only at the global maximum score.
    Their slope on score has no finite estimate.
    """
    per_alt, metrics = checkpoint_and_measure(
        choices.groupBy("alt").agg(
            F.count("*").alias("n_choosers"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        ),
        total=F.sum("n_choosers"),
        lowest=F.min("min_score"),
        highest=F.max("max_score"),
    )
    share = col("n_choosers") / lit(metrics["total"])
    one_sided = (col("max_score") == metrics["lowest"]) | (
        col("min_score") == metrics["highest"]
    )
    return per_alt.select(
        "alt",
        "n_choosers",
        share.alias("share"),
        "min_score",
        "max_score",
        one_sided.alias("one_sided"),
    )


def quality_pivot(
    students: DataFrame, coarsening: Coarsening = STANDARD_COARSENING
) -> DataFrame:
    """Pivot quality to one row per area and one column per program group."""
    columns = {
        group: group.lower() for group in (*coarsening.program_groups, OTHER_GROUP)
    }
    columns[MISSING_PART] = "no_program"
    per_alt = compute_admission_stats(
        admissions(students, SlotNumberingRule.HAS_SCHOOL),
        coarsening.area().alias("scode_rev"),
        coalesce(coarsening.group(), lit(MISSING_PART)).alias("pgm_rev"),
    )
    return (
        per_alt.groupBy("scode_rev")
        .pivot("pgm_rev", list(columns))
        .max("quality")
        .withColumnsRenamed(columns)
    )


def coarsening_loss(
    students: DataFrame, coarsening: Coarsening = STANDARD_COARSENING
) -> DataFrame:
    """Compute the total and between-choice variance of admitted scores for each alternative."""
    per_choice = checkpoint(
        admissions(students.filter("score IS NOT NULL"), SlotNumberingRule.HAS_SCHOOL)
        .groupBy(*CHOICE)
        .agg(
            expr("count(*) AS n"),
            expr("sum(double(score)) AS total"),
            expr("var_pop(score) AS variance"),
        )
        .select(coarsening.label().alias("alt"), "n", "total", "variance")
    )
    means = Lookup(
        per_choice.groupBy("alt").agg(expr("sum(total) / sum(n) AS alt_mean")), "alt"
    )
    between_variance = "sum(n * pow(total / n - alt_mean, 2)) / sum(n)"
    within_variance = "sum(n * variance) / sum(n)"
    return (
        means.attach(per_choice)
        .groupBy("alt")
        .agg(
            expr("sum(n) AS n_students"),
            expr("count(*) AS n_choices"),
            expr(f"{within_variance} + {between_variance} AS total_variance"),
            expr(f"{between_variance} AS between_variance"),
        )
    )


def one_hot(choices: DataFrame) -> DataFrame:
    """Index and one-hot encode each chooser's alternative over all chosen alternatives, sorted by label."""
    levels = [
        row["alt"] for row in collect_model_rows(choices.select("alt").distinct())
    ]
    indices = create_local_dataframe(
        choices.sparkSession, zip(levels, count()), "alt STRING, alt_index INT"
    )
    indicators = f"concat(array_repeat(0, alt_index), array(1), array_repeat(0, {len(levels) - 1} - alt_index))"
    indexed = choices.join(broadcast(indices), "alt", "left")
    return indexed.selectExpr(
        "student_id", "alt", "alt_index", f"{indicators} AS indicators"
    )


def long_choice_data(
    choices: DataFrame,
    offered_alts: DataFrame,
    of_chooser: Sequence[str] = (),
    of_alt: Sequence[str] = (),
) -> DataFrame:
    """Return one row per chooser and offered alternative, with its ``quality`` and a 0/1 ``chosen`` flag.

    ``of_chooser`` and ``of_alt`` list extra columns to pass through. The menu is embedded in the query plan as a
    literal and exploded, which avoids a shuffle.
    """
    alt_features = offered_alts.select("alt", "quality", *of_alt)
    menu = constant(
        collect_model_rows(alt_features), f"array<{alt_features.schema.simpleString()}>"
    )
    exploded = choices.select(
        "student_id", *of_chooser, col("alt").alias("own_alt"), inline(menu)
    )
    return exploded.selectExpr(
        "student_id",
        "alt",
        *of_chooser,
        "quality",
        "int(alt = own_alt) AS chosen",
        *of_alt,
    )


def wide_choice_data(choices: DataFrame, offered_alts: DataFrame) -> DataFrame:
    """Add the chosen alternative's ``quality`` and one quality column per offered alternative to each chooser."""
    qualities = {
        row["alt"]: row["quality"]
        for row in collect_model_rows(offered_alts.select("alt", "quality"))
    }
    quality_lookup = create_local_dataframe(
        choices.sparkSession, qualities.items(), "alt STRING, quality DOUBLE"
    )
    columns = [
        "double(NULL)" if quality is None else f"double('{quality!r}')"
        for quality in qualities.values()
    ]
    wide_df = choices.join(broadcast(quality_lookup), "alt", "left").selectExpr(
        *choices.columns, "quality", *columns
    )
    return wide_df.toDF(
        *choices.columns, "quality", *(QUALITY_PREFIX + alt for alt in qualities)
    )


def quality_columns(wide_df: DataFrame) -> list[str]:
    """Return the per-alternative column names of wide choice data, sorted by label."""
    return sorted(name for name in wide_df.columns if name.startswith(QUALITY_PREFIX))


def exclude_alternatives(df: DataFrame, pattern: str = OTHER_GROUP) -> DataFrame:
    """Drop the rows and any quality columns of alternatives whose label matches a regular expression."""
    excluded_cols = [
        name
        for name in quality_columns(df)
        if re.search(pattern, name.removeprefix(QUALITY_PREFIX))
    ]
    return df.filter(~col("alt").rlike(pattern)).drop(*excluded_cols)
