"""Jobs that coarsen choices into alternatives and prepare the input data for the choice models.

The datasets cover all choosers or, if ``top`` is set, that many highest scorers, including ties.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from choicespark.frames import ensure_min_partitions
from choicespark.functions.alternatives import OTHER_GROUP
from choicespark.operators import choice_data
from choicespark.operators.choice_data import SAMPLE_SIZE, choosers, quality_columns
from choicespark.operators.ordering import top_k_with_ties
from choicespark.session import run_concurrently
from choicespark.sources.tables import load, store
from choicespark.workspace import checkpoint, new_folder

_CHOOSER_COLUMNS = ("student_id", "alt", "score", "quality")


def coarsen_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each student's slots to an area and a program group.

    Returns one row per student and slot, including empty slots. A missing area or group appears as NA in the label.
    """
    return choice_data.coarse_applications(load(spark, data_dir, "students"))


def coarse_choice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cutoff and quality of each alternative over all admitted students.

    Returns one row per alternative with at least one admission. ``rankplace`` indexes the slots that have a school.
    """
    stats = choice_data.coarse_admission_stats(load(spark, data_dir, "students"))
    return stats.selectExpr(
        "alt AS choice_rev", "cutoff AS rev_cutoff", "quality AS rev_quality"
    )


def quality_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot alternative quality into a table of areas by program groups.

    Returns one row per area and one column per group. Values are null if nobody was admitted or a score is missing.
    """
    return choice_data.quality_pivot(load(spark, data_dir, "students"))


def coarsening_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation in quality lost by coarsening choices into alternatives.

    Returns one row per alternative: the total variance of its admitted scores and the between-choice variance.
    If the latter is large, a single quality value represents the alternative poorly.
    """
    return choice_data.coarsening_loss(load(spark, data_dir, "students"))


def estimation_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Store ``estimation_sample``: the k top scorers' first choices, with ties; empty with fewer choosers.

    One row per sampled student, with the chosen alternative's quality as measured over all admitted students.
    """
    sample = choice_data.estimation_sample(load(spark, data_dir, "students"), k).hint(
        "rebalance"
    )
    return store(
        sample, out_dir or new_folder(spark, "estimation_sample"), "estimation_sample"
    )


def first_choice_frequencies(
    spark: SparkSession, data_dir: str, top: int = 0
) -> DataFrame:
    """Count first choices per alternative and flag those whose slope on score cannot be estimated.

    Returns one row per chosen alternative, with its share and score range. ``one_sided`` flags alternatives chosen
    only at the overall minimum score or only at the overall maximum.
    """
    return choice_data.choice_frequencies(_load_choosers(spark, data_dir, top))


def first_choice_one_hot(spark: SparkSession, data_dir: str, top: int = 0) -> DataFrame:
    """One-hot encode each chooser's first choice over all chosen alternatives.

    Returns one row per chooser. Indicators are ordered by label, and no reference category is dropped.
    """
    return choice_data.one_hot(_load_choosers(spark, data_dir, top))


def expand_choice_set(spark: SparkSession, data_dir: str, top: int = 0) -> DataFrame:
    """Build long-format choice data: each chooser's full choice set, with quality and a chosen flag.

    Returns one row per chooser and alternative chosen by anyone. Other estimation software expects this format;
    the models in this library do not need it.
    """
    return choice_data.long_choice_data(*_load_choosers_and_menu(spark, data_dir, top))


def wide_choice_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 0
) -> DataFrame:
    """Write ``wide_choice_data`` with a quality column per alternative, and return those columns as one array.

    Returns one row per chooser. The stored columns are named ``quality.<label>``, so the schema depends on the data.
    """
    wide_df = choice_data.wide_choice_data(
        *_load_choosers_and_menu(spark, data_dir, top)
    )
    stored = store(
        wide_df, out_dir or new_folder(spark, "wide_choice_data"), "wide_choice_data"
    )
    qualities_sql = ", ".join(f"`{name}`" for name in quality_columns(stored))
    return stored.selectExpr(
        *_CHOOSER_COLUMNS, f"CAST(array({qualities_sql}) AS ARRAY<DOUBLE>) AS qualities"
    )


def exclude_alternatives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = OTHER_GROUP,
    top: int = 0,
) -> DataFrame:
    """Write ``restricted_choice_data``: wide-format data without the matching alternatives or their choosers.

    Returns one row per remaining chooser, with the number of remaining alternatives. Choosers are not reassigned
    to a later slot, and quality is not recomputed.
    """
    wide_df = choice_data.wide_choice_data(
        *_load_choosers_and_menu(spark, data_dir, top)
    )
    out_dir = out_dir or new_folder(spark, "exclude_alternatives")
    stored = store(
        choice_data.exclude_alternatives(wide_df, pattern),
        out_dir,
        "restricted_choice_data",
    )
    return stored.select(
        *_CHOOSER_COLUMNS, lit(len(quality_columns(stored))).alias("n_alts")
    )


def top_scorer_model_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top: int = SAMPLE_SIZE,
    pattern: str = OTHER_GROUP,
) -> DataFrame:
    """Write the top scorers' data in all four layouts, before and after removing the matching alternatives.

    The frequencies, wide, indicators and long tables are written under both ``before`` and ``after``. Returns the
    union of the two long tables: one row per stage, chooser and alternative chosen in that stage.
    """
    out_dir = out_dir or new_folder(spark, "top_scorer_model_data")
    chosen, offered = map(checkpoint, _load_choosers_and_menu(spark, data_dir, top))
    remaining = [
        choice_data.exclude_alternatives(df, pattern) for df in (chosen, offered)
    ]
    stages = {"before": (chosen, offered), "after": remaining}
    stored = run_concurrently(
        spark,
        [
            partial(_store_layouts, *stages[name], f"{out_dir}/{name}")
            for name in stages
        ],
    )
    before, after = (
        long_df.select(lit(name).alias("stage"), "*")
        for name, long_df in zip(stages, stored)
    )
    return before.union(after)


def _store_layouts(chosen: DataFrame, offered: DataFrame, folder: str) -> DataFrame:
    long_df = choice_data.long_choice_data(
        chosen, offered, of_chooser=["score"], of_alt=["n_choosers"]
    )
    layouts = {
        "frequencies": choice_data.choice_frequencies(chosen),
        "wide": choice_data.wide_choice_data(chosen, offered),
        "indicators": choice_data.one_hot(chosen),
        "long": long_df,
    }
    return run_concurrently(
        chosen.sparkSession,
        [partial(store, df, folder, name) for name, df in layouts.items()],
    )[-1]


def _load_choosers(spark: SparkSession, data_dir: str, top: int) -> DataFrame:
    all_choosers = choosers(load(spark, data_dir, "students"))
    return (
        top_k_with_ties(all_choosers, "score", top, all_if_fewer=True)
        if top
        else all_choosers
    )


def _load_choosers_and_menu(
    spark: SparkSession, data_dir: str, top: int
) -> tuple[DataFrame, DataFrame]:
    offered = choice_data.alternatives(load(spark, data_dir, "students"), top).filter(
        "n_choosers > 0"
    )
    return ensure_min_partitions(_load_choosers(spark, data_dir, top)), offered
