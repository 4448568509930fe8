"""Approximate aggregations using mergeable sketches, where exact results would shuffle every application."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
)

from choicespark.functions.numeric import all_finite
from choicespark.functions.ranked_lists import (
    SlotNumberingRule,
    choice_label,
    get_slot_numbers,
)
from choicespark.operators.applications import applications, school_admissions
from choicespark.operators.distances import LocationLookup
from choicespark.workspace import checkpoint_and_measure

# 2^14 HyperLogLog buckets give a relative standard error of 0.8%.
_HLL_BITS = 14
# A KLL quantile sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8192
# Every task produces a sketch for a hot key. These are pre-merged in this many groups before the final merge.
_MERGE_GROUPS = 128


def district_choice_counts(students: DataFrame) -> DataFrame:
    """Estimate distinct counts of schools, choices and full lists per home district, plus a grand total row."""
    slots = get_slot_numbers(students)
    list_hash_args = ", ".join(
        f"schoolcode{slot} IS NULL, schoolcode{slot}" for slot in slots
    )
    hll_inputs = {
        "n_schools": [f"schoolcode{slot}" for slot in slots],
        "n_choices": [
            f"if({SlotNumberingRule.COMPLETE_PAIR.condition(slot)}, xxhash64(schoolcode{slot}, program{slot}), NULL)"
            for slot in slots
        ],
        "n_lists": [f"xxhash64({list_hash_args})"],
    }
    partial_sketches = (
        _with_merge_group(students)
        .groupBy("jssdistrict", "merge_group")
        .agg(
            count("*").alias("n_students"),
            *(
                expr(f"{_hll_sketch_sql(hll_inputs[name])} AS {name}")
                for name in hll_inputs
            ),
        )
    )
    merge_aggs = [expr("coalesce(sum(n_students), 0) AS n_students")]
    merge_aggs += [hll_union_agg(name).alias(name) for name in hll_inputs]
    per_district = (
        partial_sketches.groupBy("jssdistrict")
        .agg(*merge_aggs)
        .withColumn("is_total", lit(False))
    )
    grand_total = per_district.agg(*merge_aggs).withColumn("is_total", lit(True))
    return per_district.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "is_total",
        "jssdistrict",
        "n_students",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in hll_inputs),
    )


def school_score_quantiles(
    students: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute nearest-rank percentiles of admitted students' scores for each school.

    Scores have low cardinality, so a school's per-score counts are both exact and smaller than a sketch.
    """
    per_score = (
        school_admissions(students.filter("score IS NOT NULL"))
        .groupBy("schoolcode", "score")
        .count()
    )
    window = Window.partitionBy("schoolcode")
    totals = {
        "so_far": F.sum("count").over(window.orderBy("score")),
        "n_scored": F.sum("count").over(window),
    }
    percentile_exprs = (
        f"min(if(100 * so_far >= {p} * n_scored, score, NULL)) AS p{p}"
        for p in percentiles
    )
    return (
        per_score.withColumns(totals)
        .groupBy("schoolcode", "n_scored")
        .agg(*map(expr, percentile_exprs))
    )


def distance_quantiles(
    students: DataFrame,
    schools: DataFrame,
    districts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of home-to-school distance for the applications in each slot."""
    with_distances = LocationLookup(schools, districts).locate(
        applications(students, SlotNumberingRule.HAS_SCHOOL)
    )
    merged_sketches = (
        _with_merge_group(
            with_distances.filter(all_finite("distance")).select("slot", "distance")
        )
        .groupBy("slot", "merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"kll_sketch_agg_double(distance, {_KLL_SIZE}) AS sketch"),
        )
        .groupBy("slot")
        .agg(
            F.sum("n").alias("n"),
            expr(f"kll_merge_agg_double(sketch, {_KLL_SIZE}) AS sketch"),
        )
    )
    percentile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {p / 100}D) AS p{p}"
        for p in percentiles
    )
    return merged_sketches.selectExpr("slot", "n", *percentile_exprs)


def popular_choices(students: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find choices with at least ``min_share`` of all applications, using a single-pass frequent-items sketch.

    The count error is below a quarter of that share, so every qualifying choice is returned, and no choice
    with less than half that share is.
    """
    # As a fraction of rows, sketch error is at most 3.5 / max_tracked, and truncation adds at most 1 / top_k.
    max_tracked = math.ceil(28 / min_share)
    top_k = math.ceil(8 / min_share)
    per_group, metrics = checkpoint_and_measure(
        _with_merge_group(
            applications(students, SlotNumberingRule.COMPLETE_PAIR).select(
                choice_label().alias("choice")
            )
        )
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k(choice, {top_k}, {max_tracked}) AS leaders"),
        ),
        n_total=expr("coalesce(sum(n), 0)"),
    )
    return (
        per_group.selectExpr("inline(leaders) AS (choice, n)")
        .groupBy("choice")
        .agg(F.sum("n").alias("n_applications"))
        .filter(col("n_applications") >= 0.75 * min_share * metrics["n_total"])
        .selectExpr(
            "CAST(substring_index(choice, ',', 1) AS BIGINT) AS schoolcode",
            "substring(choice, instr(choice, ',') + 1) AS program",
            "n_applications",
            f"{metrics['n_total']}L AS n_total",
        )
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", pmod(spark_partition_id(), _MERGE_GROUPS))


def _hll_sketch_sql(exprs: Sequence[str]) -> str:
    """Build SQL for a single HyperLogLog sketch over several expressions per row, without exploding the rows."""
    first_sketch = f"hll_sketch_agg({exprs[0]}, {_HLL_BITS})"
    return (
        first_sketch
        if len(exprs) == 1
        else f"hll_union({first_sketch}, {_hll_sketch_sql(exprs[1:])})"
    )
