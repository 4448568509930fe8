"""Cohort-level reports: summary statistics, the merit list and outcomes by home district."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, expr

from choicespark.functions.ranked_lists import UNPLACED, SlotNumberingRule
from choicespark.operators.admissions import CHOICE, with_admitted_choice
from choicespark.operators.applications import applications
from choicespark.operators.demand import home_district_applicants
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import accumulate_by_score, number_rows
from choicespark.session import run_concurrently
from choicespark.workspace import checkpoint, checkpoint_and_measure


def summary(students: DataFrame, schools: DataFrame) -> DataFrame:
    """Return a single-row summary of applications, home-district applicants and admissions."""
    admitted_filter = "FILTER (WHERE slot = rankplace AND schoolcode IS NOT NULL)"
    choice_stats = applications(students).groupBy(*CHOICE)
    choice_stats = choice_stats.agg(
        expr("count_if(slot = 1) AS n_students"),
        expr(f"count(*) {admitted_filter} AS size"),
        expr(f"count(score) {admitted_filter} AS n_scored"),
        expr(f"min(score) {admitted_filter} AS cutoff"),
        expr(f"sum(double(score)) {admitted_filter} AS total"),
    )
    per_choice, home_applicants = run_concurrently(
        students.sparkSession,
        [
            lambda: checkpoint(choice_stats),
            lambda: home_district_applicants(students, schools),
        ],
    )
    school_name_flags = schools.groupBy("schoolcode").agg(
        expr("bool_and(schoolname IS NOT NULL) AS named")
    )
    per_program = (
        per_choice.filter("program <> ''")
        .groupBy("program")
        .agg(count("schoolcode").alias("n_choices"))
    )
    metric_dfs = [
        per_choice.selectExpr("coalesce(sum(n_students), 0) AS n_students"),
        school_name_flags.selectExpr("count_if(named) AS n_schools"),
        per_program.selectExpr(
            "count(*) AS n_programs", "coalesce(sum(n_choices), 0) AS n_choices"
        ),
        home_applicants.selectExpr("count(*) AS n_home_applicants"),
        _overall_admission_stats(per_choice),
    ]
    metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return metrics.selectExpr(*(f"max({name}) AS {name}" for name in metrics.columns))


def _overall_admission_stats(per_choice: DataFrame) -> DataFrame:
    """Return one row with the admission count, minimum cutoff and unweighted mean school quality.

    The last two are null if any admitted student has a null score, so both are also computed over scored students only.
    """
    per_school = (
        per_choice.filter("size > 0")
        .groupBy("schoolcode")
        .agg(
            expr("sum(size) AS size"),
            expr("sum(n_scored) = sum(size) AS all_scored"),
            expr("min(cutoff) AS cutoff"),
            expr("try_divide(sum(total), sum(n_scored)) AS quality"),
        )
    )
    return per_school.selectExpr(
        "coalesce(sum(size), 0) AS n_admitted",
        "if(bool_and(all_scored), min(cutoff), NULL) AS min_cutoff",
        "if(bool_and(all_scored), avg(quality), NULL) AS mean_quality",
        "min(cutoff) AS min_cutoff_scored",
        "avg(quality) AS mean_quality_scored",
    )


def merit_list(students: DataFrame) -> DataFrame:
    """Return each student's position (by descending score, then file order) and rank. Tied scores share a rank."""
    merit_order = [desc_nulls_last("score"), "student_id"]
    numbered = number_rows(
        students.select("student_id", "score"), merit_order, "list_position"
    )
    ranks = (
        numbered.filter("score IS NOT NULL")
        .groupBy("score")
        .agg(F.min("list_position").alias("merit_rank"))
    )
    return Lookup(ranks, "score").attach(numbered)


def score_quantile_group(students: DataFrame, n_groups: int) -> Column:
    """Return an expression for the exact 1-based quantile group of ``score``. Tied scores share a group."""
    per_score = (
        students.filter("score IS NOT NULL").groupBy("score").agg(count("*").alias("n"))
    )
    cumulative_counts, metrics = checkpoint_and_measure(
        accumulate_by_score(per_score, ["n"]), total=F.max("n")
    )
    total = metrics["total"] or 0
    upper_bounds = cumulative_counts.selectExpr(
        *(
            f"min(if(n * {n_groups} >= {total * group}, score, NULL))"
            for group in range(1, n_groups + 1)
        )
    ).first()
    return expr(
        " + ".join(
            [
                "1",
                *(
                    f"int(score > {bound})"
                    for bound in upper_bounds
                    if bound is not None
                ),
            ]
        )
    )


def district_outcomes(students: DataFrame) -> DataFrame:
    """Aggregate scores and placements by home district.

    The exact median is computed from counts per (district, score), so its cost scales with a district's
    distinct scores rather than its student count.
    """
    per_score = (
        with_admitted_choice(students, SlotNumberingRule.SLOT)
        .groupBy("jssdistrict", "score")
        .agg(
            expr("count(*) AS n_students"),
            expr("count(score) AS n_scored"),
            expr("count(admitted_schoolcode) AS n_admitted"),
            expr(
                "count_if(rankplace = 1 AND admitted_schoolcode IS NOT NULL) AS n_first"
            ),
            expr(f"count_if(rankplace = {UNPLACED}) AS n_unplaced"),
        )
    )
    window = Window.partitionBy("jssdistrict")
    midpoint_offset = 2 * F.sum("n_scored").over(window.orderBy("score")) - F.sum(
        "n_scored"
    ).over(window)
    lower_median = "min(if(past_half >= 0, double(score), NULL))"
    upper_median = "min(if(past_half > 0, double(score), NULL))"
    return (
        per_score.withColumn("past_half", midpoint_offset)
        .groupBy("jssdistrict")
        .agg(
            expr("sum(n_students) AS n_students"),
            expr("sum(n_scored) AS n_scored"),
            expr(
                "try_divide(sum(double(score) * n_scored), sum(n_scored)) AS mean_score"
            ),
            expr(f"({lower_median} + {upper_median}) / 2 AS median_score"),
            expr("sum(n_admitted) AS n_admitted"),
            expr("sum(n_first) AS n_first"),
            expr("sum(n_unplaced) AS n_unplaced"),
        )
    )
