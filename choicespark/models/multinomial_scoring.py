"""Multinomial logit scoring: probabilities, likelihood, marginal effects, predictions and counterfactuals.

Probabilities depend only on a student's score, so results are computed once per distinct score and then
weighted by a count or joined back to the students.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    expr,
    lit,
    log,
    pmod,
    row_number,
    when,
)

from choicespark.functions.alternatives import OTHER_GROUP
from choicespark.functions.numeric import clamp_probability, clamp_utility
from choicespark.operators.lookup import Lookup

# Hash buckets used to cross join scores with coefficients, so that a model of any size can stay in a DataFrame.
_BLOCKS = 16


class MultinomialModel:
    """Scoring model built from coefficients (``alt``, ``intercept``, ``slope``); the smallest label is the base.

    If ``clamped`` is set, reported probabilities of non-base alternatives are clamped to the reporting bounds.
    """

    def __init__(self, coefficients_df: DataFrame, clamped: bool = True):
        terms_df = coefficients_df.select("alt", "intercept", "slope")
        self._terms = Lookup(
            terms_df.withColumn("block", pmod(F.hash("alt"), lit(_BLOCKS))), "block"
        )
        base_alt, has_nulls = self._terms.table.selectExpr(
            "min(alt)", "bool_or(alt IS NULL OR intercept IS NULL OR slope IS NULL)"
        ).first()
        if has_nulls:
            raise ValueError(
                "the coefficients hold nulls, as they do after a fit without a finite optimum"
            )
        self._clamped = lit(clamped) & (col("alt") != base_alt)
        self._labels = self._terms.table.select("alt")

    def probabilities(self, students_df: DataFrame) -> DataFrame:
        """Return the reported probability ``p`` of every alternative for each student with a non-null score."""
        probs_df = self._softmax(_count_by_score(students_df)).select(
            "score", "alt", _reported_probability().alias("p")
        )
        return _join_to_students(students_df, probs_df)

    def likeliest(self, students_df: DataFrame, k: int = 3) -> DataFrame:
        """Return each scored student's top k alternatives by unclamped probability; ties go to the smaller label."""
        rank = row_number().over(
            Window.partitionBy("score").orderBy(desc("utility"), "alt")
        )
        ranked_df = self._softmax(_count_by_score(students_df)).select(
            "score", rank.alias("choice_rank"), "alt", "p"
        )
        return _join_to_students(students_df, ranked_df.filter(col("choice_rank") <= k))

    def marginal_effects(
        self, students_df: DataFrame, weight: str | None = None
    ) -> DataFrame:
        """Return the average marginal effect of score on each alternative's probability; null for empty input."""
        probs_df = self._softmax(_count_by_score(students_df, weight)).withColumn(
            "p", _reported_probability()
        )
        effects_df = probs_df.selectExpr(
            "alt",
            "n",
            "p * (slope - sum(p * slope) OVER (PARTITION BY score)) AS effect",
        )
        return (
            effects_df.unionByName(self._labels, allowMissingColumns=True)
            .groupBy("alt")
            .agg(expr("sum(n * effect) / sum(n) AS effect"))
        )

    def neg_loglik(self, counts_df: DataFrame) -> DataFrame:
        """Return the negative log-likelihood of ``count_choices`` output, with used and skipped chooser counts.

        Choosers of unknown alternatives are skipped. Unclamped probabilities stay in log space, so the loss remains
        finite where they would underflow. The loss is capped at the largest finite double.
        """
        log_p = when(col("clamped"), log(_reported_probability())).otherwise(
            col("log_p")
        )
        log_probs_df = self._softmax(counts_df.select("score").distinct()).select(
            "score", "alt", log_p.alias("log_p")
        )
        # Force a sort-merge join: Spark's size estimate misses the fan-out by alternative, so it might broadcast.
        return counts_df.join(
            log_probs_df.hint("merge"), ["score", "alt"], "left"
        ).selectExpr(
            "coalesce(sum(n) FILTER (WHERE log_p IS NOT NULL), 0) AS n_used",
            "coalesce(sum(n) FILTER (WHERE log_p IS NULL), 0) AS n_skipped",
            f"least(coalesce(sum(-n * log_p), 0), {sys.float_info.max}D) AS nll",
        )

    def calibration(self, counts_df: DataFrame, band_width: int = 50) -> DataFrame:
        """Return observed and expected chooser counts per score band and alternative, from ``count_choices`` output."""
        matched_df = counts_df.join(self._labels, "alt", "left_semi")
        observed_df = matched_df.selectExpr(
            "score", "alt", "n AS observed", "0D AS expected"
        )
        expected_df = self._softmax(_count_by_score(matched_df, "n")).selectExpr(
            "score", "alt", "0L", "n * p"
        )
        band = expr(f"floor(score / {band_width}) * {band_width} AS score_band")
        return (
            observed_df.union(expected_df)
            .groupBy(band, "alt")
            .agg(
                F.sum("observed").alias("observed"), F.sum("expected").alias("expected")
            )
        )

    def shares_after_closing(
        self, students_df: DataFrame, pattern: str = OTHER_GROUP
    ) -> DataFrame:
        """Return mean unclamped probabilities before and after removing the alternatives that match ``pattern``."""
        before_df = self._softmax(_count_by_score(students_df)).withColumnRenamed(
            "p", "p_before"
        )
        after_df = _normalise(
            before_df.withColumn(
                "utility", when(~col("alt").rlike(pattern), col("utility"))
            )
        )
        return (
            after_df.groupBy("alt")
            .agg(
                expr("sum(n * p_before) / sum(n) AS p_before"),
                expr("coalesce(sum(n * p) / sum(n), 0) AS p_after"),
            )
            .withColumn("change", expr("p_after - p_before"))
        )

    def _softmax(self, scores_df: DataFrame) -> DataFrame:
        """Compute one probability row per score and alternative. Window partitions are bounded by the model size."""
        exploded_df = scores_df.withColumn(
            "block", expr(f"explode(sequence(0, {_BLOCKS - 1}))")
        )
        utility = clamp_utility(expr("intercept + slope * score"))
        joined_df = self._terms.attach(exploded_df, "inner").drop("block")
        return _normalise(
            joined_df.withColumns({"utility": utility, "clamped": self._clamped})
        )


def _count_by_score(df: DataFrame, weight: str | None = None) -> DataFrame:
    count_expr = F.sum(weight) if weight else count("*")
    return df.filter("score IS NOT NULL").groupBy("score").agg(count_expr.alias("n"))


def _normalise(utilities_df: DataFrame) -> DataFrame:
    """Compute ``log_p`` and ``p`` from each score's utilities, subtracting the maximum to avoid overflow."""
    return (
        utilities_df.withColumn(
            "log_p", expr("utility - max(utility) OVER (PARTITION BY score)")
        )
        .withColumn(
            "log_p", expr("log_p - ln(sum(exp(log_p)) OVER (PARTITION BY score))")
        )
        .withColumn("p", exp("log_p"))
    )


def _reported_probability() -> Column:
    return when(col("clamped"), clamp_probability(col("p"))).otherwise(col("p"))


def _join_to_students(students_df: DataFrame, per_score_df: DataFrame) -> DataFrame:
    scored_df = students_df.filter("score IS NOT NULL").select("student_id", "score")
    return Lookup(per_score_df, "score").attach(scored_df, "inner").drop("score")
