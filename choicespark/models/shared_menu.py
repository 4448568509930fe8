"""Conditional logit (McFadden, 1974) of first choice on quality, where all choosers share one menu (choice set).

With a shared menu, the chooser counts per alternative are sufficient statistics. A single Spark aggregate,
``operators.choice_data.alternatives``, therefore replaces a cross join of choosers and alternatives.

Quality varies only between alternatives, so its slope ``g`` is not identifiable alongside a full set of
intercepts. The slope is fitted without intercepts, which are then calibrated to reproduce the observed shares.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit

from choicespark.frames import collect_model_rows, create_local_dataframe
from choicespark.functions.alternatives import OTHER_GROUP
from choicespark.functions.numeric import (
    MAX_PROBABILITY,
    MAX_UTILITY,
    MIN_PROBABILITY,
    constant,
)
from choicespark.models.newton import Evaluation, Solution, minimize


class Slope(NamedTuple):
    """Estimate for a single-coefficient model. All fields are None if there is no unique finite optimum."""

    g: float | None = None
    std_error: float | None = None
    nll: float | None = None

    @classmethod
    def of(cls, solution: Solution) -> Slope:
        if not solution.converged:
            return cls()
        return cls(
            solution.point.item(),
            solution.curvature.inverse().item() ** 0.5,
            solution.loss,
        )


@dataclass(frozen=True)
class SharedMenu:
    """Chosen alternatives with non-null quality, sorted by label. The first is the reference alternative.

    ``dropped`` maps each chosen alternative with null quality to its chooser count.
    """

    spark: SparkSession
    alts: np.ndarray
    n_choosers: np.ndarray
    quality: np.ndarray
    dropped: dict[str, int]

    @classmethod
    def of(cls, alternatives: DataFrame) -> SharedMenu:
        rows = collect_model_rows(
            alternatives.filter("n_choosers > 0").select("alt", "n_choosers", "quality")
        )
        valid_rows = [row for row in rows if row["quality"] is not None]
        return cls(
            alternatives.sparkSession,
            np.array([row["alt"] for row in valid_rows], dtype=object),
            np.array([row["n_choosers"] for row in valid_rows], dtype=np.int64),
            np.array([row["quality"] for row in valid_rows], dtype=float),
            {row["alt"]: row["n_choosers"] for row in rows if row["quality"] is None},
        )

    def without(self, pattern: str = OTHER_GROUP) -> SharedMenu:
        """Return a copy that excludes the alternatives matching a regular expression, and their choosers."""
        mask = np.array([not re.search(pattern, alt) for alt in self.alts], dtype=bool)
        return replace(
            self,
            alts=self.alts[mask],
            n_choosers=self.n_choosers[mask],
            quality=self.quality[mask],
        )

    def fit(self) -> Solution:
        """Fit the slope by maximum likelihood. Every alternative is chosen, so two distinct qualities suffice."""
        if len(set(self.quality)) < 2:
            return Solution()
        total = self.n_choosers.sum()
        centered_quality = self.quality - self.n_choosers @ self.quality / total

        def evaluate(point: np.ndarray) -> Evaluation:
            utility = point * centered_quality
            log_sum_exp = np.logaddexp.reduce(utility)
            p = np.exp(utility - log_sum_exp)
            mean = p @ centered_quality
            variance = p @ (centered_quality - mean) ** 2
            return Evaluation(
                total * log_sum_exp,
                np.array([total * mean]),
                np.array([[total * variance]]),
            )

        return minimize(evaluate, np.zeros(1))

    def calibrated(self, g: float | None) -> DataFrame:
        """Return each alternative with its observed share ``p`` and the ``intercept`` that reproduces it at slope g."""
        intercepts = [None] * len(self.alts)
        if g is not None:
            intercepts = np.log(self.n_choosers / self.n_choosers[:1]) - g * (
                self.quality - self.quality[:1]
            )
        shares = np.clip(
            self.n_choosers / self.n_choosers.sum(), MIN_PROBABILITY, MAX_PROBABILITY
        )
        schema = (
            "alt STRING, n_choosers BIGINT, quality DOUBLE, intercept DOUBLE, p DOUBLE"
        )
        return create_local_dataframe(
            self.spark,
            zip(self.alts, self.n_choosers, self.quality, intercepts, shares),
            schema,
        )


def with_probabilities(
    alternatives: DataFrame, intercepts: DataFrame, g: float
) -> DataFrame:
    """Add the clamped probability ``p`` to each alternative; null if it lacks a quality or an intercept."""
    rows = collect_model_rows(
        alternatives.join(intercepts.select("alt", "intercept"), "alt", "left")
    )
    valid_rows = [
        row
        for row in rows
        if row["quality"] is not None and row["intercept"] is not None
    ]
    utility = np.clip(
        [row["intercept"] + g * row["quality"] for row in valid_rows],
        -MAX_UTILITY,
        MAX_UTILITY,
    )
    weight = np.exp(utility - utility.max(initial=-np.inf))
    p = dict(
        zip(
            (row["alt"] for row in valid_rows),
            np.clip(weight / weight.sum(), MIN_PROBABILITY, MAX_PROBABILITY),
        )
    )
    scored_rows = [
        (*(row[name] for name in alternatives.columns), p.get(row["alt"]))
        for row in rows
    ]
    return create_local_dataframe(
        alternatives.sparkSession,
        scored_rows,
        f"{alternatives.schema.toDDL()}, p DOUBLE",
    )


def neg_loglik(predictions: DataFrame) -> DataFrame:
    """Count used and skipped choosers in ``with_probabilities`` output and compute the NLL of those used."""
    return predictions.selectExpr(
        "coalesce(sum(n_choosers) FILTER (WHERE p IS NOT NULL), 0) AS n_used",
        "coalesce(sum(n_choosers) FILTER (WHERE p IS NULL), 0) AS n_skipped",
        "coalesce(sum(-n_choosers * ln(p)), 0) AS nll",
    )


def marginal_effects(predictions: DataFrame, g: float | None) -> DataFrame:
    """Compute the marginal effect of each ``wrt_alt``'s quality on the probability ``p`` of each ``alt``."""
    wrt_rows = collect_model_rows(
        predictions.selectExpr("alt AS wrt_alt", "p AS wrt_p")
    )
    alt_pairs = predictions.select(
        "*", inline(constant(wrt_rows, "array<struct<wrt_alt string, wrt_p double>>"))
    )
    effect = lit(g).cast("double") * expr("p * (int(alt = wrt_alt) - wrt_p)")
    return alt_pairs.withColumn("effect", effect).drop("wrt_p")


def compare_shares(
    before: DataFrame, after: DataFrame, g_before: float | None, g_after: float | None
) -> DataFrame:
    """Compare two sets of shares ``p`` and their slopes. Alternatives missing from ``after`` get a share of 0."""
    combined = before.selectExpr("alt", "p AS p_before", "0D AS p_after").union(
        after.selectExpr("alt", "0D", "p")
    )
    shares = combined.groupBy("alt").agg(
        F.sum("p_before").alias("p_before"), F.sum("p_after").alias("p_after")
    )
    return shares.withColumns(
        {
            "change": expr("p_after - p_before"),
            "g_before": lit(g_before).cast("double"),
            "g_after": lit(g_after).cast("double"),
        }
    )
