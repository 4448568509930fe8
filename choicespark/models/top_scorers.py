"""Analyses of the top-scorer sample. Functions that take ``out_dir`` write a report for each fit there."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from choicespark.frames import create_local_dataframe
from choicespark.functions.alternatives import OTHER_GROUP
from choicespark.models.multinomial import count_choices, fit_on_score
from choicespark.models.multinomial_scoring import MultinomialModel
from choicespark.models.report import report_fit
from choicespark.models.shared_menu import (
    SharedMenu,
    Slope,
    compare_shares,
    marginal_effects,
)
from choicespark.sources.csv_export import load_coefficients, save_coefficients


def multinomial_effects(counts: DataFrame, out_dir: str) -> DataFrame:
    """Fit a multinomial logit on score from ``count_choices`` output and add each alternative's mean marginal effect.

    The effects are computed from the saved coefficients so that they match the exported model exactly.
    """
    spark = counts.sparkSession
    fit = fit_on_score(counts)
    report_fit(spark, out_dir, "mnl", fit.solution, fit.dropped)
    coefficients = fit.coefficients(spark)
    save_coefficients(coefficients, out_dir)
    saved_model = MultinomialModel(load_coefficients(spark, out_dir).dropna())
    effects = saved_model.marginal_effects(
        counts.filter(~col("alt").isin(fit.dropped)), weight="n"
    )
    return coefficients.join(effects, "alt", "left").select(
        "alt", "n_choosers", "intercept", "slope", "effect", "nll"
    )


def conditional_effects(menu: SharedMenu, out_dir: str) -> DataFrame:
    """Fit a conditional logit on quality and return its slope, intercepts, shares, and own and cross effects."""
    g = _fit_and_report_slope(menu, out_dir, "clogit")
    effects = marginal_effects(menu.calibrated(g), g)
    return effects.select(
        "alt", "wrt_alt", lit(g).cast("double").alias("g"), "intercept", "p", "effect"
    )


def counterfactual_shares(
    menu: SharedMenu, out_dir: str, pattern: str = OTHER_GROUP
) -> DataFrame:
    """Compare shares and slope before and after removing the matching alternatives and their choosers."""
    filtered_menu = menu.without(pattern)
    g_before = _fit_and_report_slope(menu, out_dir, "clogit_before")
    g_after = _fit_and_report_slope(filtered_menu, out_dir, "clogit_after")
    return compare_shares(
        menu.calibrated(g_before), filtered_menu.calibrated(g_after), g_before, g_after
    )


def fitted_probabilities(sample: DataFrame) -> DataFrame:
    """Return each chooser's reported in-sample multinomial logit probabilities, or none if the fit fails."""
    fit = fit_on_score(count_choices(sample, "score"))
    model = MultinomialModel(fit.coefficients(sample.sparkSession).dropna())
    return model.probabilities(sample.filter(~col("alt").isin(fit.dropped)))


def model_comparison(sample: DataFrame) -> DataFrame:
    """Compare four models of ``alt``, fitted to the same choosers so that their losses are comparable.

    ``equal_shares`` is the uniform baseline, ``quality`` is the conditional logit, ``shares`` is intercept-only and
    ``score`` is the multinomial logit. Choosers that either logit would drop are excluded from all four.
    """
    counts = count_choices(sample.filter("quality IS NOT NULL"), "score", "quality")
    score_fit = fit_on_score(counts)
    valid_counts = counts.filter(~col("alt").isin(score_fit.dropped))
    menu = SharedMenu.of(
        valid_counts.groupBy("alt", "quality").agg(F.sum("n").alias("n_choosers"))
    )
    n = menu.n_choosers.sum()
    n_intercepts = len(menu.alts) - 1
    models = [
        ("equal_shares", n, 0, n * np.log(max(len(menu.alts), 1))),
        ("quality", n, 1, menu.fit().loss),
        ("shares", n, n_intercepts, menu.n_choosers @ np.log(n / menu.n_choosers)),
        ("score", n, 2 * n_intercepts, score_fit.solution.loss),
    ]
    fits = create_local_dataframe(
        menu.spark,
        models if n else [],
        "model STRING, n_choosers BIGINT, n_parameters INT, nll DOUBLE",
    )
    return fits.selectExpr(
        "*",
        "2 * (nll + n_parameters) AS aic",
        f"1 - try_divide(nll, n_choosers * ln({n_intercepts + 1})) AS pseudo_r2",
    )


def _fit_and_report_slope(
    menu: SharedMenu, out_dir: str, model_name: str
) -> float | None:
    solution = menu.fit()
    report_fit(menu.spark, out_dir, model_name, solution, list(menu.dropped))
    return Slope.of(solution).g
