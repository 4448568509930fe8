"""Jobs that fit the multinomial logit of first choice on score, or apply supplied coefficients.

Supplied coefficients come from the input table ``mnl_coefs``, or from the model saved in ``model_dir`` if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from choicespark.frames import ensure_min_partitions
from choicespark.functions.alternatives import OTHER_GROUP
from choicespark.models import top_scorers
from choicespark.models.multinomial import count_choices, fit_multinomial, fit_on_score
from choicespark.models.multinomial_scoring import MultinomialModel
from choicespark.models.multinomial_splits import cross_validate, fit_per_group
from choicespark.models.report import report_fit
from choicespark.operators.choice_data import (
    SAMPLE_SIZE,
    choosers,
    estimation_sample,
    program_group_choosers,
)
from choicespark.operators.ordering import top_k_with_ties
from choicespark.sources.csv_export import load_coefficients, save_coefficients
from choicespark.sources.tables import load
from choicespark.workspace import checkpoint, new_folder


def top_scorer_mnl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Fit the top scorers' first choice on score, save the coefficients, and return the marginal effects.

    Returns one row per alternative, with its coefficients and the average marginal effect of score. If there are
    fewer than k choosers, all are used. Alternatives without a finite slope are dropped and reported.
    """
    counts = top_k_with_ties(
        _counts_by_score(spark, data_dir), "score", k, all_if_fewer=True, weight="n"
    )
    return top_scorers.multinomial_effects(
        counts, out_dir or new_folder(spark, "top_scorer_mnl")
    )


def top_scorer_probabilities(
    spark: SparkSession, data_dir: str, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Fit the model to the top scorers and predict their choice probabilities.

    Returns one row per student and fitted alternative. Probabilities are clamped, except for the base alternative.
    """
    sample = top_k_with_ties(
        choosers(load(spark, data_dir, "students")), "score", k, all_if_fewer=True
    )
    return top_scorers.fitted_probabilities(checkpoint(sample.hint("rebalance")))


def top_scorer_model_comparison(
    spark: SparkSession, data_dir: str, k: int = SAMPLE_SIZE
) -> DataFrame:
    """How well score and quality each explain the top scorers' first choices, by likelihood and AIC.

    One row per model, two baselines included. The lowest AIC marks the best trade of fit against size.
    """
    sample = estimation_sample(load(spark, data_dir, "students"), k, all_if_fewer=True)
    return top_scorers.model_comparison(
        sample.withColumnsRenamed({"choice_rev": "alt", "rev_quality": "quality"})
    )


def mnl_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit all choosers' first choice on score, and save the coefficients as ``mnl_coefs.csv``.

    Returns one row per alternative; the smallest label is the base alternative. Alternatives without a finite slope
    are dropped and reported.
    """
    out_dir = out_dir or new_folder(spark, "mnl_fit")
    fit = fit_on_score(_counts_by_score(spark, data_dir))
    report_fit(spark, out_dir, "mnl", fit.solution, fit.dropped)
    coefficients = fit.coefficients(spark)
    save_coefficients(coefficients, out_dir)
    return coefficients.withColumn("iterations", lit(fit.solution.iterations))


def mnl_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard errors of the coefficients fitted to all choosers.

    Returns one row per alternative in ``mnl_fit``, excluding the base alternative.
    """
    return fit_on_score(_counts_by_score(spark, data_dir)).standard_errors(spark)


def mnl_fit_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first choice's program group on score and both student attributes.

    Returns one row per chosen group; the first by name is the base alternative. Students with a missing program or
    attribute are excluded.
    """
    covariates = ["score", "attr1", "attr2"]
    first_choices = program_group_choosers(load(spark, data_dir, "students")).filter(
        "attr1 IS NOT NULL AND attr2 IS NOT NULL"
    )
    fit = fit_multinomial(count_choices(first_choices, *covariates), covariates)
    return fit.coefficients(
        spark, [f"b_{name}" for name in covariates]
    ).withColumnRenamed("alt", "pgm_rev")


def mnl_fit_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first choice's program group on score, separately for each home district.

    Returns one row per district and chosen group. ``fitted`` is false and the coefficients are null if a
    district has only one group or its groups' scores do not overlap.
    """
    first_choices = program_group_choosers(load(spark, data_dir, "students"))
    return fit_per_group(first_choices, "jssdistrict").withColumnRenamed(
        "alt", "pgm_rev"
    )


def mnl_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Whether score predicts the first choices of held-out students better than plain shares do.

    One row per fold, with the mean log loss of the model and of the training shares; lower is better.
    """
    return cross_validate(choosers(load(spark, data_dir, "students")), folds)


def mnl_neg_loglik(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """The negative log-likelihood of all first choices at the supplied coefficients.

    One row. Choosers of alternatives that have no coefficients are counted and skipped.
    """
    return _load_model(spark, data_dir, model_dir).neg_loglik(
        _counts_by_score(spark, data_dir)
    )


def mnl_probabilities(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict choice probabilities for each student with a score, using the supplied coefficients.

    Returns one row per student and alternative. Probabilities are clamped, except for the base alternative, so
    they can sum to slightly more than 1.
    """
    return _load_model(spark, data_dir, model_dir).probabilities(
        ensure_min_partitions(load(spark, data_dir, "students"))
    )


def mnl_marginal_effects(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the average marginal effect of score on each alternative, using the supplied coefficients.

    Returns one row per alternative, averaged over all students with a score, using clamped probabilities.
    """
    return _load_model(spark, data_dir, model_dir).marginal_effects(
        load(spark, data_dir, "students")
    )


def mnl_predicted_choices(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Each scored student's likeliest first choices at the supplied coefficients.

    Up to k rows per student, numbered by ``choice_rank``, with unclamped probabilities.
    """
    return _load_model(spark, data_dir, model_dir).likeliest(
        load(spark, data_dir, "students"), k
    )


def mnl_calibration(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    band_width: int = 50,
) -> DataFrame:
    """Observed against predicted first choices by score band, to show where the coefficients fit badly.

    One row per band and alternative. Within a band, both columns have the same total.
    """
    return _load_model(spark, data_dir, model_dir).calibration(
        _counts_by_score(spark, data_dir), band_width
    )


def mnl_counterfactual_shares(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    pattern: str = OTHER_GROUP,
) -> DataFrame:
    """Predict choice shares after removing the alternatives that match ``pattern``.

    Returns one row per alternative, with its share before and after. Students are reallocated using the supplied
    coefficients; the model is not refitted.
    """
    return _load_model(spark, data_dir, model_dir).shares_after_closing(
        load(spark, data_dir, "students"), pattern
    )


def _counts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_choices(choosers(load(spark, data_dir, "students")), "score")


def _load_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> MultinomialModel:
    return MultinomialModel(
        load_coefficients(spark, model_dir)
        if model_dir
        else load(spark, data_dir, "mnl_coefs")
    )
