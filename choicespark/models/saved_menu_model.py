"""Conditional logit on quality, persisted to a directory so that new menus can be scored without refitting."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from choicespark.models.menu_intercepts import fit_with_intercepts
from choicespark.models.menu_scoring import menu_probabilities
from choicespark.models.menus import filter_valid_offers
from choicespark.models.report import report_fit
from choicespark.operators.lookup import Lookup
from choicespark.sources.tables import store

_TABLE = "clogit_model"


class MenuModel(NamedTuple):
    """Per-``alt`` intercepts and the quality slope ``g``, which is None if the fit has no optimum."""

    intercepts: DataFrame
    g: float | None

    @classmethod
    def train(cls, choice_sets: DataFrame, out_dir: str) -> MenuModel:
        """Fit and save the model, write its fit report, and return the model reloaded from ``out_dir``."""
        spark = choice_sets.sparkSession
        fit = fit_with_intercepts(choice_sets, ["quality"])
        store(
            fit.coefficients().selectExpr("alt", "intercept", "g_quality AS g"),
            out_dir,
            _TABLE,
        )
        report_fit(spark, out_dir, _TABLE, fit.solution)
        return cls.load(spark, out_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> MenuModel:
        model_df = spark.read.schema("alt STRING, intercept DOUBLE, g DOUBLE").parquet(
            f"{model_dir}/{_TABLE}.parquet"
        )
        return cls(model_df.drop("g"), model_df.agg(F.max("g")).first()[0])

    def score(self, choice_sets: DataFrame) -> DataFrame:
        """Return each offer with its ``intercept``, ``g`` and probability ``p``, all null if the model has no slope.

        ``trained`` flags the choosers whose menus would be included in a fit on these choice sets.
        """
        chosen_offers = filter_valid_offers(choice_sets, ["quality"]).filter(
            "chosen = 1"
        )
        training_flags = chosen_offers.groupBy("chooser_id").agg(
            expr("min(alt) = max(alt) AS trained")
        )
        scored_df = menu_probabilities(choice_sets, self.intercepts, self.g or 0.0)
        enriched_df = Lookup(self.intercepts, "alt").attach(
            Lookup(training_flags, "chooser_id").attach(scored_df)
        )
        columns = {
            "intercept": coalesce("intercept", lit(0.0)),
            "g": lit(self.g or 0.0),
            "p": col("p"),
        }
        masked_columns = (
            when(lit(self.g is not None), value).alias(name)
            for name, value in columns.items()
        )
        return enriched_df.select(
            "chooser_id", "alt", expr("trained IS TRUE AS trained"), *masked_columns
        )
