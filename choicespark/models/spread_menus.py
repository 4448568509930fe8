"""Menus (choice sets) of any length, stored as one row per offer and distributed across the cluster.

No menu is collected into a single task: every per-menu sum uses partial aggregation and a salted join.
This requires shuffles on every pass, so it is used only for menus that are too long to collect into one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    inline,
    posexplode,
    struct,
    xxhash64,
)

from choicespark.functions.numeric import constant
from choicespark.models.blocks import to_dense
from choicespark.models.resampling import weights
from choicespark.models.separation import MAX_FEATURE_DIFFERENCE
from choicespark.operators.lookup import Lookup
from choicespark.workspace import checkpoint

# Menus with more offers than this are never collected into a single row.
LONG_MENU = 1_000


def split_by_length(offers: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split offers into short-menu and long-menu rows. The second result is None if there are no long menus."""
    long_menus = (
        offers.groupBy("chooser_id")
        .count()
        .filter(F.col("count") > LONG_MENU)
        .select("chooser_id")
    )
    if long_menus.isEmpty():
        return offers, None
    long_menu_lookup = Lookup(long_menus, "chooser_id")
    return long_menu_lookup.attach(offers, "left_anti"), long_menu_lookup.attach(
        offers, "left_semi"
    )


def softmax(offers: DataFrame, *menu_key: str) -> DataFrame:
    """Add each offer's probability ``p`` and its menu's ``normaliser``, the log-sum-exp of ``utility``."""
    max_utilities = Lookup(
        offers.groupBy(*menu_key).agg(F.max("utility").alias("top")), *menu_key
    )
    totals = (
        max_utilities.attach(offers)
        .groupBy(*menu_key, "top")
        .agg(F.expr("sum(exp(utility - top)) AS total"))
    )
    with_totals = Lookup(totals, *menu_key).attach(offers)
    return with_totals.selectExpr(
        *offers.columns,
        "exp(utility - top) / total AS p",
        "top + ln(total) AS normaliser",
    )


@dataclass(frozen=True)
class DistributedMenus:
    """Offers whose ``features`` hold differences from the chosen offer. See ``menus.Menus`` for the aggregates.

    In ``terms``, each menu is weighted by ``n``, the number of choosers who share it.
    """

    offers: DataFrame
    features: Sequence[str]

    @classmethod
    def of(cls, offers: DataFrame, features: Sequence[str]) -> DistributedMenus:
        """Build from deduplicated offers, keeping only menus with exactly one chosen offer."""
        deduplicated = offers.select(
            "chooser_id", "alt", "chosen", *features
        ).distinct()
        choices = deduplicated.filter("chosen = 1").groupBy("chooser_id")
        choices = choices.agg(
            count("*").alias("n"), F.max(struct(*features)).alias("picked")
        ).filter("n = 1")
        return cls.relative_to_picked(
            Lookup(choices, "chooser_id").attach(deduplicated, "inner"), features
        )

    @classmethod
    def relative_to_picked(
        cls, offers: DataFrame, features: Sequence[str]
    ) -> DistributedMenus:
        """Build from offers with a chooser count ``n`` and a ``picked`` struct of their choices' mean features."""
        half_diffs = {name: f"({name} / 2 - picked.{name} / 2)" for name in features}
        max_abs = f"greatest({MAX_FEATURE_DIFFERENCE / 2}D, {', '.join(f'abs{expr}' for expr in half_diffs.values())})"
        diffs = {
            name: F.expr(f"{expr} * ({MAX_FEATURE_DIFFERENCE}D / {max_abs})")
            for name, expr in half_diffs.items()
        }
        return cls(checkpoint(offers.withColumns(diffs).drop("picked")), features)

    def without(self, pattern: str) -> DistributedMenus:
        remaining_offers = self.offers.filter(~F.col("alt").rlike(pattern))
        remaining_choosers = Lookup(
            remaining_offers.filter("chosen = 1").select("chooser_id"), "chooser_id"
        )
        return replace(
            self,
            offers=checkpoint(remaining_choosers.attach(remaining_offers, "left_semi")),
        )

    def census(self, draws: np.ndarray) -> np.ndarray:
        diff_col = self.features[0]
        stats_sql = f"array(1D, count(*), int(bool_or({diff_col} < 0)), int(bool_or({diff_col} > 0))) AS figures"
        per_menu = self.offers.groupBy("chooser_id").agg(F.expr(stats_sql))
        draw_col = explode(constant(draws.tolist(), "array<bigint>"))
        return _weighted_totals(per_menu.withColumn("draw", draw_col), draws, 4)

    def slope_terms(self, draws: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        draw_slopes = [
            {"draw": draw, "slope": slope}
            for draw, slope in zip(draws.tolist(), slopes.tolist())
        ]
        offers = self.offers.select(
            "*",
            inline(constant(draw_slopes, "array<struct<draw bigint, slope double>>")),
        )
        offers = offers.withColumn("utility", F.col("slope") * F.col(self.features[0]))
        return _weighted_totals(
            compute_menu_moments(offers, self.features[:1], "chooser_id", "draw"),
            draws,
            3,
        )

    def numbered(self, labels: Sequence[str]) -> DistributedMenus:
        indices = self.offers.sparkSession.createDataFrame(
            pa.table({"alt": labels, "number": range(len(labels))})
        )
        indexed = (
            Lookup(indices, "alt")
            .attach(self.offers)
            .drop("alt")
            .withColumnRenamed("number", "alt")
        )
        return replace(self, offers=checkpoint(indexed))

    def terms(self, slopes: np.ndarray, intercepts: np.ndarray | None) -> tuple:
        if intercepts is None:
            offers = self.offers.withColumn("utility", self.utility(slopes))
            return self._slope_sums(
                compute_menu_moments(offers, self.features, "chooser_id", "n")
            )
        partial_loss, gradient, hessian, per_alt = self.intercept_terms(
            slopes, self._by_number(intercepts)
        )
        alt_indices, chosen_counts, *sparse_sums = (
            column.to_numpy() for column in per_alt.toArrow()
        )
        sums = to_dense((len(intercepts), alt_indices, np.array(sparse_sums)))
        return (
            partial_loss - intercepts[alt_indices] @ chosen_counts,
            gradient,
            hessian,
            sums,
        )

    def intercept_terms(self, slopes: np.ndarray, intercepts: DataFrame) -> tuple:
        """Compute ``terms`` for a DataFrame of intercepts, without subtracting the chosen intercepts from the loss.

        The per-``alt`` sums remain a DataFrame: ``chosen`` and ``expected`` counts, and a derivative per feature name.
        """
        offers = self._with_intercepts(slopes, intercepts)
        per_menu = Lookup(
            compute_menu_moments(offers, self.features, "chooser_id", "n"),
            "chooser_id",
            "n",
        )
        factors = {"expected": "1"} | {
            name: f"{name} - figures[{1 + i}]" for i, name in enumerate(self.features)
        }
        aggs = (
            F.expr(f"sum(exp(utility - figures[0]) * ({factor})) AS {name}")
            for name, factor in factors.items()
        )
        per_alt = (
            per_menu.attach(offers)
            .groupBy("alt")
            .agg(F.sum("chosen").alias("chosen"), *aggs)
        )
        return *self._slope_sums(per_menu.table), per_alt

    def rivalry(
        self, slopes: np.ndarray, intercepts: np.ndarray
    ) -> DistributedProbabilityOuterProduct:
        predictions = softmax(
            self._with_intercepts(slopes, self._by_number(intercepts)), "chooser_id"
        )
        return DistributedProbabilityOuterProduct(
            checkpoint(predictions.select("chooser_id", "alt", "p"))
        )

    def log_sizes(self) -> np.ndarray:
        exprs = [
            template.format(name)
            for template in ("ln(abs({}))", "int({} != 0)")
            for name in self.features
        ]
        return sum_expressions(self.offers, exprs).reshape(2, -1)

    def largest_gains(
        self, directions: np.ndarray, scales: np.ndarray
    ) -> Sequence[float]:
        ratios = ", ".join(
            f"abs({name}) / {scale!r}D"
            for name, scale in zip(self.features, scales.tolist())
        )
        gains = (
            f"greatest(0D, max(({self._times(direction)}) / greatest(1D, {ratios})))"
            for direction in directions
        )
        return self.offers.selectExpr(*gains).first()

    def demand(self, g: float) -> DataFrame:
        return self.probabilities(np.array([g])).select("alt", "chosen", "p")

    def probabilities(self, slopes: np.ndarray) -> DataFrame:
        """Return the offers with their choice probability ``p``."""
        return softmax(
            self.offers.withColumn("utility", self.utility(slopes)), "chooser_id"
        )

    def utility(self, slopes: np.ndarray) -> Column:
        return F.expr(self._times(slopes))

    def _with_intercepts(self, slopes: np.ndarray, intercepts: DataFrame) -> DataFrame:
        offers = Lookup(intercepts, "alt").attach(self.offers)
        return offers.withColumn("utility", self.utility(slopes) + F.col("intercept"))

    def _by_number(self, intercepts: np.ndarray) -> DataFrame:
        intercept_table = pa.table(
            {"alt": range(len(intercepts)), "intercept": intercepts}
        )
        return self.offers.sparkSession.createDataFrame(intercept_table)

    def _slope_sums(self, per_menu: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
        n_features = len(self.features)
        sums = sum_expressions(
            per_menu,
            [
                f"n * figures[{index}]"
                for index in range(1 + n_features + n_features**2)
            ],
        )
        return (
            sums[0],
            sums[1 : 1 + n_features],
            sums[1 + n_features :].reshape(n_features, n_features),
        )

    def _times(self, slopes: np.ndarray) -> str:
        return " + ".join(
            f"{slope!r}D * {name}"
            for slope, name in zip(slopes.tolist(), self.features)
        )


@dataclass(frozen=True)
class DistributedProbabilityOuterProduct:
    """Sum of the per-menu probability outer products, represented implicitly by the probabilities ``p``."""

    offers: DataFrame

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply by each row of ``vectors``: take its weighted mean per menu, then sum ``p * mean`` per ``alt``."""
        entries = pa.table({"alt": range(vectors.shape[1]), "entries": list(vectors.T)})
        offers = Lookup(
            self.offers.sparkSession.createDataFrame(entries), "alt"
        ).attach(self.offers)
        per_vector = offers.select(
            "chooser_id", "p", posexplode("entries").alias("vector", "entry")
        )
        means = Lookup(
            per_vector.groupBy("chooser_id", "vector").agg(
                F.expr("sum(p * entry) AS mean")
            ),
            "chooser_id",
        )
        vector, alt, sums = (
            means.attach(self.offers)
            .groupBy("vector", "alt")
            .agg(F.expr("sum(p * mean)"))
            .toArrow()
        )
        products = np.zeros(vectors.shape)
        products[vector.to_numpy(), alt.to_numpy()] = sums.to_numpy()
        return products


def compute_menu_moments(
    offers: DataFrame, features: Sequence[str], *menu_key: str
) -> DataFrame:
    """Compute each menu's ``figures`` array: the log-sum-exp of ``utility``, then feature means and covariances.

    Moments are centered on the highest-utility offer to avoid overflow and catastrophic cancellation.
    """
    top_offers = Lookup(
        offers.groupBy(*menu_key).agg(F.max(struct("utility", *features)).alias("top")),
        *menu_key,
    )

    def mean_sql(*names: str) -> str:
        factors = "".join(f" * ({name} - top.{name})" for name in names)
        return f"sum(exp(utility - top.utility){factors}) / sum(exp(utility - top.utility))"

    moment_exprs = [
        "max(top.utility) + ln(sum(exp(utility - top.utility)))",
        *(f"max(top.{name}) + {mean_sql(name)}" for name in features),
        *(
            f"{mean_sql(row, col)} - ({mean_sql(row)}) * ({mean_sql(col)})"
            for row in features
            for col in features
        ),
    ]
    return (
        top_offers.attach(offers)
        .groupBy(*menu_key)
        .agg(F.expr(f"array({', '.join(moment_exprs)}) AS figures"))
    )


def sum_expressions(df: DataFrame, exprs: Sequence[str]) -> np.ndarray:
    """Sum each SQL expression over all rows."""
    return np.array(
        df.selectExpr(*(f"coalesce(sum(double({expr})), 0)" for expr in exprs)).first()
    )


def _weighted_totals(
    per_menu: DataFrame, draws: np.ndarray, n_stats: int
) -> np.ndarray:
    """Compute the bootstrap-weighted sum of ``figures`` over (chooser, draw) rows, with one column per draw."""
    weight = arrow_udf(_bootstrap_weights, "double")(xxhash64("chooser_id"), "draw")
    sums = (F.expr(f"sum(weight * figures[{index}])") for index in range(n_stats))
    totals = {
        draw: row
        for draw, *row in per_menu.withColumn("weight", weight)
        .groupBy("draw")
        .agg(*sums)
        .collect()
    }
    return np.array([totals.get(draw, [0.0] * n_stats) for draw in draws.tolist()]).T


def _bootstrap_weights(chooser_hashes: pa.Array, draws: pa.Array) -> pa.Array:
    chooser_hashes = chooser_hashes.to_numpy()
    draws = draws.to_numpy()
    result = np.empty(len(draws))
    for draw in np.unique(draws):
        result[draws == draw] = weights(chooser_hashes[draws == draw], draw)
    return pa.array(result)
