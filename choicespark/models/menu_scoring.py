"""Score long-format choice data with a conditional logit, where utility = intercept + g * quality.

A menu is a chooser's distinct rows with a finite quality. Missing intercepts default to 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr

from choicespark.functions.numeric import all_finite, clamp_probability, clamp_utility
from choicespark.models.spread_menus import softmax, split_by_length
from choicespark.operators.lookup import Lookup
from choicespark.session import run_concurrently
from choicespark.workspace import checkpoint, checkpoint_and_measure

# Maximum distinct alternatives in a batch of menus before it is split into smaller dense matrices.
_MAX_DENSE_ALTS = 512


def menu_probabilities(
    choice_sets: DataFrame, intercepts_df: DataFrame, g: float
) -> DataFrame:
    """Return each offer's clamped probability within its chooser's menu."""
    short_df, long_df = _compute_utilities(choice_sets, intercepts_df, g)
    scored_df = (
        _group_offers_by_chooser(short_df)
        .withColumn("top", array_max("utility"))
        .withColumn(
            "total",
            expr("aggregate(utility, 0D, (total, next) -> total + exp(next - top))"),
        )
        .selectExpr(
            "chooser_id",
            "top",
            "total",
            "inline(arrays_zip(alt, utility)) AS (alt, utility)",
        )
        .selectExpr("chooser_id", "alt", "exp(utility - top) / total AS p")
    )
    if long_df is not None:
        scored_df = scored_df.union(
            softmax(long_df, "chooser_id").select(*scored_df.columns)
        )
    return scored_df.withColumn("p", clamp_probability(col("p")))


def menu_marginal_effects(
    choice_sets: DataFrame, intercepts_df: DataFrame, g: float
) -> DataFrame:
    """Return the marginal effect of ``wrt_alt``'s quality on the probability of ``alt``, averaged over all menus.

    Each task pre-aggregates its menus with matrix products and emits only partial sums per pair of alternatives.
    For menus too long for one task, a salted join generates the pairs, each of which is a row of the result.
    """
    short_df, long_df = _compute_utilities(choice_sets, intercepts_df, g)
    schema = (
        "alt STRING, wrt_alt STRING, n_menus BIGINT, derivative DOUBLE, own_p DOUBLE"
    )
    terms_df = _group_offers_by_chooser(short_df).mapInArrow(_dense_products, schema)
    if long_df is not None:
        terms_df = terms_df.union(_sparse_products(softmax(long_df, "chooser_id")))
    sums_df, stats = checkpoint_and_measure(
        terms_df.groupBy("alt", "wrt_alt").agg(
            *(F.sum(name).alias(name) for name in ("n_menus", "derivative", "own_p"))
        ),
        # Each menu's probabilities sum to 1, so the grand total is the menu count.
        all_menus=expr("rint(sum(own_p))"),
    )
    return sums_df.select(
        "alt",
        "wrt_alt",
        "n_menus",
        (g * col("derivative") / stats["all_menus"]).alias("effect"),
    )


def _compute_utilities(
    choice_sets: DataFrame, intercepts_df: DataFrame, g: float
) -> tuple[DataFrame, DataFrame | None]:
    """Compute ``utility`` for all short-menu rows and for deduplicated long-menu offers, if any."""
    intercept_lookup, (short_df, long_df) = run_concurrently(
        choice_sets.sparkSession,
        [
            lambda: Lookup(intercepts_df.select("alt", "intercept"), "alt"),
            lambda: split_by_length(choice_sets.filter(all_finite("quality"))),
        ],
    )

    def with_utility(offers: DataFrame) -> DataFrame:
        utility = clamp_utility(expr("coalesce(intercept, 0)") + g * col("quality"))
        return intercept_lookup.attach(offers).select(
            "chooser_id", "alt", utility.alias("utility")
        )

    return with_utility(short_df), (
        None if long_df is None else checkpoint(with_utility(long_df).distinct())
    )


def _group_offers_by_chooser(offers: DataFrame) -> DataFrame:
    """Aggregate offers into ``alt`` and ``utility`` arrays per chooser, deduplicating before the shuffle."""
    menus_df = offers.groupBy("chooser_id").agg(
        expr("collect_set(struct(alt, utility)) AS offers")
    )
    return menus_df.select("chooser_id", "offers.alt", "offers.utility")


def _dense_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield co-occurrence counts and summed derivatives of p with respect to utility, per pair of alternatives."""
    for batch in batches:
        encoded_alts = pc.dictionary_encode(pc.list_flatten(batch["alt"]))
        if len(encoded_alts.dictionary) > _MAX_DENSE_ALTS and len(batch) > 1:
            yield from _dense_products(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
            continue
        offer_idx = (
            pc.list_parent_indices(batch["alt"]).to_numpy(),
            encoded_alts.indices.to_numpy(),
        )
        offer_mask = np.zeros((len(batch), len(encoded_alts.dictionary)))
        offer_mask[offer_idx] = 1
        utility = np.full(offer_mask.shape, -np.inf)
        utility[offer_idx] = pc.list_flatten(batch["utility"]).to_numpy()
        p = np.exp(utility - utility.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)

        pair_counts = offer_mask.T @ offer_mask
        derivative = -(p.T @ p)
        np.fill_diagonal(derivative, (p * (1 - p)).sum(axis=0))
        alt, wrt_alt = np.nonzero(pair_counts)
        yield pa.record_batch(
            {
                "alt": encoded_alts.dictionary.take(alt),
                "wrt_alt": encoded_alts.dictionary.take(wrt_alt),
                "n_menus": pair_counts[alt, wrt_alt].astype(np.int64),
                "derivative": derivative[alt, wrt_alt],
                "own_p": np.where(alt == wrt_alt, p.sum(axis=0)[alt], 0.0),
            }
        )


def _sparse_products(scored_df: DataFrame) -> DataFrame:
    offer_lookup = Lookup(
        scored_df.selectExpr("chooser_id", "alt AS wrt_alt", "p AS wrt_p"), "chooser_id"
    )
    return offer_lookup.attach(scored_df, "inner").selectExpr(
        "alt",
        "wrt_alt",
        "1L AS n_menus",
        "p * (int(alt = wrt_alt) - wrt_p) AS derivative",
        "if(alt = wrt_alt, p, 0) AS own_p",
    )
