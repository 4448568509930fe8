"""Exact-likelihood conditional logit, supporting any number of chosen offers per menu (choice set).

With m offers chosen, the likelihood is their exp(g * total quality) normalised over all subsets of m offers.
The sum over subsets is an elementary symmetric polynomial, computed recursively one offer at a time (Gail, Lubin and
Rubinstein, 1981), so a menu of n offers costs O(n * m) and subsets are never enumerated.

*Subset sums* are arrays whose first axis holds three statistics over all subsets of a given size: the log of their
summed weights, and the weighted mean and variance of their total quality. These are the loss and its first two
derivatives. Subset sums of disjoint sets of offers combine by convolution, so a menu too large for one task is split
into chunks and tree-reduced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, sort_array, struct

from choicespark.models.blocks import FAN_IN, DistributedBlocks
from choicespark.models.menus import filter_valid_offers
from choicespark.models.newton import Evaluation, Solution, minimize
from choicespark.models.separation import MAX_FEATURE_DIFFERENCE
from choicespark.models.spread_menus import LONG_MENU, split_by_length, sum_expressions
from choicespark.operators.lookup import Lookup
from choicespark.workspace import checkpoint


class ExactFit(NamedTuple):
    """A fitted slope, with counts of the menus used, their offers, and the menus with multiple chosen offers."""

    solution: Solution
    n_choosers: int
    n_rows: int
    n_multiple: int


def fit_exact(choice_sets: DataFrame, feature: str = "quality") -> ExactFit:
    """Fit the maximum-likelihood slope for a feature, using all menus with at least one chosen offer.

    The estimate is finite if and only if some chooser rejects a lower value than one they chose, and some chooser
    rejects a higher one.
    """
    offers = filter_valid_offers(choice_sets, [feature]).select(
        "chooser_id", "alt", "chosen", col(feature).alias("value")
    )
    short_df, long_df = split_by_length(offers)
    parts = [_PackedMenus(short_df)] + (
        [] if long_df is None else [_ChunkedMenus(long_df)]
    )
    *counts, n_rejected_lower, n_rejected_higher = map(
        int, sum(part.census for part in parts)
    )

    def evaluate(point: np.ndarray) -> Evaluation:
        sums = sum(part.terms(point.item()) for part in parts)
        return Evaluation(sums[0], sums[1:2], sums[2:, None])

    return ExactFit(
        (
            minimize(evaluate, np.zeros(1))
            if n_rejected_lower and n_rejected_higher
            else Solution()
        ),
        *counts,
    )


class _PackedMenus:
    """Short menus, grouped by chooser once and packed into blocks so that each pass is only a scan."""

    def __init__(self, offers: DataFrame):
        menus_df = offers.groupBy("chooser_id").agg(
            collect_set(struct("alt", "chosen", "value")).alias("offers")
        )
        sized_df = menus_df.selectExpr(
            "size(offers) AS size", "offers.chosen", "offers.value"
        )
        self._blocks = DistributedBlocks(
            sized_df.filter("array_contains(chosen, 1)"), _pack, width=6
        )
        self.census = np.array(
            self._blocks.total(lambda census, *_: census) or np.zeros(5)
        )

    def terms(self, g: float) -> np.ndarray:
        return np.array(self._blocks.total(partial(_block_terms, g)) or np.zeros(3))


class _ChunkedMenus:
    """Long menus, hashed into chunks of about ``LONG_MENU`` offers and centred on the mean of the picked offers."""

    def __init__(self, offers: DataFrame):
        distinct_df = checkpoint(offers.distinct())
        use_complement = "2 * sum(chosen) > count(*)"
        chosen_sql, rejected_sql = (
            f"(value) FILTER (WHERE chosen = {label})" for label in (1, 0)
        )
        agg_exprs = {
            "n": "count(*)",
            "m": "sum(chosen)",
            "passes_lower": f"min{rejected_sql} < max{chosen_sql}",
            "passes_higher": f"max{rejected_sql} > min{chosen_sql}",
            "sign": f"if({use_complement}, -1, 1)",
            "centre": f"if({use_complement}, avg{rejected_sql}, avg{chosen_sql})",
        }
        stats_df = distinct_df.groupBy("chooser_id").agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )
        menu_lookup = Lookup(stats_df.filter("m > 0"), "chooser_id")
        self.census = sum_expressions(
            menu_lookup.table, ["1", "n", "m > 1", "passes_lower", "passes_higher"]
        )

        chunked_df = menu_lookup.attach(distinct_df, "inner").selectExpr(
            "chooser_id",
            f"pmod(xxhash64(alt), ceil(n / {LONG_MENU})) AS piece",
            "least(m, n - m) AS picks",
            f"greatest(least(sign * (value - centre), {MAX_FEATURE_DIFFERENCE}D), -{MAX_FEATURE_DIFFERENCE}D) AS gap",
        )
        by_chunk = chunked_df.filter("picks > 0").groupBy(
            "chooser_id", "piece", "picks"
        )
        self._pieces = checkpoint(
            by_chunk.agg(sort_array(collect_list("gap")).alias("gaps"))
        )
        self._most_pieces = math.ceil(
            (menu_lookup.table.agg(F.max("n")).first()[0] or 0) / LONG_MENU
        )

    def terms(self, g: float) -> np.ndarray:
        schema = "chooser_id LONG, piece LONG, picks LONG, sums ARRAY<ARRAY<DOUBLE>>"
        sums_df = self._pieces.mapInArrow(partial(_chunk_subset_sums, g), schema)
        n_chunks = self._most_pieces
        while n_chunks > 1:
            n_chunks = math.ceil(n_chunks / FAN_IN)
            by_chunk = sums_df.withColumn("piece", col("piece") % n_chunks).groupBy(
                "chooser_id", "piece"
            )
            sums_df = by_chunk.applyInArrow(_convolve_chunks, schema)
        return sum_expressions(
            sums_df, [f"element_at(sums[{stat_index}], -1)" for stat_index in range(3)]
        )


def _pack(menus: pa.Table) -> tuple[np.ndarray, ...]:
    """Pack menus into arrays, preceded by their summary counts.

    Menus are sorted by number of picks, then by descending length, and their offers by descending value.
    If most of a menu is chosen, the complement is picked with negated values, giving the same loss in fewer steps.
    """
    sizes = menus["size"].to_numpy()
    offsets = np.cumsum(sizes) - sizes
    menu_index = np.repeat(np.arange(len(sizes)), sizes)
    chosen, values = (
        pc.list_flatten(menus["chosen"]).to_numpy() == 1,
        pc.list_flatten(menus["value"]).to_numpy(),
    )
    m = np.bincount(menu_index[chosen])

    def count_rejected_lower(values: np.ndarray) -> int:
        max_chosen = np.maximum.reduceat(np.where(chosen, values, -np.inf), offsets)
        return np.count_nonzero(~chosen & (values < max_chosen[menu_index]))

    counts = np.array(
        [
            len(sizes),
            sizes.sum(),
            np.count_nonzero(m > 1),
            count_rejected_lower(values),
            count_rejected_lower(-values),
        ]
    )
    picks = np.minimum(m, sizes - m)
    use_complement = (2 * m > sizes)[menu_index]
    values, picked = np.where(use_complement, -values, values), chosen ^ use_complement
    menu_order = np.lexsort((-sizes, picks))
    offer_order = np.lexsort((-values, np.argsort(menu_order)[menu_index]))
    return (
        counts,
        sizes[menu_order],
        picks[menu_order],
        values[offer_order],
        picked[offer_order],
    )


def _block_terms(
    g: float,
    census: np.ndarray,
    sizes: np.ndarray,
    picks: np.ndarray,
    values: np.ndarray,
    picked: np.ndarray,
) -> np.ndarray:
    total = np.zeros(3)
    picks_per_offer = np.repeat(picks, sizes)
    for m in np.unique(picks[picks > 0]):
        mask = picks_per_offer == m
        baselines = values[mask & picked].reshape(-1, m)
        total += _subset_sums(g, sizes[picks == m], values[mask], baselines)[
            :, :, m
        ].sum(axis=1)
    return total


def _subset_sums(
    g: float, sizes: np.ndarray, values: np.ndarray, baselines: np.ndarray
) -> np.ndarray:
    """Compute subset sums by menu and subset size, for menus concatenated in ``values`` by descending length.

    A subset's k-th offer is measured relative to the menu's k-th baseline. With the picked offers as baselines, the
    picked subset sums to exactly 0, and an extreme outlier shared by all likely subsets causes no loss of precision.
    """
    offsets = np.cumsum(sizes) - sizes
    picks = baselines.shape[1]
    sums = _empty_subset_sums(len(sizes), picks + 1)
    sums[0, :, 0] = 0
    for position, n_menus in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        max_size = min(position + 1, picks)
        half_diffs = (
            values[offsets[:n_menus] + position, None] / 2
            - baselines[:n_menus, :max_size] / 2
        )
        diffs = 2 * half_diffs.clip(
            -MAX_FEATURE_DIFFERENCE / 2, MAX_FEATURE_DIFFERENCE / 2
        )
        log_weight, mean, variance = sums[:, :n_menus, :max_size]
        _accumulate_subset_sums(
            sums[:, :n_menus, 1 : max_size + 1],
            log_weight + g * diffs,
            mean + diffs,
            variance,
        )
    return sums


def _empty_subset_sums(*shape: int) -> np.ndarray:
    return np.stack([np.full(shape, -np.inf), np.zeros(shape), np.zeros(shape)])


def _accumulate_subset_sums(
    sums: np.ndarray, log_weight: np.ndarray, mean: np.ndarray, variance: np.ndarray
) -> None:
    """Merge additional subsets into ``sums`` in place, avoiding overflow and catastrophic cancellation."""
    is_larger = log_weight > sums[0]
    ratio = np.exp(-np.abs(log_weight - sums[0]))
    old_weight = np.where(is_larger, ratio, 1) / (1 + ratio)
    new_weight = np.where(is_larger, 1, ratio) / (1 + ratio)
    sums[2] = (
        old_weight * sums[2]
        + new_weight * variance
        + old_weight * new_weight * (mean - sums[1]) ** 2
    )
    sums[1] = old_weight * sums[1] + new_weight * mean
    sums[0] = np.maximum(sums[0], log_weight) + np.log1p(ratio)


def _chunk_subset_sums(
    g: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            diffs = batch["gaps"][row].values.to_numpy()
            picks = batch["picks"][row].as_py()
            sums = _subset_sums(
                g, np.array([len(diffs)]), diffs, np.zeros((1, min(picks, len(diffs))))
            )
            yield batch.slice(row, 1).drop_columns("gaps").append_column(
                "sums", pa.array([list(sums[:, 0])])
            )


def _convolve_chunks(pieces: pa.Table) -> pa.Table:
    picks = pieces["picks"][0].as_py()

    def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = _empty_subset_sums(min(left.shape[1] + right.shape[1] - 1, picks + 1))
        for size, stats in enumerate(right.T):
            target = product[:, size : size + left.shape[1]]
            _accumulate_subset_sums(
                target, *(left[:, : target.shape[1]] + stats[:, None])
            )
        return product

    product = reduce(convolve, (np.array(sums.as_py()) for sums in pieces["sums"]))
    return (
        pieces.slice(0, 1)
        .drop_columns("sums")
        .append_column("sums", pa.array([list(product)]))
    )
