"""Bounded-length menus, grouped by chooser and packed into blocks.

A single shuffle collects each chooser's distinct offers, with map-side deduplication. Each step of a fit is
then one shuffle-free pass over the blocks, with cost proportional to the number of offers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from choicespark.models.blocks import (
    DistributedBlocks,
    CombineFns,
    SparseColumns,
    add_scattered,
    to_dense,
)
from choicespark.models.resampling import weights
from choicespark.models.separation import feature_differences, largest_gains, log_sizes


class MenuBlock(NamedTuple):
    """Menus concatenated into flat arrays. ``alts`` indexes the block's ``labels``; ``gaps`` has one row per feature."""

    sizes: np.ndarray
    chooser_hashes: np.ndarray
    chosen_alts: np.ndarray
    alts: np.ndarray
    gaps: np.ndarray
    labels: pa.Array | np.ndarray

    def per_menu(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, np.cumsum(self.sizes) - self.sizes, axis=-1)

    def per_offer(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=-1)

    def softmax(self, utility: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each offer's probability and each menu's log-sum-exp of the utilities."""
        max_utility = self.per_menu(np.maximum, utility)
        exp_utility = np.exp(utility - self.per_offer(max_utility))
        exp_sum = self.per_menu(np.add, exp_utility)
        return exp_utility / self.per_offer(exp_sum), max_utility + np.log(exp_sum)

    def without(self, pattern: str) -> MenuBlock:
        is_open = np.array(
            [not re.search(pattern, label) for label in self.labels.to_pylist()],
            dtype=bool,
        )
        menu_mask = is_open[self.chosen_alts]
        offer_mask = is_open[self.alts] & self.per_offer(menu_mask)
        sizes = self.per_menu(np.add, offer_mask.astype(int))[menu_mask]
        menu_arrays = sizes, self.chooser_hashes[menu_mask], self.chosen_alts[menu_mask]
        return MenuBlock(
            *menu_arrays, self.alts[offer_mask], self.gaps[:, offer_mask], self.labels
        )


@dataclass(frozen=True)
class PackedMenus:
    """Short menus with exactly one chosen offer. See ``menus.Menus`` for a description of the aggregates."""

    blocks: DistributedBlocks
    closed: Sequence[str] = ()

    @classmethod
    def of(cls, offers: DataFrame, features: Sequence[str]) -> PackedMenus:
        fields = ("alt", "chosen", *features)
        menus = (
            offers.groupBy("chooser_id")
            .agg(collect_set(struct(*fields)).alias("offers"))
            .selectExpr(
                "xxhash64(chooser_id) AS hash",
                "size(offers) AS size",
                *(f"offers.{name}" for name in fields),
            )
            .filter("size(array_remove(chosen, 0)) = 1")
        )
        return cls(
            DistributedBlocks(
                menus, partial(_pack_menus, features), width=2 * len(fields)
            )
        )

    def without(self, pattern: str) -> PackedMenus:
        return replace(self, closed=(*self.closed, pattern))

    def census(self, draws: np.ndarray) -> Sequence | None:
        return self._total(partial(_weighted_menu_stats, draws))

    def slope_terms(self, draws: np.ndarray, slopes: np.ndarray) -> Sequence | None:
        return self._total(partial(_slope_terms, draws, slopes))

    def numbered(self, labels: Sequence[str]) -> PackedMenus:
        label_indices_bc = self.blocks.spark.sparkContext.broadcast(
            {label: index for index, label in enumerate(labels)}
        )

        def encode_labels(block: MenuBlock) -> MenuBlock:
            return block._replace(
                labels=np.array(
                    [
                        label_indices_bc.value[label]
                        for label in block.labels.to_pylist()
                    ]
                )
            )

        return PackedMenus(self.mapped(encode_labels))

    def terms(
        self, slopes: np.ndarray, intercepts: np.ndarray | None
    ) -> Sequence | None:
        if intercepts is None:
            return self._total(partial(_terms, slopes, None))
        intercepts_bc = self.blocks.spark.sparkContext.broadcast(intercepts)
        totals = self._total(
            partial(_terms, slopes, intercepts_bc),
            [np.add, np.add, np.add, add_scattered],
        )
        intercepts_bc.destroy()
        return totals and (*totals[:3], to_dense(totals[3]))

    def rivalry(
        self, slopes: np.ndarray, intercepts: np.ndarray
    ) -> PackedProbabilityOuterProduct:
        intercepts_bc = self.blocks.spark.sparkContext.broadcast(intercepts)

        def score_block(block: MenuBlock) -> tuple[np.ndarray, ...]:
            return (
                block.labels,
                block.sizes,
                block.alts,
                block.softmax(_relative_utilities(slopes, intercepts_bc, block))[0],
            )

        return PackedProbabilityOuterProduct(self.mapped(score_block))

    def log_sizes(self) -> Sequence | None:
        return self._total(lambda block: log_sizes(block.gaps))

    def largest_gains(
        self, directions: np.ndarray, scales: np.ndarray
    ) -> Sequence | None:
        return self._total(
            lambda block: largest_gains(directions, scales, block.gaps),
            [np.maximum] * len(directions),
        )

    def demand(self, g: float) -> DataFrame:
        return self.rows(
            partial(_block_demand, g), "alt STRING, chosen BIGINT, p DOUBLE"
        )

    def rows(
        self, unpack_fn: Callable[[MenuBlock], pa.RecordBatch], schema: str
    ) -> DataFrame:
        return self.blocks.rows(self._on_open_offers(unpack_fn), schema)

    def mapped(
        self, transform_fn: Callable[[MenuBlock], Sequence]
    ) -> DistributedBlocks:
        return self.blocks.mapped(self._on_open_offers(transform_fn))

    def _total(
        self,
        measure_fn: Callable[[MenuBlock], Sequence],
        combine_fns: CombineFns = None,
    ) -> tuple | None:
        return self.blocks.total(self._on_open_offers(measure_fn), combine_fns)

    def _on_open_offers(self, block_fn: Callable[[MenuBlock], object]) -> Callable:
        closed_patterns = self.closed

        def filter_and_apply(*arrays):
            block = MenuBlock(*arrays)
            for pattern in closed_patterns:
                block = block.without(pattern)
            return block_fn(block)

        return filter_and_apply


@dataclass(frozen=True)
class PackedProbabilityOuterProduct:
    """Matrix-free sum of the per-menu probability outer products. Only the probability vectors are stored."""

    blocks: DistributedBlocks

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product for each row of ``vectors`` in a single pass."""
        vectors_bc = self.blocks.spark.sparkContext.broadcast(vectors)
        totals = self.blocks.total(
            lambda *block: [_outer_product_matvec(vectors_bc.value, *block)],
            [add_scattered],
        )
        vectors_bc.destroy()
        return to_dense(*totals) if totals else np.zeros(vectors.shape)

    @staticmethod
    def times_fetched(blocks: Sequence[tuple], vectors: np.ndarray) -> np.ndarray:
        return to_dense(
            reduce(
                add_scattered,
                (_outer_product_matvec(vectors, *block) for block in blocks),
            )
        )


def _pack_menus(features: Sequence[str], menus: pa.Table) -> MenuBlock:
    sizes = menus["size"].to_numpy()
    encoded_alts = pc.list_flatten(menus["alt"]).combine_chunks().dictionary_encode()
    alts = encoded_alts.indices.to_numpy()
    is_chosen = pc.list_flatten(menus["chosen"]).to_numpy() == 1
    values = np.stack(
        [pc.list_flatten(menus[feature]).to_numpy() for feature in features]
    ).astype(float)
    diffs = feature_differences(values, np.repeat(values[:, is_chosen], sizes, axis=1))
    return MenuBlock(
        sizes,
        menus["hash"].to_numpy(),
        alts[is_chosen],
        alts,
        diffs,
        encoded_alts.dictionary,
    )


def _weighted_menu_stats(draws: np.ndarray, block: MenuBlock) -> np.ndarray:
    diff_sign_flags = block.per_menu(
        np.maximum, np.stack([block.gaps[0] < 0, block.gaps[0] > 0])
    )
    menu_stats = np.vstack([np.ones(len(block.sizes)), block.sizes, diff_sign_flags])
    return np.column_stack(
        [menu_stats @ weights(block.chooser_hashes, draw) for draw in draws]
    )


def _slope_terms(draws: np.ndarray, slopes: np.ndarray, block: MenuBlock) -> np.ndarray:
    diffs = block.gaps[0]
    totals = np.zeros((3, len(draws)))
    for slope in np.unique(slopes):
        p, losses = block.softmax(slope * diffs)
        means = block.per_menu(np.add, p * diffs)
        menu_terms = np.stack(
            [
                losses,
                means,
                block.per_menu(np.add, p * (diffs - block.per_offer(means)) ** 2),
            ]
        )
        for index in np.flatnonzero(slopes == slope):
            totals[:, index] = menu_terms @ weights(block.chooser_hashes, draws[index])
    return totals


def _block_demand(g: float, block: MenuBlock) -> pa.RecordBatch:
    p, _ = block.softmax(g * block.gaps[0])
    sum_by_label = partial(np.bincount, minlength=len(block.labels))
    columns = {
        "alt": block.labels,
        "chosen": sum_by_label(block.chosen_alts),
        "p": sum_by_label(block.alts, p).astype(float),
    }
    return pa.record_batch(columns).filter(sum_by_label(block.alts) > 0)


def _relative_utilities(
    slopes: np.ndarray, intercepts: Broadcast | None, block: MenuBlock
) -> np.ndarray:
    if intercepts is None:
        return slopes @ block.gaps
    block_intercepts = intercepts.value[block.labels]
    return slopes @ block.gaps + (
        block_intercepts[block.alts]
        - block.per_offer(block_intercepts[block.chosen_alts])
    )


def _terms(slopes: np.ndarray, intercepts: Broadcast | None, block: MenuBlock) -> tuple:
    p, losses = block.softmax(_relative_utilities(slopes, intercepts, block))
    means = block.per_menu(np.add, p * block.gaps)
    centred = block.gaps - block.per_offer(means)
    slope_terms = losses.sum(), means.sum(axis=1), (p * centred) @ centred.T
    if intercepts is None:
        return slope_terms
    label_terms = np.stack(
        [np.bincount(block.alts, row, len(block.labels)) for row in (p, *(p * centred))]
    )
    return *slope_terms, (len(intercepts.value), block.labels, label_terms)


def _outer_product_matvec(
    vectors: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    alts: np.ndarray,
    p: np.ndarray,
) -> SparseColumns:
    offsets = np.cumsum(sizes) - sizes
    alts = alts.astype(np.intp)
    products = vectors[:, labels].copy()
    for row in products:
        row[:] = np.bincount(
            alts,
            p * np.repeat(np.add.reduceat(p * row[alts], offsets), sizes),
            len(labels),
        )
    return vectors.shape[1], labels, products
