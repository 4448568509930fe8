"""Find near-duplicates in dense candidate clusters: many similar texts, such as form letters, that mostly do not match.

In such a cluster nearly every pair shares an LSH band and no single-shingle filter separates them, so pairs are never
materialised as rows. Each cluster is split into blocks of bounded size. A task takes two blocks (a *tile*), runs the
band check, the Bayesian test and the exact Jaccard check as matrix operations, and returns at most one edge per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, greatest, lit, max_by, size, struct

from choicespark.llm.minhash import SimilarityConfig
from choicespark.operators.lookup import Lookup

# Approximate limits on the sets and shingles per block. The shingle limit may be exceeded by one whole set.
BLOCK_SETS = 1024
_BLOCK_SHINGLES = 1 << 19
# Matrices are processed in slices of this many cells so that they fit in the CPU cache.
_STEP_CELLS = 1 << 16


def link_candidate_clusters(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return group edges (``a``, ``b``) with the same connectivity as all matching pairs within each cluster.

    ``members`` contains document profiles, each with its cluster id ``crowd`` and its already known ``group``.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    return (
        _tiles(members)
        .groupBy("crowd", "low", "high")
        .applyInArrow(link_tile, "a long, b long")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every tile (``low``, ``high``) that uses that block.

    A cluster's largest group gets its own blocks, with negative ids. These need not be compared with each other, so
    a huge group of duplicates with a few outliers has linear cost.
    """
    load = greatest(size("shingles"), lit(_BLOCK_SHINGLES // BLOCK_SETS))
    group_loads = members.groupBy("crowd", "group").agg(F.sum(load).alias("load"))
    block_counts = group_loads.groupBy("crowd").agg(
        max_by("group", struct("load", "group")).alias("largest"),
        ceil(F.max("load") / _BLOCK_SHINGLES).alias("n_inner"),
        ceil((F.sum("load") - F.max("load")) / _BLOCK_SHINGLES).alias("n_outer"),
    )
    with_counts = Lookup(block_counts.filter("n_outer > 0"), "crowd").attach(
        members, "inner"
    )
    block_sql = "if(`group` = largest, -1 - pmod(xxhash64(doc_id), n_inner), pmod(xxhash64(doc_id), n_outer))"
    with_block = with_counts.withColumn("block", expr(block_sql))
    replicated = with_block.withColumn(
        "other", expr("explode(sequence(if(block < 0, 0, -n_inner), n_outer - 1))")
    )
    tile_keys = (
        "crowd",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    return replicated.selectExpr(
        *tile_keys, "block", "`group`", "buckets", "signature", "shingles"
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    sides = [
        tile.filter(tile["block"].to_numpy() == tile[block_col].to_numpy())
        for block_col in ("low", "high")
    ]
    groups = [side["group"].to_numpy() for side in sides]
    rows = columns = np.empty(0, np.int64)
    if all(map(len, sides)):
        rows, columns = np.nonzero(
            _candidate_pair_mask(*sides, tile["low"][0] == tile["high"][0], similarity)
        )
    if len(rows):
        sets, (numerator, denominator) = [
            side["shingles"].combine_chunks() for side in sides
        ], similarity.ratio
        left_sizes, right_sizes = (
            shingles.value_lengths().to_numpy().astype(np.int64) for shingles in sets
        )
        is_match = (numerator + denominator) * _count_common_shingles(
            *sets, rows, columns
        ) >= numerator * (left_sizes[rows] + right_sizes[columns])
        rows, columns = rows[is_match], columns[is_match]
    group_ids, nodes = np.unique(np.concatenate(groups), return_inverse=True)
    roots = _find_component_roots(
        len(group_ids), nodes[rows], nodes[len(groups[0]) + columns]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(group_ids)))
    return pa.table({"a": group_ids[non_roots], "b": group_ids[roots[non_roots]]})


def _candidate_pair_mask(
    left: pa.Table, right: pa.Table, same_block: bool, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a boolean matrix of the pairs from different groups that share an LSH band and pass the Bayesian test."""

    def to_matrices(name: str) -> list[np.ndarray]:
        return [
            side[name].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
            for side in (left, right)
        ]

    (left_buckets, right_buckets), (left_signatures, right_signatures) = to_matrices(
        "buckets"
    ), to_matrices("signature")
    mask = (np.less if same_block else np.not_equal).outer(
        left["group"].to_numpy(), right["group"].to_numpy()
    )
    bands = np.ascontiguousarray(right_buckets.T)
    step = max(1, _STEP_CELLS // len(right))
    for start in range(0, len(left), step):
        rows = slice(start, start + step)
        shares_band = (left_buckets[rows].T[:, :, None] == bands[:, None, :]).any(
            axis=0
        )
        mask[rows] = similarity.plausible_pairs(
            left_signatures[rows], right_signatures, mask[rows] & shares_band
        )
    return mask


def _count_common_shingles(
    left: pa.ListArray, right: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the shingles each pair has in common, using bitsets over the shingles that occur on both sides."""
    sides = []
    for sets, pair_indices in ((left, rows), (right, columns)):
        set_indices = sets.value_parent_indices().to_numpy()
        is_candidate = np.bincount(pair_indices, minlength=len(sets))[set_indices] > 0
        sides.append(
            (set_indices[is_candidate], sets.flatten().to_numpy()[is_candidate])
        )
    shingles, codes = np.unique(
        np.concatenate([values for _, values in sides]), return_inverse=True
    )
    codes = np.split(codes, [len(sides[0][0])])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(shingles)) for side in codes)
    )
    bit_positions = np.cumsum(is_shared) - 1
    n_words = is_shared.sum() // 64 + 1

    bitsets = [np.zeros((len(sets), n_words), np.uint64) for sets in (left, right)]
    for bits, (set_indices, _), side in zip(bitsets, sides, codes):
        word, bit = np.divmod(bit_positions[side[is_shared[side]]], 64)
        np.bitwise_or.at(
            bits,
            (set_indices[is_shared[side]], word),
            np.uint64(1) << bit.astype(np.uint64),
        )
    step = max(1, _STEP_CELLS // n_words)
    batches = (slice(start, start + step) for start in range(0, len(rows), step))
    intersections = (
        bitsets[0][rows[batch]] & bitsets[1][columns[batch]] for batch in batches
    )
    return np.concatenate(
        [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in intersections]
    )


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using root hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots
