"""Find word pairs at edit distance 1: a single code point insertion, deletion or substitution.

Two distinct words are one edit apart if and only if their common prefix and suffix lengths sum to at least the
longer word's length minus one. Blocks of words are compared this way as padded code point matrices, one pair of
blocks (a *tile*) at a time, and each task emits only the matching pairs.

Blocks are subsets of *families*: groups of words that are identical outside one segment. An edit falls in one half
of the longer word, so creating a family for each half misses no pairs. A family larger than a block is split by
halving its segment again, which keeps the cost near-linear even if most words share a long prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from choicespark.llm.batches import find_group_starts, lengths_to_offsets, concat_ranges
from choicespark.llm.scratch import materialise
from choicespark.operators.lookup import Lookup

BLOCK_WORDS = 128

# Blocking key: the longer word's length, the segment [low, high), and a hash of everything outside the segment.
_FAMILY = ("length", "low", "high", "outside")
_CELLS_PER_STEP = 1 << 23
_PADDING = -1


def find_single_edit_pairs(
    words: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return all (``word``, ``near``) pairs one edit apart, in both orders. ``word`` must be unique and non-null."""
    candidates = words.selectExpr(
        "word", "explode(array(length(word), length(word) + 1)) AS length"
    ).filter("length > 0")
    members = _split_segments(candidates.selectExpr("*", "0 AS low", "length AS high"))
    leaf_dfs = []
    while True:
        oversized = Lookup(
            members.groupBy(*_FAMILY).count().filter(col("count") > block_words),
            *_FAMILY,
        )
        with_counts = oversized.attach(members)
        should_split = expr("count IS NOT NULL AND high - low > 1")
        leaf_dfs.append(with_counts.filter(~should_split))
        if oversized.table.filter(should_split).isEmpty():
            break
        members = materialise(_split_segments(with_counts.filter(should_split)))
    pairs = _tiles(reduce(DataFrame.union, leaf_dfs), block_words).mapInArrow(
        _compare_tiles, "a string, b string"
    )
    return pairs.selectExpr("stack(2, a, b, b, a) AS (word, near)")


def _split_segments(members: DataFrame) -> DataFrame:
    """Split each member's segment in two and assign the member to the family of each half."""
    halves_sql = "stack(2, low, int((low + high) div 2), int((low + high) div 2), high) AS (low, high)"
    outside_hash = expr("xxhash64(left(word, low), right(word, length - high))")
    return (
        members.selectExpr("word", "length", halves_sql)
        .filter("low < high")
        .withColumn("outside", outside_hash)
    )


def _tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Return a row per block pair in each family: the first block's ``longer`` words and the second's ``others``.

    A family has multiple blocks only if its segment is a single position, so the alphabet size bounds the block count.
    """
    blocks = members.withColumn(
        "n_blocks", expr(f"ceil(coalesce(count, 1) / {block_words})")
    )
    blocks = blocks.selectExpr(
        "*",
        "pmod(xxhash64(word), n_blocks) AS own",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )
    tiles = expr("explode(array_distinct(array(array(own, other), array(other, own))))")
    grouped = blocks.withColumn("tile", tiles).groupBy(*_FAMILY, "tile")
    return grouped.agg(
        expr(
            "collect_list(word) FILTER (WHERE own = tile[0] AND length(word) = length) AS longer"
        ),
        expr("collect_list(word) FILTER (WHERE own = tile[1]) AS others"),
    ).filter("size(longer) > 0 AND size(others) > int(tile[0] = tile[1])")


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stack tiles with the same word length and similar dimensions for vectorised comparison."""
    for batch in batches:
        length = batch["length"].to_numpy()
        rows, columns = (
            np.ceil(np.log2(batch[side].value_lengths().to_numpy()))
            for side in ("longer", "others")
        )
        order = np.lexsort((columns, rows, length))
        for bucket in np.split(
            order, find_group_starts(length[order], rows[order], columns[order])
        )[1:]:
            chunk_size = max(
                1,
                int(
                    _CELLS_PER_STEP
                    / 2 ** (rows[bucket[0]] + columns[bucket[0]])
                    / length[bucket[0]]
                ),
            )
            for start in range(0, len(bucket), chunk_size):
                yield from _compare_stack(
                    batch.take(bucket[start : start + chunk_size])
                )


def _compare_stack(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    length = tiles["length"][0].as_py()
    low, high = (tiles[name].to_numpy()[:, None, None] for name in ("low", "high"))
    longer = _WordBlocks(tiles["longer"], length)
    others = _WordBlocks(tiles["others"], length)
    chunk_size = max(1, _CELLS_PER_STEP // others.forwards.size)
    for start in range(0, longer.places.shape[1], chunk_size):
        rows = slice(start, start + chunk_size)
        prefix = (longer.forwards[:, rows, None] != others.forwards[:, None]).argmax(
            axis=3
        )
        suffix = (longer.backwards[:, rows, None] != others.backwards[:, None]).argmax(
            axis=3
        )
        # To avoid duplicates, emit a pair only from the family whose segment contains its first mismatch.
        tile, row, column = np.nonzero(
            (prefix + suffix >= length - 1) & (low <= prefix) & (prefix < high)
        )
        edit_pos = prefix[tile, row, column]
        row = row + start
        a = longer.places[tile, row]
        b = others.places[tile, column]
        is_shorter = others.forwards[tile, column, -1] == _PADDING
        emit_mask = (
            (a >= 0)
            & (b >= 0)
            & (
                is_shorter
                | (
                    longer.forwards[tile, row, edit_pos]
                    < others.forwards[tile, column, edit_pos]
                )
            )
        )
        yield pa.record_batch(
            {"a": longer.words.take(a[emit_mask]), "b": others.words.take(b[emit_mask])}
        )


class _WordBlocks:
    """Word lists as code point arrays indexed by (block, word, position), stored ``forwards`` and ``backwards``.

    ``places`` maps (block, word) to an index into ``words``, and is negative for padding.
    """

    def __init__(self, word_lists: pa.ListArray, length: int):
        self.words = word_lists.flatten()
        sizes = word_lists.value_lengths().to_numpy()
        slots = np.arange(sizes.max())
        self.places = np.where(
            slots < sizes[:, None], lengths_to_offsets(sizes)[:-1, None] + slots, -1
        )

        lengths = pc.utf8_length(self.words).to_numpy()
        code_points = np.frombuffer(
            "".join(self.words.to_pylist()).encode("utf-32-le"), np.int32
        )
        word_idx = np.repeat(np.arange(len(lengths)), lengths)
        position = concat_ranges(np.zeros_like(lengths), lengths)
        matrices = np.full((2, len(lengths) + 1, length), _PADDING, np.int32)
        matrices[0, word_idx, position] = matrices[
            1, word_idx, lengths[word_idx] - 1 - position
        ] = code_points
        self.forwards, self.backwards = matrices[:, self.places]
