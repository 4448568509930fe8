"""Recompression (Jeż, 2015) of a word sequence, with symbol IDs that are consistent across tasks.

Each step either compresses every run of equal symbols into one symbol, or partitions the alphabet into left and
right symbols and compresses every left-right pair into one. A new symbol's ID is a hash of the symbols it replaces,
and its side is a hash of its ID, so all tasks agree on both without sharing a dictionary.

Steps only inspect adjacent symbols, so equal substrings are parsed identically except near their boundaries. Each
symbol has a *context*: the word range that determines it. Any text containing those words has the same symbol there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from choicespark.llm.batches import combine, find_group_starts, hash_spans, mix64

# Run compression widens every context by two symbols but rarely shortens prose, so it is applied less often.
_PAIR_STEPS_PER_RUN_STEP = 4
_OUT_OF_BOUNDS = 1 << 40


class Level(NamedTuple):
    """The symbols at one compression level. Symbol i is determined by words ``low[i]`` to ``high[i]`` - 1."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def replaced(
        self, symbol_ids: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> Level:
        """Build the next level, where each symbol is determined by this level's symbols ``first`` to ``last``."""
        return Level(
            symbol_ids,
            np.append(self.low, -_OUT_OF_BOUNDS)[first],
            np.append(self.high, _OUT_OF_BOUNDS)[last],
        )


def build_levels(word_ids: np.ndarray, width: int) -> list[Level]:
    """Build compression levels from word IDs until every symbol's context exceeds ``width`` words."""
    positions = np.arange(len(word_ids))
    levels = []
    level = Level(word_ids, positions, positions + 1)
    while np.any(level.high - level.low <= width):
        step = len(levels)
        levels.append(level)
        level = (
            _replace_pairs(level, step)
            if step % (_PAIR_STEPS_PER_RUN_STEP + 1)
            else _replace_runs(level)
        )
    return levels


def compute_anchor_keys(
    word_ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a key for each window of ``width`` words, based on the highest-level symbol whose context it contains.

    The anchor depends only on the window's words, so equal windows get equal keys. The key also hashes the symbol's
    context, which makes accidental matches rare. Contexts are capped at three quarters of a window so that
    neighbouring windows can select the same symbol.
    """
    max_context_width = width - width // 4
    keys = np.zeros(len(starts), np.uint64)
    pending = np.arange(len(starts))
    for level in reversed(build_levels(word_ids, max_context_width)):
        symbol_ids, low, high = (
            column[level.high - level.low <= max_context_width] for column in level
        )
        first = np.searchsorted(low, starts[pending])
        count = np.searchsorted(high, starts[pending] + width, "right") - first
        has_anchor = count > 0
        if has_anchor.any():
            anchors = _range_argmin(symbol_ids, first[has_anchor], count[has_anchor])
            keys[pending[has_anchor]] = combine(
                symbol_ids[anchors], hash_spans(word_ids, low[anchors], high[anchors])
            )
        pending = pending[~has_anchor]
    return keys


def _replace_runs(level: Level) -> Level:
    run_starts = find_group_starts(level.name)
    run_lengths = np.diff(run_starts, append=len(level.name))
    symbol_ids = level.name[run_starts]
    repeated = np.flatnonzero(run_lengths > 1)
    symbol_ids[repeated] = combine(symbol_ids[repeated], run_lengths[repeated])
    # The context includes the differing symbol on each side, since those establish that the run is maximal.
    return level.replaced(symbol_ids, run_starts - 1, run_starts + run_lengths)


def _replace_pairs(level: Level, step: int) -> Level:
    is_left = mix64(level.name + np.uint64(step)).view(np.int64) < 0
    is_pair_start = is_left & ~np.append(is_left[1:], True)
    retained = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    symbol_ids = level.name[retained]
    retained_is_left = is_left[retained]
    paired = np.flatnonzero(is_pair_start[retained])
    symbol_ids[paired] = combine(symbol_ids[paired], level.name[retained[paired] + 1])
    # A left symbol's result depends on the next symbol, and a right symbol's on the previous one.
    return level.replaced(
        symbol_ids, retained - ~retained_is_left, retained + retained_is_left
    )


def _range_argmin(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the index of the first minimum in each range."""
    min_indices = starts.copy()
    for offset in range(1, lengths.max()):
        candidates = starts + np.minimum(offset, lengths - 1)
        min_indices = np.where(
            values[candidates] < values[min_indices], candidates, min_indices
        )
    return min_indices
