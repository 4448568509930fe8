"""Executor-side helpers for splitting and hashing the words in an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Odd multipliers for two separate polynomial hashes modulo 2 ** 64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` exceeds ``target_bytes`` by at most one row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            boundaries = np.append(
                find_group_starts(end_offsets // target_bytes), batch.num_rows
            )
            for start, stop in zip(boundaries, boundaries[1:]):
                yield batch.slice(start, stop - start)


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace into a flat word array and per-text offsets. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return words.filter(is_word).dictionary_encode(), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, deterministic across tasks, and the per-text word offsets."""
    words, offsets = split_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()], offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of values."""
    return mix64(
        first.astype(np.uint64, copy=False) * np.uint64(HASH_BASES[0])
        + second.astype(np.uint64, copy=False)
    )


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each ``hashes[start:stop]``, independent of the span's position."""

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(base)[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * compute_powers(pow(base, -1, 2**64))[starts]
    )
