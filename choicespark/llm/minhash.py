"""Shingle sets, MinHash LSH bands and signatures, and a sequential Bayesian test on signature pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared a batch at a time, and a pair
is pruned as soon as the posterior probability that it meets the threshold is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, col, expr, size

from choicespark.llm.batches import (
    split_batches_by_text_size,
    combine,
    find_group_starts,
    hash_spans,
    hash_words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# A batch of 64 hashes is stored as 8 longs (bit planes), where long k holds bit k of each hash.
BATCH_HASHES = 64
HASH_BITS = 8
_BATCH_BYTES = 2 << 20
# Number of shingles hashed per block, sized to fit in the CPU cache.
_BLOCK_SHINGLES = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. LSH banding and the Bayesian test each miss a pair exactly at the threshold with a probability
    below ``miss_probability``, and more similar pairs far less often. There are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    batches: int = 4

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows, self.batches) < 1:
            raise ValueError("shingle_words, band_rows and batches must be at least 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_rows))
        )

    @cache
    def matches_needed(self, n_compared: int) -> int:
        """Return the minimum number of matching hashes, out of ``n_compared``, for a pair to avoid pruning.

        Under a uniform prior, the posterior probability of a match rate of p or more after m matches in n hashes
        is that of at most m successes in n + 1 trials at rate p. The error bound is split across the batches, and
        tightened so that it also holds for a pair exactly at the threshold.
        """
        rate = self.threshold + (1 - self.threshold) / 2**HASH_BITS
        trials = n_compared + 1
        posterior = accumulate(
            math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
            for m in range(trials)
        )
        return sum(
            tail < self.miss_probability * (1 - rate) / self.batches
            for tail in posterior
        )

    def plausible(self, left: str, right: str) -> Column:
        """Check whether two signature columns pass the Bayesian test, short-circuiting on the first failed batch."""
        mismatches, conditions = [], []
        for batch in range(self.batches):
            planes = range(batch * HASH_BITS, (batch + 1) * HASH_BITS)
            mismatches.append(
                "bit_count("
                + " | ".join(f"({left}[{k}] ^ {right}[{k}])" for k in planes)
                + ")"
            )
            n_compared = len(mismatches) * BATCH_HASHES
            conditions.append(
                f"{' + '.join(mismatches)} <= {n_compared - self.matches_needed(n_compared)}"
            )
        return expr(" AND ".join(conditions))

    def plausible_pairs(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Apply the ``plausible`` test to two blocks of signatures and return a mask of the passing ``candidates``."""
        active = candidates.copy()
        mismatches = np.zeros(candidates.shape, np.int32)
        for batch in range(self.batches):
            rows = np.flatnonzero(active.any(axis=1))
            planes = range(batch * HASH_BITS, (batch + 1) * HASH_BITS)
            diff_bits = reduce(
                np.bitwise_or,
                (
                    np.bitwise_xor.outer(left[rows, k], right[:, k].copy())
                    for k in planes
                ),
            )
            mismatches[rows] += np.bitwise_count(diff_bits.view(np.uint64))
            n_compared = (batch + 1) * BATCH_HASHES
            active &= mismatches <= n_compared - self.matches_needed(n_compared)
        return active

    def reached(self, left: str, right: str) -> Column:
        """Check whether the exact Jaccard similarity of two shingle set columns meets the threshold."""
        numerator, denominator = self.ratio
        overlap = size(array_intersect(left, right)).cast("long")
        return (numerator + denominator) * overlap >= numerator * (
            size(left).cast("long") + size(right)
        )


def compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return doc_id, ``n_shingles``, a 128-bit shingle set ``digest`` and one LSH bucket per band for each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            shingles, offsets = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            buckets = _buckets(
                compute_minhashes(
                    shingles, offsets, similarity.bands * similarity.band_rows
                ),
                similarity,
            )
            sums = [
                np.diff(np.append(np.uint64(0), np.cumsum(part))[offsets])
                for part in (shingles, mix64(shingles))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(
                        [pair.tobytes() for pair in np.column_stack(sums)], pa.binary()
                    ),
                    "buckets": _to_list_array(buckets),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def compute_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return doc_id, version, buckets, signature and shingles for each row, used to verify candidate pairs."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            shingles, offsets = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            signature_size = similarity.batches * BATCH_HASHES
            minhashes = compute_minhashes(
                shingles,
                offsets,
                max(signature_size, similarity.bands * similarity.band_rows),
            )
            truncated = mix64(minhashes[:, :signature_size].astype(np.uint64)).astype(
                np.uint8
            )
            truncated = truncated.reshape(len(minhashes), -1, 1, BATCH_HASHES)
            planes = np.packbits(np.unpackbits(truncated, axis=2), axis=3)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "buckets": _to_list_array(_buckets(minhashes, similarity)),
                    "signature": _to_list_array(
                        planes.reshape(len(minhashes), -1).view(np.uint64)
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), shingles.view(np.int64)
                    ),
                }
            )

    typed_texts = texts.select(
        col("doc_id").cast("long"), col("version").cast("long"), "text"
    )
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("buckets", "signature", "shingles")
    )
    return typed_texts.mapInArrow(
        profile_batches, f"doc_id long, version long, {array_fields}"
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each ASCII-lowercased text, and the offsets of each text's set.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words, or none if it has no words.
    """
    word_hashes, word_offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_offsets[:-1], counts)
    shingles = hash_spans(
        word_hashes,
        starts,
        starts + np.repeat(np.minimum(n_words, shingle_words), counts),
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    distinct_indices = find_group_starts(
        shingles, np.repeat(np.arange(len(counts)), counts)
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return ``n_hashes`` MinHash values for each shingle set, or zeros for an empty set."""
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    minhashes = np.zeros((n_hashes, len(offsets) - 1), np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    for set_ids in np.split(
        non_empty, find_group_starts(offsets[non_empty] // _BLOCK_SHINGLES)
    )[1:]:
        values = shingles[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(
            np.uint32
        ) | np.uint32(1)
        starts = offsets[set_ids] - offsets[set_ids[0]]
        hashed = np.empty_like(values)
        for row, multiplier in zip(minhashes, multipliers):
            row[set_ids] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=hashed), starts
            )
    return np.ascontiguousarray(minhashes.T)


def _buckets(minhashes: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    bands = similarity.bands
    rows = similarity.band_rows
    banded = minhashes[:, : bands * rows].reshape(-1, bands, rows)
    return reduce(combine, np.moveaxis(banded, 2, 0), np.arange(1, bands + 1))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
