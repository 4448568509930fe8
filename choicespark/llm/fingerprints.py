"""Scaled MinHash fingerprints: all shingle hashes below a fixed threshold (Broder, 1997; Irber et al., 2022).

A fixed-size sketch samples long texts at a lower rate than short ones, which makes them hard to compare. Here all
texts use the same sampling rate: a fingerprint grows with its text, a quotation's hashes are a subset of its
source's, and the fingerprint of a collection is the union of its documents' fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    col,
    conv,
    count,
    encode,
    explode,
    get,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    substring,
    transform,
    when,
)

from choicespark.llm.batches import split_batches_by_text_size
from choicespark.llm.minhash import compute_shingle_sets
from choicespark.llm.scratch import materialise
from choicespark.llm.text import index_range, version
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import first_per_key

_HASH_BITS = 63
_HEX_DIGITS = 16
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ScaledSketch:
    """Builds fingerprints by sampling about 1/``scale`` of a text's distinct shingles into a sorted hash array.

    If no hash falls below the threshold, the minimum hash is retained so that short texts remain distinguishable.
    Fingerprints are only comparable if they were built with the same settings.
    """

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self):
        if min(self.shingle_words, self.scale) < 1:
            raise ValueError("shingle_words and scale must be at least 1")

    @property
    def largest_hash(self) -> int:
        return 2**_HASH_BITS // self.scale - 1

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, ignoring differences in whitespace and ASCII case.

        A text shorter than ``shingle_words`` forms a single shingle. Null or blank text yields an empty array.
        """
        shingle_words = self.shingle_words
        max_hash = self.largest_hash

        def sample_hashes(texts: pa.Array) -> pa.Array:
            shingles, offsets = compute_shingle_sets(texts, shingle_words)
            hashes = (shingles >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            keep_mask = hashes <= max_hash
            keep_mask[offsets[:-1][np.diff(offsets) > 0]] = True
            indices = np.flatnonzero(keep_mask)
            return pa.ListArray.from_arrays(
                np.searchsorted(indices, offsets).astype(np.int32), hashes[indices]
            )

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_text_size(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
            return pa.concat_arrays(
                [
                    pa.array([], pa.list_(pa.int64())),
                    *(sample_hashes(batch["text"]) for batch in batches),
                ]
            )

        return arrow_udf(compute_fingerprints, "array<long>")(text)

    def merged(self, left: Column | str, right: Column | str) -> Column:
        """Return the fingerprint of the union of two shingle sets. The inputs may use a smaller ``scale``."""
        all_hashes = sort_array(array_union(left, right))
        return F.filter(
            all_hashes, lambda value, index: (value <= self.largest_hash) | (index == 0)
        )

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts, from 0 to 1. Identical fingerprints score 1."""
        n_shared = size(array_intersect(left, right))
        n_sampled = self._n_sampled(left) + self._n_sampled(right)
        same_min_hash = get(left, 0).eqNullSafe(get(right, 0))
        return when(n_sampled > 0, n_shared / (n_sampled - n_shared)).otherwise(
            same_min_hash.cast("double")
        )

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query`` shingles present in ``reference``, or null if none were sampled."""
        n_sampled = self._n_sampled(query)
        return when(n_sampled > 0, size(array_intersect(query, reference)) / n_sampled)

    def _n_sampled(self, fingerprint: Column | str) -> Column:
        return when(
            get(fingerprint, 0) <= self.largest_hash, size(fingerprint)
        ).otherwise(0)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string with 16 digits per hash."""
    return lower(
        array_join(
            transform(fingerprint, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def fingerprint_from_hex(hex_string: Column | str) -> Column:
    """Decode a fingerprint encoded by ``fingerprint_to_hex``."""
    offsets = index_range(length(hex_string), _HEX_DIGITS)
    hex_bytes = encode(hex_string, "UTF-8")
    return transform(
        offsets,
        lambda offset: conv(substring(hex_bytes, offset + 1, _HEX_DIGITS), 16, 10).cast(
            "long"
        ),
    )


def fingerprint_documents(
    docs: DataFrame, sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    Rows are processed independently, so ids may be null or duplicated, and identical texts get identical
    fingerprints. Texts are never truncated; null and empty texts get an empty fingerprint. Empty input yields an
    empty result.
    """
    return docs.withColumn("fingerprint", sketch.of("text"))


def merge_fingerprints(
    docs: DataFrame, *keys: str, sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Compute the combined fingerprint of all texts, optionally grouped by ``keys`` (including null keys).

    The fingerprint grows with the collection, so it is returned as one row per ``hash``. Merge two results by union.
    """
    hashes = docs.select(*keys, explode(sketch.of("text")).alias("hash"))
    return hashes.filter(col("hash") <= sketch.largest_hash).distinct()


def estimate_containment(
    docs: DataFrame, reference_hashes: DataFrame, sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Estimate the fraction of each text contained in ``reference_hashes``, the output of ``merge_fingerprints``.

    Returns doc_id, the sampled and matched hash counts, and their ratio ``containment``, which is null for texts
    with no sampled hashes. Ids may be null or duplicated, and other columns are ignored.
    """
    fingerprints = materialise(
        docs.select("doc_id", version(), sketch.of("text").alias("fingerprint"))
    )
    hashes = first_per_key(fingerprints, ["version"], ["version"]).select(
        "version", explode("fingerprint").alias("hash")
    )
    reference_lookup = Lookup(
        reference_hashes.select("hash", lit(True).alias("found")).distinct(), "hash"
    )
    by_version = reference_lookup.attach(
        hashes.filter(col("hash") <= sketch.largest_hash)
    ).groupBy("version")
    counts_lookup = Lookup(
        by_version.agg(count("*").alias("n_sampled"), count("found").alias("n_found")),
        "version",
    )
    return counts_lookup.attach(fingerprints.drop("fingerprint")).selectExpr(
        "doc_id",
        "nvl(n_sampled, 0) AS n_sampled",
        "nvl(n_found, 0) AS n_found",
        "n_found / n_sampled AS containment",
    )
