"""Substring deduplication: remove passages that also occur in a document with a smaller id.

Shuffling every window of words would move several times the corpus size. Instead:

1. Recompression assigns each window a high-level symbol as its anchor, and only the anchors are shuffled. A window
   with a unique anchor cannot be a duplicate.
2. Windows that share an anchor are verified using 128-bit fingerprints of their words.
3. Confirmed duplicate windows are removed from their texts.

Before both shuffles, each batch resolves its local duplicates and emits each key once, and each task caches the
frequent keys it has emitted. As with a partial aggregate, even a passage found in a third of all documents adds only
about one row per task to its key. Batches are built from sorted rows, so a retried task emits the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from choicespark.llm.batches import (
    HASH_BASES,
    split_batches_by_text_size,
    combine,
    find_group_starts,
    hash_spans,
    hash_words,
    concat_ranges,
)
from choicespark.llm.recompression import compute_anchor_keys
from choicespark.llm.scratch import materialise
from choicespark.llm.text import version

_BATCH_BYTES = 2 << 20
# A span of consecutive windows is packed into one integer: its start position in these low bits, length - 1 above.
_PLACE_BITS = 32
_REMEMBERED_KEYS = 1 << 18
_NEVER = np.iinfo(np.int64).max
_SPANS = pa.list_(pa.int64())
_RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every run of ``window`` words that also occurs under a smaller doc_id.

    Returns one row per input row: doc_id, the remaining ``text`` with its whitespace preserved, the original
    ``n_words``, ``n_removed``, and the ``removed`` ranges of word positions. Windows are matched against the original
    input, and duplicates within a single document are kept. Null, empty and short texts are returned unchanged; long
    texts are searched in full. Rows that share an id are not deduplicated against each other, and rows with a null id
    are excluded from matching. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(col("doc_id").cast("long"), version(), "text")

    def join_spans(spans: DataFrame) -> DataFrame:
        join_condition = expr("doc_id <=> of_doc AND version <=> of_version")
        renamed = spans.toDF("of_doc", "of_version", "spans")
        return texts.join(renamed.hint("merge"), join_condition, "left").drop(
            "of_doc", "of_version"
        )

    def collect_spans_by_doc(df: DataFrame) -> DataFrame:
        return df.groupBy("doc_id", "version").agg(collect_set("span").alias("spans"))

    base_schema = "doc_id long, version long, known boolean, key long"
    sorted_texts = texts.sortWithinPartitions("doc_id", "version")
    anchors = sorted_texts.mapInArrow(
        partial(_emit_anchor_rows, window=window), f"{base_schema}, span long"
    )
    shared_anchors = anchors.withColumn(
        "n", count("*").over(Window.partitionBy("key"))
    ).filter("known OR n > 1")
    candidates = join_spans(materialise(collect_spans_by_doc(shared_anchors)))

    fingerprint_schema = f"{base_schema}, check long, span long, more array<long>"
    windows = candidates.mapInArrow(
        partial(_emit_window_rows, window=window), fingerprint_schema
    )
    duplicates = (
        windows.withColumn(
            "earliest", F.min("doc_id").over(Window.partitionBy("key", "check"))
        )
        .filter("known OR doc_id > earliest")
        .selectExpr(
            "doc_id",
            "version",
            "explode(concat(array(span), coalesce(more, array()))) AS span",
        )
    )
    return join_spans(collect_spans_by_doc(duplicates)).mapInArrow(
        partial(_remove_spans_from_batches, window=window), _RESULT
    )


class _EmittedKeyCache:
    """Fixed-size cache of the frequent keys a task has emitted. Eviction is safe: the key is just emitted again."""

    def __init__(self):
        self._keys, self._checks = np.zeros((2, _REMEMBERED_KEYS), np.uint64)
        self._doc_ids = np.full(_REMEMBERED_KEYS, _NEVER)

    def sent_for(self, keys: np.ndarray, checksums: np.ndarray) -> np.ndarray:
        """Return the doc_id each key was emitted with, or ``_NEVER`` on a cache miss."""
        slots = self._slots(keys)
        hits = np.flatnonzero(self._keys[slots] == keys)
        hits = hits[self._checks[slots[hits]] == checksums[hits]]
        doc_ids = np.full(len(keys), _NEVER)
        doc_ids[hits] = self._doc_ids[slots[hits]]
        return doc_ids

    def add(self, keys: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray) -> None:
        slots, first_idx = np.unique(self._slots(keys), return_index=True)
        self._keys[slots], self._checks[slots], self._doc_ids[slots] = (
            keys[first_idx],
            checksums[first_idx],
            doc_ids[first_idx],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._keys) - 1)


def _emit_anchor_rows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct uncached anchor in a batch, plus ``known`` rows for locally duplicated anchors."""
    key_cache = _EmittedKeyCache()
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        batch = batch.filter(batch["doc_id"].is_valid())
        word_hashes, offsets = hash_words(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        starts = concat_ranges(offsets[:-1], window_counts)
        doc_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        keys = compute_anchor_keys(word_hashes, starts, window)

        group_starts = find_group_starts(keys, doc_idx)
        lengths = np.diff(group_starts, append=len(keys))
        keys = keys[group_starts]
        doc_idx = doc_idx[group_starts]
        positions = starts[group_starts] - offsets[doc_idx]
        _, emit_idx, group_idx, key_counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_new = key_cache.sent_for(keys, keys) == _NEVER
        emit_idx = np.sort(emit_idx[is_new[emit_idx]])
        yield _build_record_batch(
            batch,
            doc_idx[emit_idx],
            False,
            keys[emit_idx],
            span=_pack_spans(positions[emit_idx], lengths[emit_idx]),
        )

        is_duplicate = (key_counts[group_idx] > 1) | ~is_new
        frequent_idx = emit_idx[is_duplicate[emit_idx]]
        key_cache.add(
            keys[frequent_idx],
            keys[frequent_idx],
            batch["doc_id"].to_numpy()[doc_idx[frequent_idx]],
        )
        doc_idx, spans = _merge_adjacent_spans(
            doc_idx[is_duplicate], positions[is_duplicate], lengths[is_duplicate]
        )
        yield _build_record_batch(
            batch, doc_idx, True, _salted_keys(batch, doc_idx, spans), span=spans
        )


def _emit_window_rows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct new candidate window, with its positions in the earliest document containing it.

    Occurrences in later documents are confirmed duplicates and are emitted as ``known`` rows.
    """
    key_cache = _EmittedKeyCache()
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        batch = batch.filter(batch["spans"].is_valid()).sort_by(
            [("doc_id", "ascending"), ("version", "ascending")]
        )
        batch = batch.take(
            find_group_starts(batch["doc_id"].to_numpy(), batch["version"].to_numpy())
        )
        word_hashes, offsets = hash_words(batch["text"])
        positions, lengths = _unpack_spans(batch["spans"].flatten().to_numpy())
        span_doc_offsets = np.repeat(
            offsets[:-1], batch["spans"].value_lengths().to_numpy()
        )
        starts = np.flatnonzero(
            _coverage_mask(span_doc_offsets + positions, lengths, len(word_hashes))
        )
        keys, checksums = (
            hash_spans(word_hashes, starts, starts + window, base)
            for base in HASH_BASES
        )
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        positions = starts - offsets[doc_idx]
        doc_ids = batch["doc_id"].to_numpy()[doc_idx]

        key_order = np.lexsort((checksums, keys))
        group_starts = find_group_starts(keys[key_order], checksums[key_order])
        first_idx = key_order[group_starts]
        key_counts = np.diff(group_starts, append=len(key_order))
        cached_doc_ids = key_cache.sent_for(keys[first_idx], checksums[first_idx])
        is_duplicate = doc_ids[key_order] > np.repeat(
            np.minimum(doc_ids[first_idx], cached_doc_ids), key_counts
        )
        frequent_idx = first_idx[
            (key_counts > 1) & (doc_ids[first_idx] < cached_doc_ids)
        ]
        key_cache.add(
            keys[frequent_idx], checksums[frequent_idx], doc_ids[frequent_idx]
        )

        duplicate_idx = np.sort(key_order[is_duplicate])
        span_doc_idx, spans = _merge_adjacent_spans(
            doc_idx[duplicate_idx],
            positions[duplicate_idx],
            np.ones(len(duplicate_idx), np.int64),
        )
        salted_keys = _salted_keys(batch, span_doc_idx, spans)
        yield _build_record_batch(
            batch,
            span_doc_idx,
            True,
            salted_keys,
            check=0 * spans,
            span=spans,
            more=pa.nulls(len(spans), _SPANS),
        )

        earliest_idx = key_order[~is_duplicate]
        group_starts = find_group_starts(
            keys[earliest_idx], checksums[earliest_idx], doc_idx[earliest_idx]
        )
        list_offsets = np.append(group_starts, len(earliest_idx)) - np.arange(
            len(group_starts) + 1
        )
        list_values = _pack_spans(positions[np.delete(earliest_idx, group_starts)], 1)
        extra_spans = pa.ListArray.from_arrays(
            list_offsets.astype(np.int32),
            list_values,
            mask=pa.array(np.diff(list_offsets) == 0),
        )
        # Rows in text order compress better in the shuffle than rows in key order.
        text_order = np.argsort(earliest_idx[group_starts])
        emit_idx = earliest_idx[group_starts][text_order]
        extra_spans = extra_spans.take(text_order)
        checksum = checksums[emit_idx].view(np.int64)
        span = _pack_spans(positions[emit_idx], 1)
        yield _build_record_batch(
            batch,
            doc_idx[emit_idx],
            False,
            keys[emit_idx],
            check=checksum,
            span=span,
            more=extra_spans,
        )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    word_range_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        encoded_texts = batch["text"].cast(pa.large_binary()).to_pylist()
        results = (
            _remove_spans_from_text(text, spans.values, window)
            for text, spans in zip(encoded_texts, batch["spans"])
        )
        texts, n_words, removed = zip(*results)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary())
                .view(pa.string())
                .cast(batch["text"].type),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(
                    [sum(stop - start for start, stop in ranges) for ranges in removed],
                    pa.int64(),
                ),
                "removed": pa.array(removed, pa.list_(word_range_type)),
            }
        )


def _remove_spans_from_text(
    text: bytes | None, spans: pa.Array | None, window: int
) -> tuple[bytes | None, int, list]:
    """Remove the words in the given windows, along with their trailing whitespace.

    Returns the remaining text, the original word count and the removed word ranges.
    """
    if spans is None:
        return text, len((text or b"").split()), []
    data = np.frombuffer(text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_offsets = np.append(
        np.flatnonzero(~is_space & np.append(True, is_space[:-1])), len(data)
    )
    positions, lengths = _unpack_spans(spans.to_numpy())
    is_removed = _coverage_mask(positions, lengths + window - 1, len(word_offsets) - 1)
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    retained_byte_ranges = np.concatenate(
        [[0], word_offsets[boundaries], [len(data)]]
    ).reshape(-1, 2)
    removed_word_ranges = [
        (start, stop) for start, stop in boundaries.reshape(-1, 2).tolist()
    ]
    return (
        b"".join(text[start:stop] for start, stop in retained_byte_ranges),
        len(word_offsets) - 1,
        removed_word_ranges,
    )


def _build_record_batch(
    batch: pa.RecordBatch, doc_idx: np.ndarray, known: bool, keys: np.ndarray, **more
) -> pa.RecordBatch:
    id_columns = {name: batch[name].take(doc_idx) for name in ("doc_id", "version")}
    return pa.record_batch(
        id_columns
        | {"known": np.full(len(doc_idx), known), "key": keys.view(np.int64)}
        | more
    )


def _salted_keys(
    batch: pa.RecordBatch, doc_idx: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return per-row shuffle keys for pass-through rows that need no matching, to avoid skew."""
    return combine(batch["doc_id"].to_numpy()[doc_idx], spans)


def _pack_spans(positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return (lengths - 1) << _PLACE_BITS | positions


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n_extra_windows, positions = np.divmod(spans, 1 << _PLACE_BITS)
    return positions, n_extra_windows + 1


def _merge_adjacent_spans(
    doc_idx: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent spans within each document. The spans must be sorted."""
    group_starts = find_group_starts(doc_idx, positions + lengths - np.cumsum(lengths))
    return doc_idx[group_starts], _pack_spans(
        positions[group_starts], np.add.reduceat(lengths, group_starts)
    )


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
