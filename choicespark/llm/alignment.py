"""Align benchmark items with documents: join on window hashes to find candidate offsets, then compare tokens.

Every window has a template key and a token key. The index stores each distinct key once, with the first item that
contains it, so text shared by thousands of items causes no extra join fan-out. Each item is also indexed by its
own rarest window, so it is found even if all its windows occur in earlier items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)

from choicespark.functions.numeric import prevent_filter_pushdown
from choicespark.llm.bloom import bloom_filter_rows
from choicespark.llm.scratch import materialise
from choicespark.llm.templates import NAME, NUMBER, UNIT, canonicalise
from choicespark.llm.text import index_range, bind
from choicespark.operators.lookup import Lookup

# Texts are split into chunks to keep row size bounded for long texts.
_PIECE_TOKENS = 128
_MATCH_FORMS = ("tokens", "template")
_DOCUMENT_KEYS = ("doc_id", "version")


class ItemIndex:
    """Token window index over ``items`` (unique ``spelling``, ``text``, ``edition``, ``rank`` within the edition).

    The first item for a key is chosen per edition. An item shorter than ``window`` is a single window.
    Spans of ``span_length`` tokens are also indexed, so a document that shares a span with any item is aligned
    with an item that contains the whole span.
    """

    def __init__(self, items: DataFrame, window: int, span_length: int):
        self._window = window
        self._stretch = max(window, span_length)
        chunks = materialise(_pieces(items, self._stretch - 1))
        self._cells = Lookup(_cells(chunks, "spelling"), "spelling", "position")

        width = least("length", lit(window))
        self._widths = sorted(
            row[0] for row in chunks.select(width).distinct().collect()
        )
        windows = self._windows(chunks, array(width))
        # Drop placeholder-only windows, or every sequence of numbers would join with every other at every shift.
        cells = F.slice("cells", col("place") + 1, col("width"))
        windows = windows.filter(
            exists(cells, lambda cell: ~cell.isin(NAME, NUMBER, UNIT))
        )
        item_ref = expr(
            "struct(rank, spelling, start + place AS item_position, length AS item_length) AS owner"
        )
        pattern = expr("if(form = 0, spelling, whole_template) AS pattern")
        postings = materialise(
            self._with_stretches(windows).select("key", "edition", item_ref, pattern)
        )

        key_stats = postings.groupBy("key", "edition").agg(
            F.min("owner").alias("first"), count("*").alias("uses")
        )
        key_stats = Lookup(key_stats, "key", "edition")
        rarest_keys = (
            key_stats.attach(postings)
            .groupBy("pattern")
            .agg(expr("min(struct(uses, owner, key)) AS best"))
        )
        entries = key_stats.table.select("key", "first.*").union(
            rarest_keys.select("best.key", "best.owner.*")
        )
        self._entries = Lookup(entries.drop("rank").distinct(), "key")

    def hits(self, texts: DataFrame) -> DataFrame:
        """Return the document, item ``spelling`` and token ``shift`` for each key of ``texts`` found in the index.

        The exploded windows are many times larger than the corpus, so a Bloom filter drops most of them map-side.
        """
        windows = self._windows(
            _pieces(texts, self._stretch - 1), lit(self._widths).cast("array<int>")
        )
        candidates = self._with_stretches(
            bloom_filter_rows(windows, self._entries.table, "key")
        )
        candidates = candidates.selectExpr(
            *_DOCUMENT_KEYS, "key", "start + place AS position"
        )
        matches = self._entries.attach(
            candidates if self._entries.is_broadcast else materialise(candidates),
            "inner",
        )
        return matches.selectExpr(
            *_DOCUMENT_KEYS,
            "spelling",
            "item_length",
            "position - item_position AS shift",
        )

    def align(self, texts: DataFrame) -> DataFrame:
        """Return the tokens of ``texts`` (doc_id, version, text) that match an item, for every candidate alignment.

        Each row has the alignment columns from ``hits``, the ``position`` in the item, the item's ``token`` and
        template ``cell``, and the token ``found`` in the document, which is either identical or another value of the
        same type. Duplicate rows in ``texts`` count once.
        """
        alignments = materialise(self.hits(texts).distinct())
        candidate_docs = Lookup(
            alignments.select(*_DOCUMENT_KEYS).distinct(), *_DOCUMENT_KEYS
        ).attach(texts, "left_semi")
        starts = f"sequence(greatest(shift - shift % {_PIECE_TOKENS}, 0), shift + item_length - 1, {_PIECE_TOKENS})"
        chunk_keys = alignments.selectExpr("*", f"explode({starts}) AS start")
        chunks = _pieces(candidate_docs, 0).drop("length", "whole_template")
        aligned_chunks = (
            Lookup(chunk_keys, *_DOCUMENT_KEYS, "start")
            .attach(chunks, "inner")
            .withColumn("start", expr("start - shift"))
        )
        cells = _cells(aligned_chunks, *alignments.columns).filter(
            "position >= 0 AND position < item_length"
        )
        joined = self._cells.attach(
            cells.withColumnsRenamed({"token": "found", "cell": "found_cell"}), "inner"
        )
        return (
            joined.filter("found = token OR found_cell = cell")
            .drop("found_cell")
            .distinct()
        )

    def _windows(self, chunks: DataFrame, widths: Column) -> DataFrame:
        """Explode chunks into sliding windows, with a hash ``key`` per ``form``, ``width`` and offset ``place``."""
        forms = chunks.select(
            "*", posexplode(array(*_MATCH_FORMS)).alias("form", "cells")
        )
        offsets = index_range(
            least(size("marks") - col("width") + 1, lit(_PIECE_TOKENS))
        )
        windows = (
            forms.withColumn(
                "marks",
                prevent_filter_pushdown(
                    transform("cells", lambda cell: xxhash64(cell))
                ),
            )
            .withColumn("width", explode(widths))
            .withColumn("place", explode(offsets))
        )
        cell_hashes = (
            expr(f"if({k} < width, marks[place + {k}], 0)") for k in range(self._window)
        )
        return windows.withColumn("key", xxhash64(*cell_hashes))

    def _with_stretches(self, windows: DataFrame) -> DataFrame:
        """Add a row for the longer span starting at each window, where enough tokens remain."""
        span_key = f"xxhash64(key, slice(marks, place + 1, {self._stretch}))"
        span_fits = f"width = {self._window} AND place + {self._stretch} <= size(marks)"
        return windows.withColumn(
            "key", expr(f"explode(if({span_fits}, array(key, {span_key}), array(key)))")
        )


def _pieces(texts: DataFrame, lookahead: int) -> DataFrame:
    """Explode ``text`` into chunks (``start``, ``tokens``, ``template``) with the text's length and template hash."""

    def split_into_chunks(text: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            forms = (
                F.slice(text[form], start + 1, _PIECE_TOKENS + lookahead).alias(form)
                for form in _MATCH_FORMS
            )
            return struct(start.alias("start"), *forms)

        length = size(text.tokens)
        chunks = transform(index_range(length, _PIECE_TOKENS), build_chunk)
        fields = {
            "length": length,
            "whole_template": xxhash64(text.template),
            "pieces": chunks,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    passthrough_cols = [name for name in texts.columns if name != "text"]
    chunked = texts.select(
        *passthrough_cols, inline(array(bind(canonicalise("text"), split_into_chunks)))
    )
    return chunked.select(
        *passthrough_cols, "length", "whole_template", inline("pieces")
    )


def _cells(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode chunks into one row per ``position`` with its ``token`` and template ``cell``, excluding lookahead."""
    exploded = chunks.select(
        *passthrough_cols,
        "start",
        "template",
        posexplode(F.slice("tokens", 1, _PIECE_TOKENS)),
    )
    return exploded.selectExpr(
        *passthrough_cols,
        "start + pos AS position",
        "col AS token",
        "template[pos] AS cell",
    )
