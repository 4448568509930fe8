"""Deduplicate repeated runs of lines using a suffix array over line ids.

A repeated run cannot contain a unique line, so only the segments between unique lines are indexed, and identical
segments are indexed only at their first occurrence. Adjacent suffixes with a long enough common prefix form an
LCP interval, which holds the occurrences of one maximal run. All but the earliest occurrence are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    isnull,
    lit,
    md5,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from choicespark.llm.scratch import materialise
from choicespark.llm.suffix_array import build_suffix_array
from choicespark.llm.text import bind, null_to_empty, version
from choicespark.operators.ordering import first_per_key
from choicespark.operators.prefix_sums import (
    with_monotonic_ids,
    with_exclusive_prefix_sums,
)

_SPACE = " \t\v\f\r"


def remove_repeated_line_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate runs of ``min_lines`` or more lines from ``docs`` (doc_id, text), keeping the earliest.

    Occurrences are ordered by doc_id, then by start position. Lines are compared after trimming whitespace. Blank
    lines are not counted and are removed only when they fall between removed lines.

    Returns one row per input row: doc_id, the remaining ``text``, the original ``n_lines``, ``n_removed``, and the
    ``removed`` ranges of non-blank lines. Null and empty texts are unchanged; long texts are searched in full. Rows
    with the same id and text count as one document and get the same result. Other rows that share an id are ordered
    by text hash, and null ids sort last. Other columns are ignored, and empty input yields an empty result.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    doc_key = struct(
        isnull("doc_id").alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("id"),
        version(),
    )
    keyed_docs = docs.select("doc_id", doc_key.alias("doc"), "text")

    segments = materialise(
        _find_repeated_segments(keyed_docs).filter(size("symbols") >= min_lines)
    )
    distinct_segments = first_per_key(segments, ["symbols"], ["doc", "start"])
    distinct_segments = materialise(
        with_monotonic_ids(distinct_segments, ["doc", "start"], "sequence")
    )
    full_duplicates = segments.join(distinct_segments, ["doc", "start"], "left_anti")
    partial_duplicates = find_duplicate_runs(
        build_suffix_array(distinct_segments), min_lines
    ).join(distinct_segments.drop("symbols"), "sequence")
    runs = full_duplicates.selectExpr(
        "doc", "start", "start + size(symbols) AS stop"
    ).union(
        partial_duplicates.selectExpr(
            "doc", "start + offset", "start + offset + length"
        )
    )

    docs_with_ranges = keyed_docs.join(_merge_runs(runs), "doc", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    deduplicated_text = bind(split("text", "\n"), _remove_runs)
    return docs_with_ranges.select(
        "doc_id",
        when(size("removed") > 0, deduplicated_text)
        .otherwise(col("text"))
        .alias("text"),
        size(_non_blank_lines()).cast("long").alias("n_lines"),
        expr(
            "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start) AS n_removed"
        ),
        "removed",
    )


def find_duplicate_runs(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Return the sequence, offset and ``length`` of every occurrence of a repeated run except the first.

    An interval is a maximal range of suffix array slots in which adjacent suffixes share at least ``min_length``
    symbols. Its run length is the minimum of those LCP values, the longest prefix common to all its suffixes.
    """
    flagged = materialise(
        suffixes.withColumn("opens", (col("lcp") < min_length).cast("int"))
    )
    interval_members = with_exclusive_prefix_sums(
        flagged, ["slot"], interval=col("opens")
    ).withColumn("interval", expr("interval + opens"))
    position = struct("sequence", "offset")
    length = expr("min(if(opens = 0, lcp, NULL)) AS length")
    runs = interval_members.groupBy("interval").agg(
        F.min(position).alias("first"), length
    )
    occurrences = interval_members.join(
        materialise(runs.filter("length IS NOT NULL")), "interval"
    )
    return occurrences.filter(position != col("first")).select(
        "sequence", "offset", "length"
    )


def _non_blank_lines() -> Column:
    trimmed = transform(
        split(null_to_empty("text"), "\n"), lambda line: btrim(line, lit(_SPACE))
    )
    return array_remove(trimmed, "")


def _find_repeated_segments(keyed_docs: DataFrame) -> DataFrame:
    """Find maximal segments of non-unique lines. Returns ``doc``, ``start`` and the line ids as ``symbols``."""
    digests = keyed_docs.select(
        "doc",
        transform(_non_blank_lines(), lambda line: unhex(md5(line))).alias("lines"),
    )
    distinct_docs = materialise(first_per_key(digests, ["doc"], ["doc"]))
    lines = distinct_docs.selectExpr("doc", "posexplode(lines) AS (place, line)")
    repeated_lines = lines.groupBy("line").count().filter("count > 1")
    lines_with_ids = lines.join(
        materialise(
            with_monotonic_ids(repeated_lines.select("line"), ["line"], "symbol")
        ),
        "line",
    )
    segment_key = col("place") - row_number().over(
        Window.partitionBy("doc").orderBy("place")
    )
    symbols = sort_array(collect_list(struct("place", "symbol"))).symbol
    by_segment = lines_with_ids.withColumn("gaps", segment_key).groupBy("doc", "gaps")
    return by_segment.agg(F.min("place").alias("start"), symbols.alias("symbols")).drop(
        "gaps"
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into sorted, disjoint ranges per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("range", count_if("opens").over(doc_window))
        .groupBy("doc", "range")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "run"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("run")).alias("removed"))
    )


def _remove_runs(lines: Column) -> Column:
    line_indices = sequence(lit(0), size(lines) - 1)

    def expand_removed_ranges(non_blank_indices: Column) -> Column:
        return flatten(
            transform(
                "removed",
                lambda run: sequence(
                    non_blank_indices[run.start], non_blank_indices[run.stop - 1]
                ),
            )
        )

    removed_indices = bind(
        F.filter(line_indices, lambda i: btrim(lines[i], lit(_SPACE)) != ""),
        expand_removed_ranges,
    )
    return array_join(
        transform(array_except(line_indices, removed_indices), lambda i: lines[i]), "\n"
    )
