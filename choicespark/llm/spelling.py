"""Group spelling variants by treating a rare word as a misspelling of a much more frequent word one edit away."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from choicespark.llm.scratch import materialise
from choicespark.llm.single_edits import find_single_edit_pairs
from choicespark.operators.lookup import Lookup

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class VariantRules:
    """Length and count thresholds for grouping, and the minimum frequency ratio of a corrected form to its variant."""

    # Most shorter words are one edit away from other valid words.
    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self):
        if self.dominance <= 1:
            raise ValueError(
                "dominance must exceed 1, or two words could be each other's form"
            )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Text is never truncated; null or empty text yields no words. Every row is processed regardless of its ID, and
    other columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"{LETTER}{{{max(min_length, 1)},}}+"), 0)
    is_ascii = octet_length("run") == length("run")
    ascii_lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(is_ascii, lower("run")).otherwise(ascii_lowercased)
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return one row per distinct ``word`` in ``occurrences`` that meets the length and count thresholds.

    ``n`` is the word's count and ``n_near`` its number of neighbours at edit distance 1. ``form`` is the most frequent
    neighbour, with ties broken by code point order, provided its count ``form_n`` is at least ``dominance`` times n;
    otherwise both are null. ``root`` is the last word in the chain of forms. Null words are skipped, words are never
    truncated, and other columns are ignored. Empty input gives an empty result.
    """
    eligible = occurrences.select("word").filter(length("word") >= rules.min_length)
    counts = materialise(
        eligible.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= rules.min_count)
    )

    # A word has at most 2 * length * alphabet size neighbours, so this join has no hot keys.
    neighbours = find_single_edit_pairs(counts).join(
        counts.toDF("near", "near_n"), "near"
    )
    best_matches = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), expr("min(struct(-near_n AS rank, near)) AS best")
    )
    is_dominant = f"-best.rank >= {rules.dominance} * n"
    variants = materialise(
        counts.join(best_matches, "word", "left").selectExpr(
            "word",
            f"if({is_dominant}, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({is_dominant}, -best.rank, NULL) AS form_n",
        )
    )
    with_roots = (
        _resolve_root_forms(variants)
        .attach(variants)
        .withColumn("root", coalesce("root", "form", "word"))
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _resolve_root_forms(variants: DataFrame) -> Lookup:
    """Use pointer jumping to find the ``root`` of each ``form`` that is itself a variant of another word.

    Counts grow geometrically along a chain of forms, so chains are short and need only a few iterations.
    """
    edges = variants.filter("form IS NOT NULL")
    internal_edges = edges.join(
        edges.select(col("form").alias("word")).distinct(), "word", "left_semi"
    )
    roots = Lookup(
        internal_edges.select(col("word").alias("form"), col("form").alias("root")),
        "form",
    )
    while not roots.is_empty:
        next_hops = Lookup(roots.table.toDF("root", "further"), "root").attach(
            roots.table
        )
        if next_hops.filter("further IS NOT NULL").isEmpty():
            break
        roots = Lookup(
            next_hops.select("form", coalesce("further", "root").alias("root")), "form"
        )
    return roots
