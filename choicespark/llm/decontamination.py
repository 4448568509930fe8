"""Finding benchmark items in a corpus, also where their numbers, names or units were changed.

Documents and items are reduced to templates, whose windows are joined by hash. A shared window aligns an item
with a document, and the whole item is then compared there. Its slots are consistent if each name is replaced by
one name throughout and different names stay different; a number or unit need only remain one, since equal values
in an item are often equal by chance. All of it runs as built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from choicespark.llm.alignment import ItemIndex
from choicespark.llm.scratch import materialise
from choicespark.llm.selection import without
from choicespark.llm.templates import NAME
from choicespark.llm.text import version
from choicespark.operators.lookup import Lookup
from choicespark.workspace import frees_scratch

# The kinds of match, the most telling first. The first two are leaks.
MATCH_KINDS = ("verbatim", "reparameterised", "inconsistent", "weak")
_IS_LEAK = f"kind IN {MATCH_KINDS[:2]}"
_PAIR_KEYS = ("doc_id", "version", "spelling", "item_length")


@dataclass(frozen=True)
class OverlapThresholds:
    """How much of an item a document must contain, and when that could be chance."""

    # An item with fewer tokens is matched whole.
    window: int = 8
    # Matching windows must cover this many of an item's tokens, or this share of them if that is fewer.
    min_tokens: int = 13
    min_share: float = 0.8
    # A match is weak if it has other values around fewer ordinary words than this, as any row of figures might,
    min_plain_words: int = 4
    # or if the item is a stock phrase of fewer UTF-8 bytes than this.
    min_item_bytes: int = 16
    max_conflicts: int = 0


@frees_scratch
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """One row per document and item that overlap enough: doc_id, version, item_id, ``n_tokens`` matched and ``kind``.

    The kind is "verbatim" if no slot differs along the alignment, "reparameterised" if some do, "inconsistent" if
    its names contradict each other and too little is unchanged, and "weak" if it could be chance. Every item with
    a token is searched. Wording that several items share names the one with the smallest id; the others are
    named where the document also has wording of their own.
    """
    # In a copy in all lower or upper case, a name of several words is several tokens.
    spelt = benchmark.select(
        "item_id", posexplode(array("text", lower("text"))).alias("edition", "text")
    )
    spelt = spelt.withColumn("spelling", xxhash64("text"))
    items = spelt.groupBy("spelling", "text").agg(
        F.min("edition").alias("edition"), F.min("item_id").alias("rank")
    )
    cells = ItemIndex(items, overlap.window, overlap.min_tokens).align(
        docs.select("doc_id", version(), "text")
    )

    needed = least(
        lit(overlap.min_tokens), ceil(overlap.min_share * col("item_length"))
    )

    def covered(condition: Column, positions: str = "matched") -> Column:
        return size(
            array_distinct(flatten(collect_set(when(condition, col(positions)))))
        )

    everywhere = lit(True)
    is_telling = col("n_plain") >= overlap.min_plain_words
    is_consistent = is_telling & (col("conflicts") <= overlap.max_conflicts)
    kind = (
        when(covered(col("n_changed") == 0) >= needed, "verbatim")
        .when(
            greatest(covered(is_consistent), covered(everywhere, "unchanged"))
            >= needed,
            "reparameterised",
        )
        .when(covered(is_telling) >= needed, "inconsistent")
        .otherwise("weak")
    )
    pairs = (
        _aggregate_alignments(cells, overlap)
        .groupBy(*_PAIR_KEYS)
        .agg(covered(everywhere).alias("n_tokens"), kind.alias("kind"))
    )

    is_stock = (octet_length("text") < overlap.min_item_bytes).alias("is_stock")
    ids = Lookup(spelt.select("spelling", "item_id", is_stock).distinct(), "spelling")
    named = ids.attach(pairs.filter(col("n_tokens") >= needed))
    named = named.withColumn("kind", expr("if(is_stock, 'weak', kind)"))
    # Slots are judged on the spelling that matches most; another may match only the parts without any change.
    fullest = F.max(
        struct("n_tokens", -array_position(lit(list(MATCH_KINDS)), col("kind")), "kind")
    )
    best = named.groupBy("doc_id", "version", "item_id").agg(fullest.alias("best"))
    return materialise(
        best.select("doc_id", "version", "item_id", "best.n_tokens", "best.kind")
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text) against ``benchmark`` (item_id, text).

    The result has doc_id, ``contaminated``, the sorted ``item_ids`` of the leaks, and the number of matches of each
    of the ``KINDS``. Texts and items of any length are searched whole; those that are null or hold no letter,
    digit or unit match nothing. Ids of either table may be null or repeated, since each text is judged by itself.
    Other columns are ignored. An empty benchmark flags nothing, and an empty corpus gives an empty result.
    """
    per_text = benchmark_matches(docs, benchmark, overlap).groupBy("doc_id", "version")
    found = per_text.agg(
        expr(f"bool_or({_IS_LEAK}) AS contaminated"),
        expr(f"sort_array(collect_set(item_id) FILTER (WHERE {_IS_LEAK})) AS item_ids"),
        *(expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in MATCH_KINDS),
    )
    rows = Lookup(found, "doc_id", "version").attach(docs.select("doc_id", version()))
    return rows.selectExpr(
        "doc_id",
        "coalesce(contaminated, false) AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        *(f"coalesce(n_{kind}, 0) AS n_{kind}" for kind in MATCH_KINDS),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """The rows that ``flag_contamination`` finds clean, with all their columns."""
    return without(
        docs, benchmark_matches(docs, benchmark, overlap).filter(_IS_LEAK), version()
    )


def _aggregate_alignments(cells: DataFrame, overlap: OverlapThresholds) -> DataFrame:
    """Per alignment: the positions in windows that are ``matched`` or even ``unchanged``, and counts of the former."""
    along = Window.partitionBy(*_PAIR_KEYS, "shift").orderBy("position")
    ahead = along.rangeBetween(0, overlap.window - 1)
    behind = along.rangeBetween(1 - overlap.window, 0)
    width = least("item_length", lit(overlap.window))
    same = col("found") == col("token")
    starts = {
        "matched": count("*").over(ahead) == width,
        "unchanged": count_if(same).over(ahead) == width,
    }
    windowed = cells.withColumns(starts).withColumns(
        {name: bool_or(name).over(behind) for name in starts}
    )

    def names(*columns: str) -> Column:
        return size(collect_set(when(col("cell") == NAME, struct(*columns))))

    per_alignment = windowed.filter("matched").groupBy(*_PAIR_KEYS, "shift")
    return per_alignment.agg(
        collect_list("position").alias("matched"),
        collect_list(when(col("unchanged"), col("position"))).alias("unchanged"),
        count_if(~same).alias("n_changed"),
        expr("count_if(cell = token) AS n_plain"),
        (2 * names("token", "found") - names("token") - names("found")).alias(
            "conflicts"
        ),
    )
