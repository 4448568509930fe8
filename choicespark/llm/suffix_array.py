"""Generalised suffix array construction in Spark using prefix doubling (Manber and Myers, 1993).

Each suffix has a ``ranks`` array. Entry k orders the suffixes by their first 2 ** k symbols, and is computed by
sorting on entry k - 1 and on the suffix that starts 2 ** (k - 1) symbols later. A suffix is no longer sorted once
its order is resolved, and a sequence is dropped once all its suffixes are resolved, so one long repeat does not
force every other sequence through extra iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    lead,
    lit,
    size,
    struct,
)

from choicespark.llm.scratch import materialise
from choicespark.operators.prefix_sums import (
    with_monotonic_ids,
    with_exclusive_prefix_sums,
)


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of ``sequences`` (a unique long ``sequence``, and ``symbols``, an array of longs).

    Returns ``slot`` (the zero-based position in lexicographic order), the suffix's ``sequence`` and ``offset``, and
    ``lcp`` (the length of its longest common prefix with the previous suffix). Ties are broken by sequence.
    """
    suffixes = _rank_suffixes(sequences)
    suffix_array = with_exclusive_prefix_sums(
        suffixes, ["ranks", "sequence", "offset"], slot=lit(1)
    )
    suffix_array = materialise(suffix_array.select("slot", "sequence", "offset"))
    lcp = _compute_lcp(suffix_array, suffixes)
    return suffix_array.join(lcp, "slot", "left").withColumn(
        "lcp", coalesce("lcp", lit(0))
    )


def _rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Return every suffix with its ``length`` and enough ``ranks`` to determine its global sort order."""
    active = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (offset, symbol)"
    )
    active = active.selectExpr(
        "sequence",
        "offset",
        "size - offset AS length",
        "array(symbol) AS ranks",
        "true AS open",
    )
    sequence_window = Window.partitionBy("sequence")
    resolved_dfs, prefix_length = [active.limit(0)], 1
    while not active.filter("open").isEmpty():
        paired = (
            active.withColumn("head", element_at("ranks", -1))
            .withColumn(
                "tail",
                coalesce(
                    lead("ranks", prefix_length).over(
                        sequence_window.orderBy("offset")
                    ),
                    array(),
                ),
            )
            .withColumn("needed", F.max("open").over(sequence_window))
        )
        is_unresolved = expr(
            f"count(*) > 1 AND max(length) > {2 * prefix_length}"
        ).alias("open")
        pair_ranks = with_monotonic_ids(
            paired.filter("open").groupBy("head", "tail").agg(is_unresolved),
            ["head", "tail"],
            "rank",
        )
        ranked = paired.filter("open").drop("open").join(pair_ranks, ["head", "tail"])
        ranked = ranked.withColumn("ranks", array_append("ranks", col("rank")))
        resolved_for_lookup = paired.filter("needed AND NOT open")
        active = materialise(
            ranked.select(*active.columns).union(
                resolved_for_lookup.select(*active.columns)
            )
        )
        resolved_dfs.append(
            active.filter(~col("open") & (size("ranks") == len(resolved_dfs) + 1))
        )
        prefix_length *= 2
    return reduce(DataFrame.union, resolved_dfs).drop("open")


def _compute_lcp(suffix_array: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the longest common prefix length (``lcp``) for each slot.

    Two suffixes with k matching ranks share 2 ** (k - 1) symbols, which the next iteration skips.
    """
    # Each suffix is compared twice: with its predecessor (its own slot) and with its successor (the next slot).
    cursors = suffix_array.selectExpr(
        "explode(array(slot, slot + 1)) AS slot", "sequence", "offset", "0 AS lcp"
    )
    lcp_dfs = []
    while True:
        suffix_pair = collect_list(
            struct("sequence", "offset", "length", "ranks")
        ).alias("sides")
        comparisons = materialise(
            cursors.join(suffixes, ["sequence", "offset"])
            .groupBy("slot", "lcp")
            .agg(suffix_pair)
            .filter("size(sides) = 2")
            .selectExpr(
                "*",
                "size(filter(zip_with(sides[0].ranks, sides[1].ranks, (a, b) -> a = b), same -> same)) AS agreed",
                "array_min(sides.length) AS room",
            )
            .withColumn(
                "step", expr("least(shiftleft(1, agreed) div 2, room)").cast("int")
            )
            .selectExpr(
                "slot",
                "lcp + step AS lcp",
                "step",
                "if(step > 1 AND step < room, sides, NULL) AS sides",
            )
        )
        lcp_dfs.append(comparisons.filter("sides IS NULL").select("slot", "lcp"))
        cursors = comparisons.selectExpr("slot", "lcp", "step", "inline(sides)")
        cursors = cursors.selectExpr(
            "slot", "sequence", "offset + step AS offset", "lcp"
        )
        if cursors.isEmpty():
            return reduce(DataFrame.union, lcp_dfs)
