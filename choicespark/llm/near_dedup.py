"""Near-duplicate detection: MinHash LSH finds candidates, a Bayesian test prunes them, exact Jaccard verifies them.

Buckets are never expanded into all their pairs, and their size is never capped:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket's members are compared with its hub, the member with the most bucket collisions. This connects
   nearly every group of near-duplicates at a cost linear in its size.
3. Where a bucket still spans several components, its pairs are filtered by their rarest shingles (the prefix and
   positional filters of Xiao et al., 2008), which have no false negatives. Only a few sets per shingle are sampled
   as join targets, so the number of candidate pairs is linear in the number of documents.
4. Sets that share such a shingle with unsampled targets, and are still in different components, form candidate
   clusters. These are compared in tiles, which return only matches. Only this step is quadratic in cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    min_by,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from choicespark.llm.components import connected_components
from choicespark.llm.crowds import link_candidate_clusters
from choicespark.llm.minhash import SimilarityConfig, compute_profiles, compute_sketches
from choicespark.llm.scratch import materialise
from choicespark.llm.text import version
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import first_per_key
from choicespark.workspace import frees_scratch

# Approximate number of sets sampled per shingle to be joined with the other sets that share it.
_PARTNERS = 16
_WITHIN_REACH = "size_b <= least(size, reach) AND size <= reach_b"


@frees_scratch
def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id in a connected component of matches, and that document is kept. Texts
    are compared in full regardless of length. Null texts and texts without words match nothing. Rows with a null
    id also match nothing, and are kept with a null component. Rows that share an id are versions of one document,
    and their matches are combined. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), version(), "text")
    sketches = materialise(compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    representatives = (
        valid_sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("a"), count("*").alias("n"))
        .filter("n > 1")
    )
    exact_edges = valid_sketches.join(
        materialise(representatives), "digest"
    ).selectExpr("a", "doc_id AS b")
    members = _find_shared_buckets(
        first_per_key(valid_sketches, ["digest"], ["doc_id"])
    )
    candidates = Lookup(members.select("doc_id").distinct(), "doc_id").attach(
        texts, "left_semi"
    )
    profiles = materialise(
        compute_profiles(
            first_per_key(candidates, ["doc_id", "version"], ["version"]), similarity
        )
    )

    hub_pairs = _with_hubs(members)
    hub_edges = _confirmed(
        hub_pairs.selectExpr("doc_id AS a", "hub AS b"), profiles, similarity
    )
    groups = connected_components(exact_edges.union(hub_edges)).toDF("doc_id", "group")

    cross_group_profiles = materialise(
        profiles.join(_find_cross_group_candidates(hub_pairs, groups), "doc_id")
    )
    merged = _merge_groups(cross_group_profiles, similarity)

    grouped = _with_group(sketches.select("doc_id", "n_shingles"), groups).join(
        merged, "group", "left"
    )
    labelled = grouped.select(
        "doc_id", "n_shingles", coalesce("component_id", "group").alias("component_id")
    )
    return materialise(labelled.withColumn("kept", expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns, deduplicated by id and text."""
    labels = near_duplicates(docs, similarity)
    duplicate_ids = Lookup(
        labels.filter("NOT kept").select("doc_id").distinct(), "doc_id"
    )
    deduplicated = duplicate_ids.attach(
        docs.select("doc_id", struct("*").alias("row")), "left_anti"
    )
    if (
        not labels.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        versioned = deduplicated.withColumn("version", xxhash64("row.text"))
        deduplicated = first_per_key(
            versioned, ["doc_id", "version"], [xxhash64(to_json("row"))]
        )
    return deduplicated.select("row.*")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and the member ``count`` for buckets with at least two members."""
    members = materialise(sketches.select("doc_id", "buckets")).select(
        "doc_id", explode("buckets").alias("bucket")
    )
    shared_buckets = materialise(members.groupBy("bucket").count().filter("count > 1"))
    return materialise(members.join(shared_buckets, "bucket"))


def _with_hubs(members: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``hub`` for every bucket member except the hub itself."""
    weighted = members.withColumn(
        "weight", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    hubs = weighted.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("weight"), "doc_id")).alias("hub")
    )
    return materialise(
        members.join(materialise(hubs), "bucket").filter("doc_id != hub").drop("count")
    )


def _confirmed(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the matching pairs (a, b), joining shingles only to those that share a band and pass the Bayesian test."""

    def join_profiles(df: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            df = df.join(
                profiles.select("doc_id", struct(*columns)).toDF(side, f"of_{side}"),
                side,
            )
        return df

    band_matches = join_profiles(pairs.distinct(), "buckets", "signature").filter(
        "arrays_overlap(of_a.buckets, of_b.buckets)"
    )
    candidates = band_matches.filter(
        similarity.plausible("of_a.signature", "of_b.signature")
    ).select(*pairs.columns)
    verified = join_profiles(candidates, "shingles").filter(
        similarity.reached("of_a.shingles", "of_b.shingles")
    )
    return verified.select(*pairs.columns)


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )


def _find_cross_group_candidates(hub_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents that share a bucket with another group and still need comparing."""
    grouped = materialise(_with_group(hub_pairs.drop("hub"), groups))
    mixed_buckets = (
        grouped.groupBy("bucket")
        .agg(expr("min(`group`) < max(`group`) AS divided"))
        .filter("divided")
    )
    return (
        grouped.join(materialise(mixed_buckets), "bucket", "left_semi")
        .select("doc_id", "group")
        .distinct()
    )


def _merge_groups(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Merge groups connected by cross-group matches and return their ``group`` and ``component_id``."""
    probes = _prefix_filter_shingles(profiles, similarity)
    pairs = materialise(
        _find_cross_group_pairs(probes, probes.filter("drawn")).distinct()
    )
    merged = connected_components(
        _confirmed(pairs, profiles, similarity).selectExpr(
            "group_a AS a", "group_b AS b"
        )
    )

    labelled = probes.join(merged.toDF("group", "component"), "group", "left")
    members = _build_candidate_clusters(
        labelled.withColumn("group", coalesce("component", "group")),
        probes.filter("NOT drawn"),
    )
    if not members.isEmpty():
        edges = link_candidate_clusters(
            materialise(profiles.drop("group").join(members, "doc_id")), similarity
        )
        merged = connected_components(merged.toDF("a", "b").union(edges))
    return merged.toDF("group", "component_id")


def _build_candidate_clusters(
    probes: DataFrame, unsampled_targets: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``group`` and cluster id (``crowd``) for sets that may still match an unsampled target.

    Sets belong to the same cluster if shared shingles connect their groups.
    """
    size_bounds = unsampled_targets.groupBy("shingle").agg(
        F.min("size").alias("size_b"), F.max("reach").alias("reach_b")
    )
    candidates = materialise(
        Lookup(size_bounds, "shingle").attach(probes, "inner").filter(_WITHIN_REACH)
    )
    group_ranges = (
        candidates.groupBy("shingle")
        .agg(F.min("group").alias("a"), F.max("group").alias("last"))
        .filter("a < last")
    )
    cross_group_probes = Lookup(group_ranges, "shingle").attach(candidates, "inner")
    clusters = connected_components(
        cross_group_probes.selectExpr("a", "`group` AS b")
    ).toDF("group", "crowd")
    return materialise(
        cross_group_probes.select("doc_id", "group").distinct().join(clusters, "group")
    )


def _prefix_filter_shingles(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's prefix shingles: those that could be the rarest one it shares with a matching set.

    The overlap of two sets is limited to the shingles from that one onward in frequency order. This gives ``reach``,
    the maximum size of a matching set at that shingle. A set with ``reach >= size`` can be the smaller side of a
    pair, the join target. ``drawn`` indicates whether a target was sampled, and is null for other sets.
    """
    numerator, denominator = similarity.ratio
    postings = profiles.select(
        "doc_id",
        "version",
        "group",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = materialise(postings.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "shingle"
    )
    is_sampled = col("count") * (F.hash("doc_id") / 2**32 + 0.5) <= _PARTNERS
    return materialise(
        postings.join(frequencies, "shingle")
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(f"{denominator} * left >= {numerator}L * size")
        .withColumn(
            "reach", expr(f"{numerator + denominator} * left div {numerator} - size")
        )
        .select(
            "shingle",
            "doc_id",
            "group",
            "size",
            "reach",
            when(expr("reach >= size"), is_sampled).alias("drawn"),
        )
    )


def _find_cross_group_pairs(probes: DataFrame, sampled_targets: DataFrame) -> DataFrame:
    """Return pairs from different groups that satisfy each other's size bounds at a shared shingle.

    Each set is first checked against the loosest bounds of a whole group, so ruling out a large group takes only
    one comparison per set.
    """
    targets = sampled_targets.select("shingle", "doc_id", "group", "size", "reach")
    targets = targets.toDF("shingle", "b", "group_b", "size_b", "reach_b")
    size_bounds = targets.groupBy("shingle", "group_b").agg(
        F.min("size_b").alias("size_b"), F.max("reach_b").alias("reach_b")
    )
    candidates = (
        Lookup(size_bounds, "shingle")
        .attach(probes, "inner")
        .filter(f"`group` != group_b AND {_WITHIN_REACH}")
    )
    pairs = Lookup(targets, "shingle", "group_b").attach(
        candidates.drop("size_b", "reach_b"), "inner"
    )
    canonical_pair_filter = (
        f"{_WITHIN_REACH} AND (size_b < size OR hash(b) <= hash(doc_id))"
    )
    return pairs.filter(canonical_pair_filter).selectExpr(
        "doc_id AS a", "b", "`group` AS group_a", "group_b"
    )
