import itertools
import math
import random
import string

import numpy as np
import pytest

from choicespark.frames import create_local_dataframe
from choicespark.llm import crowds, jobs, near_dedup
from choicespark.llm.batches import mix64
from choicespark.llm.components import connected_components
from choicespark.llm.minhash import (
    BATCH_HASHES,
    SimilarityConfig,
    compute_minhashes,
    compute_profiles,
)
from choicespark.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    assert_same_rows,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_near_dedup(rows, shingle_size):
    def get_shingles(text):
        tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
        return {
            " ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    )
    candidate_pairs = (
        pair for pair in pairs if 0.79 < len(pair[0][1]) / len(pair[1][1]) < 1.26
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in candidate_pairs
        if 180 * len(x & y) >= 80 * (len(x) + len(y))
    ]
    component_by_id = components([doc_id for doc_id, _ in rows], edges)
    return [
        (
            doc_id,
            len(shingles),
            component_by_id[doc_id],
            component_by_id[doc_id] == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def test_sample_matches_brute_force(spark, larger_sample_dir, sample_docs):
    expected = brute_force_near_dedup(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], 4
    )
    assert_same_rows(jobs.near_dedup(spark, larger_sample_dir).collect(), expected)


def test_large_cluster_transitive_matches_and_threshold_boundary(spark):
    rng = random.Random(1)
    base_words = words(random_prose(rng, 120))
    passage_words = words(random_prose(rng, 700))
    texts = []
    for _ in range(400):
        variant = list(
            base_words if rng.random() < 0.7 or not texts else rng.choice(texts)
        )
        for position in rng.sample(range(len(variant)), rng.randint(2, 7)):
            variant[position] = rng.choice(["the", "of", f"new{rng.random()}"])
        texts.append(variant[: len(variant) - rng.randrange(6)])
    texts += [passage_words[start : start + 100] for start in range(0, 400, 8)]
    # Two boundary pairs: sharing 80 of 100 shingles just meets the Jaccard threshold; 79 of 100 does not.
    texts += [
        passage_words[490:593],
        passage_words[490:573],
        passage_words[595:698],
        passage_words[595:677],
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    assert_same_rows(
        near_duplicates(documents(spark, rows), SimilarityConfig(4)).collect(),
        brute_force_near_dedup(rows, 4),
    )


@pytest.fixture
def tried(monkeypatch):
    """Record the number of distinct candidate pairs each step generates as DataFrame rows."""
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    return pair_counts


def generate_near_duplicates(rng, n_docs, edit_counts):
    """Generate variants of a 400-word template, replacing a few words in each with unique tokens."""
    base_words = words(random_prose(rng, 400))
    edit_positions = [
        set(rng.sample(range(400), rng.choice(edit_counts))) for _ in range(n_docs)
    ]
    return [
        (
            n,
            " ".join(
                f"w{n}.{i}" if i in edit_positions[n] else word
                for i, word in enumerate(base_words)
            ),
        )
        for n in range(n_docs)
    ]


def test_candidate_pairs_scale_linearly_for_templated_documents(spark, tried):
    totals = []
    for n_docs in (1000, 2000):
        assert (
            near_duplicates(
                documents(
                    spark, generate_near_duplicates(random.Random(5), n_docs, [9])
                )
            ).count()
            == n_docs
        )
        totals.append(sum(tried) - sum(totals))
    assert totals[1] < 2.5 * totals[0] and totals[1] < 50 * 2000


def test_finds_sparse_matches_among_templated_documents_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_SETS", 64)
    rng = random.Random(6)
    rows = generate_near_duplicates(rng, 450, [7, 7, 8]) + [
        (500 + n, text) for n, text in generate_near_duplicates(rng, 200, [4, 8, 8, 9])
    ]
    expected = brute_force_near_dedup(rows, 4)
    assert 10 < sum(not is_kept for *_, is_kept in expected[:450]) < 300
    assert_same_rows(
        near_duplicates(documents(spark, rows), SimilarityConfig(4)).collect(), expected
    )


def test_clusters_variants_of_missing_original_without_comparing_all_pairs(
    spark, tried
):
    rng, n_docs = random.Random(4), 1500
    base_words = words(random_prose(rng, 100))
    edit_positions = [set(rng.sample(range(5, 95), 1 + n % 2)) for n in range(n_docs)]
    rows = [
        (
            n,
            " ".join(
                f"own{n}" if i in edit_positions[n] else word
                for i, word in enumerate(base_words)
            ),
        )
        for n in range(n_docs)
    ]
    assert_same_rows(
        near_duplicates(documents(spark, rows)).collect(),
        brute_force_near_dedup(rows, 5),
    )
    assert sum(tried) < n_docs**2 / 20


def test_edge_case_rows(spark):
    long_text = random_prose(random.Random(2), 100_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, "start " + long_text),
        (3, "LONELY"),
        (4, "É b"),
        (5, "é b"),
        (6, "é\tB"),
    ]
    rows += [(None, "lonely"), (7, ""), (950, EDGE_CASE_ROWS[-1][1])]
    rows += [(1000 + i, "so many equal copies") for i in range(500)]
    docs = documents(spark, rows)
    expected = brute_force_near_dedup(rows, 5)
    assert_same_rows(near_duplicates(docs).collect(), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        (row[:2] for row in deduped_df.collect()),
        {row for row, expected_row in zip(rows, expected) if expected_row[3]},
    )


def test_bayesian_filter_bounds_false_negatives_and_prunes_dissimilar_pairs(spark):
    config = SimilarityConfig(1)
    hash_counts = [BATCH_HASHES * (batch + 1) for batch in range(config.batches)]
    false_negative_bound = sum(
        math.comb(n, m) * 0.8**m * 0.2 ** (n - m)
        for n in hash_counts
        for m in range(config.matches_needed(n))
    )
    assert false_negative_bound < config.miss_probability

    rows = [
        (shift, 0, " ".join(map(str, range(shift, shift + 90))))
        for shift in (0, 10, 40)
    ]
    profiles_df = compute_profiles(
        create_local_dataframe(spark, rows, "doc_id long, version int, text string"),
        config,
    )
    reference, at_threshold, dissimilar = (
        row.signature for row in sorted(profiles_df.collect())
    )
    pairs_df = create_local_dataframe(
        spark,
        [(reference, at_threshold), (reference, dissimilar)],
        "a array<long>, b array<long>",
    )
    assert [
        row[0] for row in pairs_df.select(config.plausible("a", "b")).collect()
    ] == [True, False]
    candidate_mask = config.plausible_pairs(
        np.array([reference]),
        np.array([at_threshold, dissimilar]),
        np.ones((1, 2), bool),
    )
    assert candidate_mask.tolist() == [[True, False]]


def test_minhash_collisions_have_binomial_mean_and_variance():
    shingle_hashes = mix64(np.arange(1, 100_001, dtype=np.uint64)).reshape(-1, 50)
    signatures_a, signatures_b = (
        compute_minhashes(subset.ravel(), np.arange(2001) * 45, 175)
        for subset in (shingle_hashes[:, :45], shingle_hashes[:, 5:])
    )
    match_counts = (signatures_a == signatures_b).sum(axis=1)
    assert abs(match_counts.mean() / 175 - 0.8) < 0.005
    assert abs(match_counts.var() / (175 * 0.8 * 0.2) - 1) < 0.15


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(3)
    path_nodes = [*rng.sample(range(1000), 60), *range(1000, 1040)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, 2000 + i) for i in range(300)),
        (-1, -2),
        (-2, -1),
    ]
    result = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert dict(result) == components(set(itertools.chain(*edges)), edges)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
