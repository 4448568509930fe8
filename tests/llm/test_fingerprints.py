import random

import numpy as np
import pytest
import xxhash

from choicespark.frames import create_local_dataframe
from choicespark.llm import jobs
from choicespark.llm.batches import HASH_BASES, mix64
from choicespark.llm.fingerprints import (
    ScaledSketch,
    estimate_containment,
    fingerprint_documents,
    fingerprint_from_hex,
    merge_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    assert_same_rows,
    words,
)
from tests.support import NO_BROADCAST_CONF, configured


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_fingerprints(*texts, scale=8):
    polynomial_hashes = [
        sum(
            xxhash.xxh3_64_intdigest(word) * HASH_BASES[0] ** i
            for i, word in enumerate(shingle)
        )
        % 2**64
        for shingle in set().union(*map(shingles, texts))
    ]
    hashes = sorted(
        value >> 1 for value in mix64(np.array(polynomial_hashes, np.uint64)).tolist()
    )
    return [value for value in hashes if value < 2**63 // scale] or hashes[:1]


def compare_pairs(spark, pairs, sketch):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        sketch.of("a").alias("a"), sketch.of("b").alias("b")
    )
    return fingerprints_df.select(
        sketch.resemblance("a", "b"),
        sketch.containment("a", "b"),
        sketch.merged("a", "b"),
    ).collect()


def test_sample_fingerprints_match_brute_force_after_hex_round_trip(
    spark, larger_sample_dir, sample_docs
):
    result = jobs.document_fingerprints(spark, larger_sample_dir).select(
        "doc_id", fingerprint_from_hex("fingerprint")
    )
    assert_same_rows(
        result.collect(),
        [(doc["doc_id"], brute_force_fingerprints(doc["text"])) for doc in sample_docs],
    )


def test_containment_resemblance_and_merge_with_skewed_text_lengths(spark):
    rng = random.Random(0)
    book_words = words(random_prose(rng, 60_000))
    short_texts = [
        " ".join(book_words[:overlap] + words(random_prose(rng, 2000 - overlap)))
        for overlap in (0, 500, 1400, 2000)
    ]
    pairs = [(text, " ".join(book_words)) for text in short_texts]
    for (short_text, long_text), (resemblance, containment, merged) in zip(
        pairs, compare_pairs(spark, pairs, ScaledSketch())
    ):
        a, b = shingles(short_text), shingles(long_text)
        assert containment == pytest.approx(
            len(a & b) / len(a), abs=0.08 if a & b and a - b else 0
        )
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=0.005)
        assert merged == brute_force_fingerprints(short_text, long_text)


def test_estimates_are_exact_at_scale_one(spark):
    [row] = compare_pairs(
        spark, [("a b c d e f g", "X A  b c\nd e f h i")], ScaledSketch(scale=1)
    )
    assert row[:2] == (2 / 6, 2 / 3)


def test_distinguishes_texts_with_no_sampled_hashes(spark):
    pairs = [("one", "ONE"), ("one", "two"), ("one", None), (None, " ")]
    result = compare_pairs(spark, pairs, ScaledSketch(scale=2**40))
    assert [row[:2] for row in result] == [(1, None), (0, None), (0, None), (1, None)]
    assert [row[2] for row in result] == [
        brute_force_fingerprints(*pair, scale=2**40) for pair in pairs
    ]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_containment_against_merged_fingerprints(spark, settings):
    first, second, unseen = (
        random_prose(random.Random(seed), 400) for seed in range(3)
    )
    reference_docs = documents(
        spark,
        [
            (1, first, "en", "a"),
            (2, second, "en", None),
            (3, first, "en", "a"),
            (4, None),
        ],
    )
    merged_df = merge_fingerprints(reference_docs, "source")
    assert_same_rows(
        merged_df.collect(),
        [
            (source, h)
            for source, text in (("a", first), (None, second))
            for h in brute_force_fingerprints(text)
        ],
    )

    rows = [(1, first), (1, first), (1, unseen), (None, f"{first} {unseen} {second}")]
    reference_hashes = set(brute_force_fingerprints(first, second))
    expected_counts = [
        (
            doc_id,
            len(brute_force_fingerprints(text)),
            len(reference_hashes.intersection(brute_force_fingerprints(text))),
        )
        for doc_id, text in rows
    ]
    with configured(spark, settings):
        result = estimate_containment(
            documents(spark, [*rows, (5, None)]), merged_df
        ).collect()
    assert_same_rows(
        result, [(*row, row[2] / row[1]) for row in expected_counts] + [(5, 0, 0, None)]
    )


def test_corpus_fully_contains_itself(spark, sample_dir):
    assert {
        row.containment
        for row in jobs.corpus_overlap(spark, sample_dir, sample_dir).collect()
    } - {None} == {1}


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_prose(random.Random(1), 400_000)),
        (2, "x" * 300_000),
        (3, "spam " * 100_000),
    ]
    docs = documents(spark, rows).selectExpr("*", "'extra' AS fingerprint")
    result = fingerprint_documents(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "fingerprint").collect(),
        [(doc_id, brute_force_fingerprints(text)) for doc_id, text in rows],
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        fingerprint_documents(empty_df).collect()
        == estimate_containment(empty_df, merge_fingerprints(empty_df)).collect()
        == []
    )
