import itertools
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from choicespark.frames import create_local_dataframe
from choicespark.llm import jobs, single_edits
from choicespark.llm.single_edits import find_single_edit_pairs
from choicespark.llm.spelling import VariantRules, group_variants, extract_words
from tests.llm.corpora import EDGE_CASE_ROWS, documents, assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def runs_of(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_TABLE))


def find_edit_neighbours(words):
    """Map each word to its neighbours at edit distance 1 by deleting and masking each character in turn."""
    neighbours = {word: set() for word in words}
    words_by_mask = defaultdict(set)
    for word in words:
        for i in range(len(word)):
            words_by_mask[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in neighbours:
                neighbours[word].add(shorter)
                neighbours[shorter].add(word)
    for group in words_by_mask.values():
        for word in group:
            neighbours[word] |= group - {word}
    return neighbours


def brute_force_spelling_corrections(occurrences):
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if len(word) >= 7 and count >= 2
    }
    neighbours = find_edit_neighbours(counts)
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word in counts
    ]


def create_words_df(spark, words):
    return create_local_dataframe(
        spark, [(word,) for word in words], "word string"
    ).repartition(3)


def test_sample_matches_brute_force(spark, larger_sample_dir, sample_docs):
    expected = brute_force_spelling_corrections(
        word for doc in sample_docs for word in runs_of(doc["text"])
    )
    assert_same_rows(
        jobs.spelling_variants(spark, larger_sample_dir).collect(), expected
    )


@pytest.mark.parametrize("block_words", [2, 128])
def test_single_edit_pairs_match_levenshtein_on_all_short_words(spark, block_words):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("a\0😀", repeat=length)
    ]
    pairs_df = create_local_dataframe(
        spark, itertools.product(words, words), "a string, b string"
    )
    assert_same_rows(
        find_single_edit_pairs(create_words_df(spark, words), block_words).collect(),
        pairs_df.filter("levenshtein(a, b) = 1").collect(),
    )


def test_long_shared_prefix_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    original_tiles = single_edits._tiles
    comparison_counts = []

    def tiles_spy(*args):
        comparison_counts.append(
            original_tiles(*args)
            .agg(expr("sum(size(longer) * size(others))"))
            .first()[0]
        )
        return original_tiles(*args)

    monkeypatch.setattr(single_edits, "_tiles", tiles_spy)
    words = {
        "internationalis" + "".join(rng.choices(string.ascii_lowercase, k=4))
        for _ in range(8000)
    }
    words |= {"wide" + chr(0x4E00 + offset) for offset in range(300)}
    expected = [
        (word, other)
        for word, neighbours in find_edit_neighbours(words).items()
        for other in neighbours
    ]
    assert_same_rows(
        find_single_edit_pairs(create_words_df(spark, words)).collect(), expected
    )
    assert comparison_counts[0] < 100 * len(words)


def test_group_variants_resolves_ties_and_correction_chains(spark):
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaabb": 200,
        "aaaabbb": 2000,
        "aaabbbb": 20_000,
    }
    counts |= {
        "tiedword": 3,
        "tiedwordé": 30,
        "tiedwordz": 30,
        "closeone": 3,
        "closeones": 29,
        "closeon": 1,
    }
    occurrences = [*Counter(counts).elements(), "short", "short"]
    actual = group_variants(
        create_words_df(spark, [*occurrences, None]).selectExpr(
            "*", "1 AS n", "'x' AS form"
        )
    ).collect()
    assert_same_rows(actual, brute_force_spelling_corrections(occurrences))
    by_word = {row.word: tuple(row[1:]) for row in actual}
    assert by_word["aaaaaaa"] == ("aaaaaab", "aaabbbb", 2, 1, 20)
    assert by_word["tiedword"] == ("tiedwordz", "tiedwordz", 3, 2, 30)
    assert by_word["closeone"] == (None, "closeone", 3, 1, None)


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉCOLIÈRE Écolière écolière 1×2÷34567 a×b÷cde " * 2),
        (2, "Delivered, deliverd. " * 30_000),
    ]
    long_word = "ab" * 50_000
    actual = group_variants(
        extract_words(
            documents(spark, [*rows, (3, f"{long_word} {long_word[1:]} " * 2)])
        )
    ).collect()
    expected = brute_force_spelling_corrections(
        word for _, text in rows for word in runs_of(text)
    )
    assert_same_rows(
        actual,
        expected
        + [(word, None, word, 2, 1, None) for word in (long_word, long_word[1:])],
    )


def test_empty_table_and_invalid_rules(spark):
    assert group_variants(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        VariantRules(dominance=1)
