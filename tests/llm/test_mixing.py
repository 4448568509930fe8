import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from choicespark.llm import jobs
from choicespark.llm.mixing import MixtureConfig, allocate_words, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    assert_same_rows,
    words,
)
from tests.support import configured


def redistributed_targets(sizes, weights, scale, max_epochs):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = scale * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def words_by_source(rows):
    word_counts = Counter()
    for text, source in rows:
        word_counts[source] += len(words(text))
    return word_counts


def assert_training_mix(result, rows):
    sizes = words_by_source(rows)
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    targets = redistributed_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    assert len(result) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row["size"] for row in source_rows if row["size"]] or [0]
        assert (
            max(epochs) <= 2
            and max(epochs) - min(epochs) <= 1
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["B", "a", "é", "￿", "😀", "", None]
    rows = [
        (i, random_prose(rng, rng.randrange(40)), "en", rng.choice(sources))
        for i in range(400)
    ]
    rows += [(*row, None, "Aodd") for row in EDGE_CASE_ROWS]
    return rows + [(500, None, "en", "void"), (501, "w " * 9_000, "en", "hot")]


def test_sample_meets_source_budgets(spark, larger_sample_dir, sample_docs):
    result = jobs.source_mixing(spark, larger_sample_dir).collect()
    assert_training_mix(result, [(doc["text"], doc["source"]) for doc in sample_docs])


def test_allocation_matches_sequential_epoch_simulation(spark, uneven_rows):
    docs = documents(spark, set(uneven_rows))
    shuffled_rows = docs.orderBy(
        xxhash64(lit(jobs.TRAINING_MIX.seed), "doc_id", "text")
    ).collect()
    sizes = words_by_source((row.text, row.source) for row in shuffled_rows)
    expected = []
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    for source, target in redistributed_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), 1.5, 2
    ).items():
        source_rows, remaining_budget, allocated = (
            [row for row in shuffled_rows if row.source == source],
            int(target + 0.5),
            Counter(),
        )
        for row in source_rows * 2:
            n_words = min(remaining_budget, len(words(row.text)))
            allocated[row], remaining_budget = (
                allocated[row] + n_words,
                remaining_budget - n_words,
            )
        expected += [
            (row.doc_id, len(words(row.text)), allocated[row]) for row in source_rows
        ]
    assert_same_rows(
        allocate_words(docs, jobs.TRAINING_MIX)
        .select("doc_id", "size", "taken")
        .collect(),
        expected,
    )


def test_edge_case_allocation_is_independent_of_partitioning(spark, uneven_rows):
    result = allocate_words(documents(spark, uneven_rows), jobs.TRAINING_MIX).collect()
    assert_training_mix(result, [(row[1], row[3]) for row in uneven_rows])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_same_rows(
            allocate_words(
                documents(spark, uneven_rows[::-1], 7), jobs.TRAINING_MIX
            ).collect(),
            result,
        )


def test_mixed_corpus_matches_word_budgets_exactly(spark):
    rng = random.Random(2)
    rows = [(i, random_prose(rng, 10), "en", "abc"[i % 3]) for i in range(30)] + [
        (99, random_prose(rng, 99_700), "en", None)
    ]
    docs = documents(spark, [*rows, (98, None, "en", "a")]).withColumn(
        "n_chars", length("text").cast("long")
    )
    mixed_df = mix_sources(
        docs, MixtureConfig({"a": 255, "b": 45, None: 49_700}, scale=0.5, max_epochs=3)
    )
    mixed_rows = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes
    assert words_by_source((row.text, row.source) for row in mixed_rows) == {
        "a": 255,
        "b": 45,
        None: 49_700,
    }
    text_by_id = {row[0]: row[1] for row in rows}
    assert all(
        text_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in mixed_rows
    )


def test_duplicate_rows_are_truncated_equally(spark):
    result = allocate_words(
        documents(spark, [(1, "a b c d e f")] * 3), MixtureConfig([1], scale=0.5)
    )
    assert [row.taken for row in result.collect()] == [3, 3, 3]
    mixed_df = mix_sources(
        documents(spark, [(1, "a b c d e f")] * 3), MixtureConfig([1], scale=1.5)
    )
    assert Counter(row.text for row in mixed_df.collect()) == {
        "a b c d e f": 3,
        "a b c": 3,
    }


def test_empty_table(spark):
    assert allocate_words(documents(spark, []), jobs.TRAINING_MIX).collect() == []


def test_supports_token_budgets(spark):
    docs = documents(spark, [(i, "one", "en", "ab"[i % 2]) for i in range(-2, 41)])
    token_counts_df = docs.selectExpr(
        "doc_id", "text", "source", "nullif(doc_id, -2) AS n_tokens"
    )
    rows = allocate_words(
        token_counts_df, MixtureConfig({"a": 3, "b": 1}, scale=0.5), size="n_tokens"
    ).collect()
    assert all(row.taken <= row["size"] == max(row.doc_id, 0) for row in rows)
    assert [
        sum(row.taken for row in rows if row.source == source) for source in "ab"
    ] == [308, 103]
