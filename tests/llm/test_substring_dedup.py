import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from choicespark.llm import jobs, substring_dedup
from choicespark.llm.batches import mix64
from choicespark.llm.recompression import compute_anchor_keys
from choicespark.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    assert_same_rows,
    words,
)


def brute_force_substring_dedup(rows, window):
    def get_ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {i + k for i in duplicate_starts for k in range(window)}
        yield doc_id, len(words(text)), len(removed_positions), " ".join(
            w for i, w in enumerate(words(text)) if i not in removed_positions
        )


def check(spark, rows, window):
    result = remove_repeated_passages(documents(spark, rows, 5), window).collect()
    assert_same_rows(
        ((r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in result),
        brute_force_substring_dedup(rows, window),
    )
    return result


def test_sample_matches_brute_force(spark, larger_sample_dir, sample_docs):
    expected = brute_force_substring_dedup(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], 13
    )
    digests = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_same_rows(jobs.substring_dedup(spark, larger_sample_dir).collect(), digests)


@pytest.mark.parametrize("window", [1, 13, 50])
def test_repetitive_text_and_passages_near_window_size(spark, window):
    rng = random.Random(window)
    passage = words(random_prose(rng, 200))
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        start = rng.randrange(140)
        length = window + rng.randint(-1, 1)
        parts = [
            passage[start : start + length],
            ["a"] * rng.randrange(60),
            ["a", "b"] * rng.randrange(30),
        ]
        parts += [rng.choices("xy", k=40), words(random_prose(rng, 5))]
        rows.append(
            (doc_id, " ".join(word for part in rng.sample(parts, 3) for word in part))
        )
    check(spark, rows, window)


@pytest.mark.parametrize("remembered", [4, 1024])
def test_cross_batch_key_cache_does_not_affect_results(spark, monkeypatch, remembered):
    monkeypatch.setattr(substring_dedup, "_BATCH_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "_REMEMBERED_KEYS", remembered)
    rng = random.Random(remembered)
    passages = [random_prose(rng, 15) for _ in range(60)]
    doc_ids = [*range(250), 2**63 - 1, None]
    sampled_passages = rng.choices(passages, [1 / rank for rank in range(1, 61)], k=400)
    check(
        spark,
        [
            (
                rng.choice(doc_ids),
                f"{random_prose(rng, 3)} {passage} " * rng.randint(1, 2),
            )
            for passage in sampled_passages
        ],
        13,
    )


@pytest.mark.parametrize(
    "step", [substring_dedup._emit_anchor_rows, substring_dedup._emit_window_rows]
)
def test_repeated_passage_keys_are_emitted_once_per_task(step):
    passage = random_prose(random.Random(0), 20)
    columns = {"version": [0] * 5, "text": [passage] * 5, "spans": [list(range(8))] * 5}
    batches = (
        pa.record_batch({"doc_id": list(range(start_id, start_id + 5))} | columns)
        for start_id in range(0, 200, 5)
    )
    emitted_keys = [
        row["key"]
        for batch in step(batches, 13)
        for row in batch.to_pylist()
        if not row["known"]
    ]
    assert 0 < len(emitted_keys) == len(set(emitted_keys))


def test_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = random_prose(rng, 350_000)
    shared_text = random_prose(rng, 20)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text[-400:]),
        (3, shared_text),
        (3, shared_text + " too"),
        (None, shared_text),
    ]
    rows += [
        (4, shared_text),
        (4, shared_text),
        (4, "short"),
        *((10 + i, shared_text) for i in range(300)),
    ]
    result = check(spark, rows, 13)
    assert {row.text for row in result if row.doc_id in (900, 901, 902)} == {
        text for _, text in EDGE_CASE_ROWS[:3]
    }


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, "  a\n\nb  c\td e\r\nb c d")]
    result = sorted(remove_repeated_passages(documents(spark, rows), 3).collect())
    assert [(row.text, row.removed) for row in result] == [
        ("b c d", []),
        ("  a\n\ne\r\n", [(1, 4), (5, 8)]),
    ]


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 6), st.integers(1, 30))
def test_anchor_key_depends_only_on_its_window(data, alphabet_size, window_size):
    symbols = st.integers(1, alphabet_size)
    window = data.draw(st.lists(symbols, min_size=window_size, max_size=window_size))
    prefix = data.draw(st.lists(symbols, max_size=25))
    suffix = data.draw(st.lists(symbols, max_size=25))
    expected = compute_anchor_keys(
        mix64(np.array(window, np.uint64)), np.array([0]), window_size
    )
    assert expected == compute_anchor_keys(
        mix64(np.array(prefix + window + suffix, np.uint64)),
        np.array([len(prefix)]),
        window_size,
    )


def test_most_adjacent_windows_share_an_anchor():
    word_hashes = mix64(np.arange(1, 100_013, dtype=np.uint64))
    assert len(set(compute_anchor_keys(word_hashes, np.arange(100_000), 13))) < 40_000


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
