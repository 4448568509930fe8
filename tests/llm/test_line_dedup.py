import os
import random

import pytest
from pyspark.sql.functions import xxhash64

from choicespark.frames import create_local_dataframe
from choicespark.llm import jobs
from choicespark.llm.line_dedup import remove_repeated_line_runs
from choicespark.llm.suffix_array import build_suffix_array
from tests.llm.corpora import EDGE_CASE_ROWS, documents, assert_same_rows


def brute_force_line_dedup(rows, min_lines):
    seen_runs, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        nonblank_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        removed_indices = set()
        for start in range(len(nonblank_lines) - min_lines + 1):
            run_indices, run = zip(*nonblank_lines[start : start + min_lines])
            if run in seen_runs:
                removed_indices.update(run_indices)
            seen_runs.add(run)
        for (prev_index, _), (next_index, _) in zip(nonblank_lines, nonblank_lines[1:]):
            removed_indices.update(
                range(prev_index, next_index)
                if {prev_index, next_index} <= removed_indices
                else []
            )
        deduped_text = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
            if removed_indices
            else text
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(nonblank_lines),
            sum(i in removed_indices for i, _ in nonblank_lines),
        )
    return [results[row] for row in rows]


def test_suffix_array_matches_naive_sort(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([-5, 3, 8][: rng.randint(1, 3)], k=rng.randint(1, 14))
        for _ in range(30)
    ]
    sequences += [sequences[0], [3, 8] * 12, [3, 8] * 11 + [3, 3], []]
    sorted_suffixes = sorted(
        (symbols[i:], seq_id, i)
        for seq_id, symbols in enumerate(sequences)
        for i in range(len(symbols))
    )
    expected = [
        (
            rank,
            seq_id,
            i,
            (
                len(os.path.commonprefix([suffix, sorted_suffixes[rank - 1][0]]))
                if rank
                else 0
            ),
        )
        for rank, (suffix, seq_id, i) in enumerate(sorted_suffixes)
    ]
    sequences_df = create_local_dataframe(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )
    assert_same_rows(
        build_suffix_array(sequences_df)
        .select("slot", "sequence", "offset", "lcp")
        .collect(),
        expected,
    )


@pytest.mark.parametrize(("options", "min_lines"), [({}, 1), ({"min_lines": 2}, 2)])
def test_sample_matches_brute_force(
    spark, larger_sample_dir, sample_docs, options, min_lines
):
    expected = brute_force_line_dedup(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], min_lines
    )
    assert_same_rows(
        (
            row[:4]
            for row in jobs.line_dedup(spark, larger_sample_dir, **options).collect()
        ),
        expected,
    )


def test_removes_duplicate_line_between_unique_lines(spark):
    rows = [(1, "a\nshared\nb"), (2, "c\nshared\nd"), (3, "e\ntwice\nf\ntwice\ng")]
    result = remove_repeated_line_runs(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert_same_rows(
        result.collect(),
        [(1, "a\nshared\nb", 0), (2, "c\nd", 1), (3, "e\ntwice\nf\ng", 1)],
    )


def test_doc_id_ties_are_broken_by_smallest_text_hash(spark):
    docs = documents(spark, [(7, "a\nshared"), (7, "b\nshared"), (7, "c\nshared")])
    first, *rest = (row.text for row in docs.orderBy(xxhash64("text")).collect())
    expected = [first, *(text.removesuffix("\nshared") for text in rest)]
    assert sorted(
        row.text for row in remove_repeated_line_runs(docs).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("min_lines", [1, 3])
def test_overlapping_runs_and_edge_case_rows(spark, min_lines):
    rng = random.Random(min_lines)
    rows = [
        (
            i,
            "\n".join(
                rng.choices(["a", "b", " b\r", "c", "", f"own {i}"], k=rng.randrange(9))
            ),
        )
        for i in range(80)
    ]
    long_text = "\n".join(f"line {i}" for i in range(40_000))
    rows += [
        *EDGE_CASE_ROWS,
        (100, long_text),
        (101, "line 39997\nline 39998\n\nline 39999\nend"),
        (102, "z\nz\nz\nz\nz"),
    ]
    rows += [
        (103, "p\nq\nr"),
        (103, "p\nq\nr"),
        (None, "p\nq\nr"),
        *((200 + i, f"p\nq\nr\n{i}") for i in range(60)),
    ]
    result = remove_repeated_line_runs(documents(spark, rows), min_lines).collect()
    assert_same_rows(
        (row[:4] for row in result), brute_force_line_dedup(rows, min_lines)
    )
    assert [(row.text, row.removed) for row in result if row.doc_id == 101] == [
        ("end", [(0, 3)])
    ]


def test_empty_table(spark):
    assert remove_repeated_line_runs(documents(spark, [])).collect() == []
