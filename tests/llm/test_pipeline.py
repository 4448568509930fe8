import random
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from choicespark.llm.scratch import FREE_SHUFFLES_SETTING, freeing_shuffles, materialise
from choicespark.workspace import shared_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    assert_same_rows,
    words,
)


@pytest.fixture
def leak(tmp_path):
    benchmark_text = random_prose(random.Random(0), 30)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    return benchmark_text


def test_each_stage_removes_only_expected_rows(
    spark, tmp_path, leak, library_tokenizer
):
    rng = random.Random(1)
    clean_rows = [
        (i, random_prose(rng, 200), "en", ["a", "b", None][i % 3]) for i in range(120)
    ]
    clean_rows += [
        (None, random_prose(rng, 200), None, "a"),
        (120, random_prose(rng, 30_000), "en", "b"),
    ]
    low_quality_rows = [(200, " ### ".join(words(random_prose(rng, 100))), "en", "a")]
    low_quality_rows += [row for row in EDGE_CASE_ROWS if len(words(row[1])) < 10]
    duplicate_rows = [
        (300, clean_rows[0][1], "en", "a"),
        (301, clean_rows[1][1] + " and more", "en", "b"),
        clean_rows[2],
    ]
    contaminated_rows = [(400, f"{random_prose(rng, 99)} {leak}", "en", "a")]

    docs = input_df = documents(
        spark, clean_rows + low_quality_rows + duplicate_rows + contaminated_rows
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialise(stage(spark, docs, str(tmp_path)))
        outputs.append(docs.collect())

    *filter_outputs, mixed_rows, stored_rows = outputs
    for actual, expected in zip(
        filter_outputs,
        [
            clean_rows + duplicate_rows + contaminated_rows,
            clean_rows + contaminated_rows,
            clean_rows,
        ],
        strict=True,
    ):
        assert sorted(str(row.doc_id) for row in actual) == sorted(
            str(row[0]) for row in expected
        )
    n_clean_words = sum(len(words(row[1])) for row in clean_rows)
    assert sum(len(words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * n_clean_words, abs=2
    )
    assert len(stored_rows) == len(mixed_rows)
    n_tokens = sum(
        len(library_tokenizer.encode(row.text, add_special_tokens=False)) + 1
        for row in mixed_rows
    )
    assert max(row.start + row.n_tokens for row in stored_rows) == n_tokens


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path, leak):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df, decontaminated_df, mixed_df, stored_df = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert (
        deduped_df.columns
        == decontaminated_df.columns
        == mixed_df.columns
        == docs.columns
    )
    assert_same_rows((row[:2] for row in deduped_df.collect()), set(EDGE_CASE_ROWS))
    assert_same_rows((row[:2] for row in decontaminated_df.collect()), EDGE_CASE_ROWS)
    assert {row[:2] for row in mixed_df.collect()} >= {
        row for row in EDGE_CASE_ROWS if words(row[1])
    }
    assert all(words(row.text) for row in mixed_df.collect())
    assert_same_rows(
        stored_df.select("doc_id").collect(), [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert [
        row.n_tokens for row in stored_df.filter("doc_id IN (900, 901)").collect()
    ] == [1, 1]


def test_pipeline_handles_empty_corpus_and_leaves_one_scratch_table(
    spark, tmp_path, leak
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    existing_scratch_dirs = set(
        Path(shared_folder(spark)).glob("choicespark/*/scratch-*")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert (
        len(
            set(Path(shared_folder(spark)).glob("choicespark/*/scratch-*"))
            - existing_scratch_dirs
        )
        == 1
    )


def test_overlapping_writes_restore_session_config(spark):
    original_value, (first, second) = spark.conf.get(FREE_SHUFFLES_SETTING), (
        ExitStack(),
        ExitStack(),
    )
    for stack in (first, second):
        stack.enter_context(freeing_shuffles(spark))
    first.close()
    assert spark.conf.get(FREE_SHUFFLES_SETTING) == "true"
    second.close()
    assert spark.conf.get(FREE_SHUFFLES_SETTING) == original_value
