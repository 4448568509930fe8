import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from choicespark.frames import create_local_dataframe
from choicespark.llm import jobs
from choicespark.llm.addressable import ShardReader, encode_shard
from choicespark.llm.pretokens import PreTokenizer, Vocabulary
from choicespark.llm.token_counts import count_tokens, find_single_token_strings
from choicespark.llm.token_store import write_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_prose, assert_same_rows
from tests.support import configured

TEXT_PARTS = st.characters(codec="utf-8") | st.sampled_from(
    [*"aZéß.,!' \n", "'s", "<|endoftext|>"]
)
EDGE_CASE_TEXTS = [
    "It's <|endoftext|>x<|ENDOFTEXT|> don't WE'LL 3.14 !'s",
    "J̌ ́a ﬁ Ǆ 中文 ­ ﻿",
    " ".join(chr(code) + "." for code in range(1, 0x250)),
]


@pytest.fixture(scope="module")
def odd_rows():
    return [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS),
        (50, random_prose(random.Random(1), 20_000) * 35),
        (51, "z" * 30_000),
    ]


@pytest.fixture(scope="module")
def splitter(spark):
    return PreTokenizer(Vocabulary.load(spark, jobs.TOKENIZER))


def encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(TEXT_PARTS).map("".join)))
def test_split_and_merge_matches_library_tokenizer(splitter, library_tokenizer, texts):
    pre_tokens = splitter.split(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, pre_tokens.offsets, pre_tokens.offsets[1:]):
        text_pre_tokens = pre_tokens.distinct.take(
            pre_tokens.index[start:stop]
        ).to_pylist()
        assert [
            token
            for pre_token in text_pre_tokens
            for token in splitter.merge(pre_token)
        ] == encode(library_tokenizer, text)


def test_sample_token_counts_match_library_tokenizer(
    spark, larger_sample_dir, sample_docs, library_tokenizer
):
    rows = jobs.token_counts(spark, larger_sample_dir).collect()
    texts = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(library_tokenizer, text)))
        for doc_id, text in texts
    ]
    assert_same_rows(
        (row[:4] for row in rows), [(*row, row[2] > 2048) for row in expected_counts]
    )
    assert 0 < sum(row.n_whole for row in rows) < sum(row.n_pre_tokens for row in rows)


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_counts_tokens_in_edge_case_rows(spark, odd_rows, name):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    rows = odd_rows if name == jobs.TOKENIZER else odd_rows[:-2]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(tokenizer, text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        (row[:3] for row in count_tokens(documents(spark, rows), name).collect()),
        expected,
    )


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert find_single_token_strings(PreTokenizer(Vocabulary.load(spark, path))) == [
        "a",
        "ab",
        "b",
        "bc",
        "c",
    ]
    assert count_tokens(documents(spark, [(1, "abc ab")]), path).first()[2:] == (
        3,
        2,
        1,
    )


def test_sample_round_trips_through_token_store(
    spark, larger_sample_dir, sample_docs, library_tokenizer
):
    expected, start = [], 0
    for doc in sorted(sample_docs, key=lambda doc: doc["doc_id"]):
        token_ids = np.array([*encode(library_tokenizer, doc["text"]), 2], "<u4")
        expected.append(
            (doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)
    assert_same_rows(jobs.token_output(spark, larger_sample_dir).collect(), expected)


def test_sharding_and_random_access_with_edge_case_rows(
    spark, tmp_path, odd_rows, library_tokenizer
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        store = write_tokens(
            documents(spark, odd_rows),
            str(tmp_path),
            jobs.TOKENIZER,
            end_id=2,
            shard_tokens=15,
        )
    actual = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in odd_rows if row[0] is not None),
        None,
        None,
    ]
    expected = [
        (doc_id, np.array([*encode(library_tokenizer, text), 2], "<u4").tobytes())
        for doc_id, text in odd_rows
    ]
    assert_same_rows(((row.doc_id, bytes(row.ids)) for row in actual), expected)

    tokens = np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    positions = [
        *range(120),
        *random.Random(2).sample(range(len(tokens)), 200),
        len(tokens) - 1,
        5,
    ]
    positions_df = create_local_dataframe(
        spark,
        [[position] for position in (*positions, -1, len(tokens), None)],
        "position long",
    )
    invalid_position_rows = [(-1, None), (len(tokens), None), (None, None)]
    assert_same_rows(
        store.tokens_at(positions_df).collect(),
        [(position, tokens[position]) for position in positions]
        + invalid_position_rows,
    )


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_shard_random_access_reads_bounded_bytes(distinct):
    rng = np.random.default_rng(distinct)
    tokens = rng.permutation(
        np.append(np.arange(distinct), rng.zipf(1.3, 50_000) % distinct)
    ).astype(np.uint32)
    shard_bytes = b"".join(
        encode_shard(
            pa.array([7], pa.int64()),
            np.array([len(tokens)]),
            np.array_split(tokens, 3),
        )
    )

    class CountingFile:
        bytes_read = 0

        def size(self):
            return len(shard_bytes)

        def read_at(self, count, offset):
            self.bytes_read += count
            return shard_bytes[offset : offset + count]

    reader = ShardReader(file := CountingFile())
    assert np.array_equal(reader.tokens(0, len(tokens)), tokens)
    for position in [
        0,
        511,
        512,
        513,
        len(tokens) - 1,
        *rng.integers(len(tokens), size=300).tolist(),
    ]:
        file.bytes_read = 0
        assert reader.tokens(position, position + 1) == tokens[position]
        assert file.bytes_read <= 3 + 2 * (64 + 4)
    with pytest.raises(ValueError, match="incomplete"):
        ShardReader(pa.BufferReader(shard_bytes[:-1]))


def test_empty_table(spark, tmp_path):
    assert count_tokens(documents(spark, []), jobs.TOKENIZER).collect() == []
    assert (
        write_tokens(documents(spark, []), str(tmp_path), jobs.TOKENIZER, 2)
        .documents()
        .collect()
        == []
    )
