"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from choicespark.llm.batches import split_batches_by_text_size
from choicespark.llm.pretokens import PreTokenizer, PreTokenCache, Vocabulary

_BATCH_BYTES = 4 << 20


def find_single_token_strings(pre_tokenizer: PreTokenizer) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token as standalone pre-tokens.

    Vocabulary membership is not enough, since a higher-priority merge can segment a string differently. Each
    candidate is therefore verified by running the merges on it.
    """
    word_suffix = (
        getattr(pre_tokenizer.tokenizer.model, "end_of_word_suffix", None) or ""
    )
    entries = pre_tokenizer.tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        entry.removesuffix(word_suffix)
        for entry in entries
        if entry.endswith(word_suffix)
    )
    return sorted(
        candidate
        for candidate in candidates
        if len(pre_tokenizer.merge(candidate)) == 1
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens in each row of ``docs`` (doc_id, text), matching the ``tokenizers`` library, without a shuffle.

    Returns doc_id, ``n_bytes``, ``n_tokens``, ``n_pre_tokens`` and ``n_whole`` (the number of pre-tokens that needed
    no merging). Special tokens are not added, but one that appears literally in a text counts as one token. Texts
    are never truncated, and null is treated as empty. Rows are counted independently, regardless of id. Other
    columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_file)
    single_tokens_bc = spark.sparkContext.broadcast(
        pa.array(find_single_token_strings(PreTokenizer(vocabulary)), pa.string())
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(vocabulary)
        token_count_cache = PreTokenCache(
            lambda pre_token: len(pre_tokenizer.merge(pre_token)), pa.int64()
        )
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            pre_tokens = pre_tokenizer.split(batch["text"])
            is_single_token = pc.is_in(
                pre_tokens.distinct, value_set=single_tokens_bc.value
            ).to_numpy(zero_copy_only=False)
            token_counts = np.ones(len(is_single_token), np.int64)
            token_counts[~is_single_token] = token_count_cache(
                pre_tokens.distinct.filter(~is_single_token)
            ).to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"])
                    .fill_null(0)
                    .cast(pa.int64()),
                    "n_tokens": pre_tokens.total_per_text(token_counts),
                    "n_pre_tokens": np.diff(pre_tokens.offsets),
                    "n_whole": pre_tokens.total_per_text(is_single_token),
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_pre_tokens long, n_whole long",
    )
