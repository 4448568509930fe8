"""Pre-tokenize batches of texts with a ``tokenizers`` file, so that each distinct pre-token is encoded only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from choicespark.llm.batches import lengths_to_offsets, concat_ranges, split_words

# The steps of a word-level tokenizer. None depends on context across whitespace, so it can be run word by word.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# With those steps, Latin-1 letters followed by common punctuation split into just these two pre-tokens, lowercased.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:;?]*)$"
# Prefix that distinguishes a special token from ordinary text that normalises to the same string.
_SPECIAL_MARK = "\0"
_MAX_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, read once and broadcast so that executors do not need a local copy of the file."""

    definition: Broadcast
    word_by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file. Relative paths are resolved against ``TOKENIZER_DIR``."""
        text = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        config = json.loads(text)
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"{path}: only special tokens that match their exact text are supported"
            )
        if config["model"].get("dropout") or not config["pre_tokenizer"]:
            raise ValueError(
                f"{path}: the tokenizer needs a pre-tokenizer and no dropout"
            )
        word_by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens)
        )
        return cls(spark.sparkContext.broadcast(text), word_by_word)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text i consists of ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def total_per_text(self, pre_token_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(pre_token_values[self.index])[self.offsets])


class PreTokenizer:
    """Runs ``Tokenizer.encode``, without adding special tokens, in two stages: pre-tokenization and merging."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition.value)
        self._word_by_word = vocabulary.word_by_word
        self._tokenize = self.tokenizer.model.tokenize
        added_tokens = {
            token.content: token_id
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self._special_ids = {
            _SPECIAL_MARK + content: [token_id]
            for content, token_id in added_tokens.items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Split whole texts into pre-tokens. A null text yields none."""
        if self._word_by_word:
            segments, offsets = split_words(texts)
            pre_tokens, parent_ids = self._split_words(
                segments.dictionary.cast(pa.string())
            )
        else:
            segments = texts.fill_null("").dictionary_encode()
            offsets = np.arange(len(texts) + 1)
            pre_tokens, parent_ids = self._split_each(segments.dictionary)
        pre_tokens = pre_tokens.dictionary_encode()
        indices_by_segment = pre_tokens.indices.to_numpy()[
            np.argsort(parent_ids, kind="stable")
        ]
        counts = np.bincount(parent_ids, minlength=len(segments.dictionary))
        segment_ids = segments.indices.to_numpy()
        index = indices_by_segment[
            concat_ranges(lengths_to_offsets(counts)[segment_ids], counts[segment_ids])
        ]
        return PreTokens(
            pre_tokens.dictionary,
            index,
            lengths_to_offsets(counts[segment_ids])[offsets],
        )

    def merge(self, pre_token: str) -> list[int]:
        """Return the token ids of one pre-token."""
        return self._special_ids.get(pre_token) or [
            token.id for token in self._tokenize(pre_token)
        ]

    def _split_words(self, distinct_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split like ``_split_each``, with a vectorised fast path for plain words, which make up nearly all input."""
        parts = pc.extract_regex(distinct_words, _PLAIN_WORD)
        unmatched_ids = np.flatnonzero(parts.is_null().to_numpy(zero_copy_only=False))
        pre_tokens, parent_ids = self._split_each(distinct_words.take(unmatched_ids))
        chunks = [(pre_tokens, unmatched_ids[parent_ids])]
        for part in parts.flatten():
            non_empty_ids = np.flatnonzero(
                pc.binary_length(part).fill_null(0).to_numpy()
            )
            chunks.append(
                (_to_byte_level(pc.utf8_lower(part.take(non_empty_ids))), non_empty_ids)
            )
        pre_tokens, parent_ids = zip(*chunks)
        return pa.concat_arrays(pre_tokens), np.concatenate(parent_ids)

    def _split_each(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split segments with ``tokenizers``, returning the pre-tokens in order and the segment index of each."""
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        pre_tokens, parent_ids = [], []
        for segment_id, segment in enumerate(segments.to_pylist()):
            for i, part in enumerate(self._special.split(segment)):
                if i % 2:
                    pre_tokens.append(_SPECIAL_MARK + part)
                elif part:
                    normalised = normalizer.normalize_str(part) if normalizer else part
                    pre_tokens += [
                        pre_token for pre_token, _ in pre_tokenize(normalised)
                    ]
            parent_ids += [segment_id] * (len(pre_tokens) - len(parent_ids))
        return pa.array(pre_tokens, pa.string()), np.array(parent_ids, np.int64)


class PreTokenCache:
    """Maps a function over arrays of distinct pre-tokens, caching a bounded number of results."""

    def __init__(self, function: Callable[[str], object], result_type: pa.DataType):
        self._function = function
        self._keys = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, distinct_pre_tokens: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(distinct_pre_tokens, value_set=self._keys)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._keys) + np.arange(len(cache_misses))
        new_keys = distinct_pre_tokens.take(cache_misses)
        new_results = pa.array(
            map(self._function, new_keys.to_numpy(zero_copy_only=False)),
            self._results.type,
        )
        results = pa.concat_arrays([self._results, new_results])
        # Frequent pre-tokens appear early, so cache the first ones seen and never evict.
        if len(self._keys) < _MAX_CACHE_SIZE:
            self._keys, self._results = (
                pa.concat_arrays([self._keys, new_keys]),
                results,
            )
        return results.take(indices)


def _to_byte_level(pre_tokens: pa.Array) -> pa.Array:
    """Encode strings of printable characters in the byte-level alphabet, which has one character per UTF-8 byte."""
    input_offsets = lengths_to_offsets(pc.binary_length(pre_tokens).to_numpy())
    data = np.frombuffer(pre_tokens.buffers()[2] or b"", np.uint8, input_offsets[-1])
    non_ascii = np.flatnonzero(data > 0x7F)
    # Bytes 0x80 to 0xA0 and 0xAD are not printable in Latin-1, so they map to code points starting at U+0122.
    code_points = data[non_ascii].astype(np.uint16)
    code_points = np.where(
        code_points == 0xAD,
        0x143,
        np.where(code_points <= 0xA0, code_points + 0xA2, code_points),
    )
    encoded = data.copy()
    encoded[non_ascii] = 0x80 | code_points & 0x3F
    encoded = np.insert(encoded, non_ascii, 0xC0 | code_points >> 6)
    output_offsets = (input_offsets + np.searchsorted(non_ascii, input_offsets)).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(pre_tokens), pa.py_buffer(output_offsets), pa.py_buffer(encoded)
    )
