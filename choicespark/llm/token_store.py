"""Store a tokenised corpus as a folder of random-access shards, with a manifest that records their order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, expr

from choicespark.llm.addressable import ShardReader, encode_shard
from choicespark.llm.batches import (
    split_batches_by_text_size,
    find_group_starts,
    lengths_to_offsets,
)
from choicespark.llm.pretokens import PreTokenizer, PreTokenCache, Vocabulary
from choicespark.llm.scratch import materialise
from choicespark.llm.task_files import open_file, publish
from choicespark.llm.text import version
from choicespark.operators.prefix_sums import with_exclusive_prefix_sums
from choicespark.sources import files

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"
_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 23,
) -> TokenStore:
    """Tokenise each row of ``docs`` (doc_id, text), append ``end_id``, and write to a new folder in doc_id order.

    ``shard_tokens`` is the target shard size; documents are never truncated or split across shards. A null or
    empty text encodes to just ``end_id``. Rows with duplicate ids are all written, ordered by text hash, and rows
    with a null id come last. Other columns are ignored, and empty input produces an empty store.
    The manifest is written last, so a folder without one is incomplete.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_file)
    folder = files.create_folder(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_chunks = _encode_documents(batches, vocabulary, end_id, shard_tokens)
        for shard_id, chunks in groupby(encoded_chunks, key=lambda chunk: chunk[0]):
            _, doc_ids, lengths, tokens = zip(*chunks)
            lengths = np.concatenate(lengths)
            file_name = (
                f"tokens-{TaskContext.get().partitionId():010d}-{shard_id:010d}.dac"
            )
            with publish(f"{folder}/{file_name}") as stream:
                stream.writelines(
                    encode_shard(pa.concat_arrays(doc_ids), lengths, tokens)
                )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_tokens": [lengths.sum()],
                    "n_docs": [len(lengths)],
                }
            )

    sort_keys = [asc_nulls_last("doc_id"), "version"]
    partitioned_docs = docs.select(
        col("doc_id").cast("long"), version(), "text"
    ).repartitionByRange(*sort_keys)
    shards = partitioned_docs.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shards, "file string, n_tokens long, n_docs long"
    )
    manifest = with_exclusive_prefix_sums(
        materialise(shards), ["file"], start=col("n_tokens")
    )
    manifest.select("file", "start", "n_tokens", "n_docs").write.parquet(
        f"{folder}/manifest.parquet"
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a folder written by ``write_tokens``. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest.parquet"
        )

    def documents(self) -> DataFrame:
        """Return each document's doc_id, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""
        folder = self.folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(f"{folder}/{entry['file']}") as file:
                    yield from _read_documents(ShardReader(file), entry["start"])

        partitioned_manifest = self.manifest.repartitionByRange(
            max(1, self.manifest.count()), "file"
        )
        return partitioned_manifest.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def checksums(self) -> DataFrame:
        """Return each document with ``ids_crc32`` instead of ``ids``, for auditing or comparing stores."""
        return self.documents().select(
            "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each row of ``positions``; the id is null if no token is there."""
        folder = self.folder

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_ids = []
                for file_name, rows in groupby(
                    batch.to_pylist(), key=lambda row: row["file"]
                ):
                    if file_name is None:
                        token_ids += [None for _ in rows]
                        continue
                    with open_file(f"{folder}/{file_name}") as file:
                        shard = ShardReader(file)
                        token_ids += [
                            int(shard.tokens(row["place"], row["place"] + 1)[0])
                            for row in rows
                        ]
                yield pa.record_batch(
                    {
                        "position": batch["position"],
                        "token_id": pa.array(token_ids, pa.int64()),
                    }
                )

        # Bin the positions so that the shard lookup is an equi-join rather than a range join.
        bins_expr = f"explode(sequence(start div {_BATCH_TOKENS}, (start + n_tokens) div {_BATCH_TOKENS})) AS stretch"
        join_condition = expr(
            f"position div {_BATCH_TOKENS} = stretch AND position >= start AND position < start + n_tokens"
        )
        requested_positions = positions.select(col("position").cast("long"))
        shard_positions = requested_positions.join(
            self.manifest.selectExpr("*", bins_expr), join_condition, "left"
        )
        sorted_positions = shard_positions.selectExpr(
            "position", "file", "position - start AS place"
        ).orderBy("position")
        return sorted_positions.mapInArrow(read_tokens, "position long, token_id long")


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (shard id, doc ids, lengths, tokens) for each chunk of consecutive documents in the same shard."""
    pre_tokenizer = PreTokenizer(vocabulary)
    token_id_cache = PreTokenCache(pre_tokenizer.merge, pa.list_(pa.uint32()))
    tokens_emitted = 0
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        pre_tokens = pre_tokenizer.split(batch["text"])
        token_ids = token_id_cache(pre_tokens.distinct)
        lengths = pre_tokens.total_per_text(token_ids.value_lengths().to_numpy())
        tokens = np.insert(
            token_ids.take(pre_tokens.index).flatten().to_numpy(),
            np.cumsum(lengths),
            end_id,
        )
        offsets = lengths_to_offsets(lengths + 1)
        shard_ids = (tokens_emitted + offsets[:-1]) // shard_tokens
        chunk_bounds = np.append(find_group_starts(shard_ids), len(shard_ids))
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            chunk_tokens = tokens[offsets[start] : offsets[end]]
            yield shard_ids[start], batch["doc_id"][start:end], lengths[
                start:end
            ] + 1, chunk_tokens
        tokens_emitted += len(tokens)


def _read_documents(shard: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    doc_ids, offsets = shard.documents()
    batch_bounds = np.append(
        find_group_starts(offsets[:-1] // _BATCH_TOKENS), len(doc_ids)
    )
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        batch_offsets = offsets[start : end + 1]
        tokens = shard.tokens(int(batch_offsets[0]), int(batch_offsets[-1]))
        buffers = [
            None,
            pa.py_buffer((4 * (batch_offsets - batch_offsets[0])).astype(np.int32)),
            pa.py_buffer(tokens),
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": shard_start + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
            }
        )
