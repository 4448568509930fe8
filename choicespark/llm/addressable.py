"""Token shard file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are mapped to codes by descending frequency and split into one-byte chunks. Level 0 stores every token's
lowest chunk, level 1 the next chunk of the tokens that have one, and so on. A continuation bitmap per level marks
the tokens with more chunks, and a rank directory maps a position in one level to the position in the next. Any
token can therefore be accessed with a few small reads, without decoding its neighbours.

All numbers are little-endian. The file layout is:

    header      "DAC1"; the numbers of levels, distinct ids and documents (uint32); the length of each level (uint64)
    ids         the token id for each code (uint32)
    documents   document ids (int64), id validity flags (uint8), start offsets and the final end offset (int64)
    levels      the chunks; then, except at the last level, the bitmap and the set-bit count before every 512th bit (uint32)
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from choicespark.llm.batches import lengths_to_offsets

_MAGIC = b"DAC1"
_HEADER = "<4sIII"
_CHUNK_BITS = 8
_BLOCK_BITS = 512


def encode_shard(
    doc_ids: pa.Array, doc_lengths: np.ndarray, token_batches: Sequence[np.ndarray]
) -> Iterator[bytes]:
    """Encode the batched tokens of consecutive documents, yielding the sections of the shard file in order."""
    max_id = max(int(batch.max()) for batch in token_batches)
    counts = sum(np.bincount(batch, minlength=max_id + 1) for batch in token_batches)
    ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.min_scalar_type(len(ids)))
    id_to_code[ids] = np.arange(len(ids))

    codes = np.concatenate([id_to_code[batch] for batch in token_batches])
    level_lengths = []
    levels = []
    while True:
        level_lengths.append(len(codes))
        levels.append(codes.astype(np.uint8))
        has_next_chunk = codes >= 1 << _CHUNK_BITS
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), _BLOCK_BITS // 8),
            dtype=int,
        )
        levels += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")]
        codes = codes[has_next_chunk] >> _CHUNK_BITS

    yield struct.pack(_HEADER, _MAGIC, len(level_lengths), len(ids), len(doc_lengths))
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        has_id,
        lengths_to_offsets(doc_lengths).astype("<i8"),
    ]
    for section in [
        np.array(level_lengths, "<u8"),
        ids.astype("<u4"),
        *documents,
        *levels,
    ]:
        yield section.tobytes()


class ShardReader:
    """Random-access reader for the tokens in an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        header_bytes = struct.calcsize(_HEADER)
        magic, n_levels, n_ids, self._n_docs = struct.unpack(
            _HEADER, file.read_at(header_bytes, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        lengths = self._array(header_bytes, "<u8", 0, n_levels).tolist()
        sizes = [4 * n_ids, 8 * self._n_docs, self._n_docs, 8 * (self._n_docs + 1)]
        for length in lengths[:-1]:
            sizes += [length, -(-length // 8), 4 * -(-length // _BLOCK_BITS)]
        *section_offsets, end = accumulate(
            [*sizes, lengths[-1]], initial=header_bytes + 8 * n_levels
        )
        if end != file.size():
            raise ValueError("the token shard is incomplete")
        self.n_tokens = lengths[0]
        self._ids = self._array(section_offsets[0], "<u4", 0, n_ids)
        self._document_sections = section_offsets[1:4]
        self._levels = [
            section_offsets[i : i + 3] for i in range(4, len(section_offsets), 3)
        ]

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the shard's document ids and their token offsets."""
        ids_start, validity_start, offsets_start = self._document_sections
        null_mask = ~self._array(validity_start, "?", 0, self._n_docs)
        doc_ids = pa.array(
            self._array(ids_start, "<i8", 0, self._n_docs), mask=null_mask
        )
        return doc_ids, self._array(offsets_start, "<i8", 0, self._n_docs + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [``start``, ``stop``). I/O scales only with the length of the range."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"positions {start} to {stop} are not within {self.n_tokens} tokens"
            )
        return self._ids[self._codes(0, start, stop)]

    def _codes(self, level: int, start: int, stop: int) -> np.ndarray:
        chunks_start, *continuation = self._levels[level]
        codes = self._array(chunks_start, "u1", start, stop).astype(np.uint32)
        if continuation:
            bitmap_start, directory_start = continuation
            block, bit_offset = divmod(start, _BLOCK_BITS)
            bitmap = self._array(
                bitmap_start, "u1", block * _BLOCK_BITS // 8, -(-stop // 8)
            )
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            continued_indices = np.flatnonzero(
                bits[bit_offset : bit_offset + stop - start]
            )
            if len(continued_indices):
                rank = int(
                    self._array(directory_start, "<u4", block, block + 1)[0]
                ) + int(bits[:bit_offset].sum())
                codes[continued_indices] |= (
                    self._codes(level + 1, rank, rank + len(continued_indices))
                    << _CHUNK_BITS
                )
        return codes

    def _array(
        self, section_start: int, dtype: str, start: int, stop: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        return np.frombuffer(
            self._file.read_at(
                itemsize * (stop - start), section_start + itemsize * start
            ),
            dtype,
        )
