"""Locate and read individual WARC records within a task, from uncompressed or per-record gzipped files."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_FIELDS = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*")
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)
_READ_BYTES = 4096


class Split:
    """A byte range of an open file, buffered in memory. Records that start in the range may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int, compressed: bool):
        self._file = file
        self._start = start
        self._stop = stop
        self._compressed = compressed
        self._size = file.size()
        self._held = file.read_at(min(stop + _READ_BYTES, self._size) - start, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offsets of each candidate record that starts in this split.

        A record embedded in another record's payload also matches. Such false positives can only be detected by
        following the chain of record offsets.
        """
        magic = _GZIP_MAGIC if self._compressed else _MAGIC
        find_end = self._end_of_member if self._compressed else self._end_of_record
        for match in re.finditer(re.escape(magic), self._held):
            offset = self._start + match.start()
            if offset < self._stop and (successor := find_end(offset)):
                yield offset, successor

    def record(self, offset: int, successor: int) -> tuple[str, str | None, bytes]:
        """Return a record's WARC header, HTTP header (None for non-HTTP records) and payload."""
        data = self._read(offset, successor - offset)
        header, _, block = (
            zlib.decompress(data, _GZIP_WBITS) if self._compressed else data
        ).partition(_BLANK_LINE)
        length_match = _LENGTH.search(header + b"\r\n")
        if not length_match or block[int(length_match[1]) :] != _BLANK_LINE:
            raise ValueError(
                f"the gzip member at offset {offset} is not exactly one WARC record"
            )
        block = block[: -len(_BLANK_LINE)]
        if not re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            return header.decode(errors="replace"), None, block
        http_header, _, payload = block.partition(_BLANK_LINE)
        return (
            header.decode(errors="replace"),
            http_header.decode(errors="replace"),
            payload,
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        n_bytes = max(0, min(n_bytes, self._size - offset))
        buffer_offset = offset - self._start
        if buffer_offset + n_bytes <= len(self._held) or not n_bytes:
            return self._held[buffer_offset : buffer_offset + n_bytes]
        return self._file.read_at(n_bytes, offset)

    def _end_of_record(self, offset: int) -> int | None:
        n_bytes = _READ_BYTES
        while True:
            data = self._read(offset, n_bytes)
            if not (header_match := _FIELDS.match(data)):
                return None
            if len(data) < n_bytes or b"\n" in data[header_match.end() :]:
                break
            n_bytes *= 4
        length_match = _LENGTH.search(header_match[0])
        if not length_match or not data.startswith(b"\r\n", header_match.end()):
            return None
        block_end = offset + header_match.end() + 2 + int(length_match[1])
        return (
            block_end + len(_BLANK_LINE)
            if self._read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _end_of_member(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        while not decompressor.eof:
            data = self._read(offset, _READ_BYTES)
            offset += len(data)
            try:
                prefix = (prefix + decompressor.decompress(data))[: len(_MAGIC)]
            except zlib.error:
                return None
            if not data or not _MAGIC.startswith(prefix):
                return None
        return offset - len(decompressor.unused_data) if prefix == _MAGIC else None
