"""Read and write Avro container framing: a header, then blocks that each end in a sync marker.

Spark silently reads a truncated file as a shorter one and does not expose header metadata, so this
module detects truncation and parses headers. Decoding the values in the blocks is left to Spark.
"""

import bz2
import io
import lzma
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from eventlens.sources.file_access import open_seekable, replacing

SYNC_BYTES = 16

_MAGIC = b"Obj\x01"
_CODECS = ("null", "deflate", "snappy", "zstandard", "bzip2", "xz")
_SEARCH_BYTES = 2**16
_MAX_SNAPPY_RATIO = 32
_CHECKSUM_BYTES = 4
_BLOCK_BYTES = 2**16


class CorruptFileError(Exception):
    """Raised when a file is not a complete, valid Avro container file."""


class Block(NamedTuple):
    """A block's byte range, including its sync marker, and its declared record count."""

    start: int
    end: int
    n_records: int


class ContainerReader:
    """Block-level reader for an Avro container file. Parses the header on construction."""

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self._stream, self.size = stream, size
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise CorruptFileError("not an Avro file" if size else "empty file")
        metadata = {}
        while n_entries := self._long():
            if n_entries < 0:
                self._long()
            for _ in range(abs(n_entries)):
                key = self._take(self._long())
                metadata[key] = self._take(self._long())
        self._sync = self._take(SYNC_BYTES)
        self.header_bytes = stream.tell()
        self.schema_text = metadata.get(b"avro.schema", b"")
        self.codec = metadata.get(b"avro.codec", b"null").decode(errors="replace")
        if self.codec not in _CODECS:
            raise CorruptFileError(f"unknown codec {self.codec}")

    def blocks(self, start: int, end: int) -> Iterator[Block]:
        """Yield the blocks that begin in ``[start, end)``, raising if any is corrupt."""
        offset = next(self._after_markers(start, end), end)
        while offset < min(end, self.size):
            block = self._block_at(offset)
            yield block
            offset = block.end

    def framed_blocks(self, start: int, end: int) -> Iterator[Block]:
        """Yield the block after each sync marker in the range, skipping invalid framing."""
        for offset in self._after_markers(start, end):
            with suppress(CorruptFileError):
                yield self._block_at(offset)

    def content(self, block: Block) -> bytes:
        """Decompress a block and return its encoded records."""
        self._stream.seek(block.start)
        self._long()
        payload = self._take(self._long())
        try:
            return _decompress(payload, self.codec) if payload else payload
        except (EOFError, OSError, ValueError, lzma.LZMAError, zlib.error) as error:
            raise CorruptFileError("a block cannot be decompressed") from error

    def excerpt(
        self, blocks: Iterable[Block], uri: str, schema_text: bytes | None = None
    ) -> int:
        """Copy the header and the given blocks verbatim to ``uri`` and return the bytes written.

        ``schema_text``, if given, replaces the header's schema and must have the same encoding.
        """
        self._stream.seek(0)
        header = self._take(self.header_bytes)
        if schema_text:
            header = header.replace(
                _encode_bytes(self.schema_text), _encode_bytes(schema_text)
            )
        with replacing(uri) as output:
            output.write(header)
            for block in blocks:
                self._stream.seek(block.start)
                output.write(self._take(block.end - block.start))
            return output.tell()

    def _block_at(self, offset: int) -> Block:
        self._stream.seek(offset)
        n_records, size = self._long(), self._long()
        marker_offset = self._stream.tell() + size
        if size < 0 or marker_offset > self.size:
            raise CorruptFileError("cut off")
        # The Snappy decoder would allocate whatever uncompressed size the block declares.
        is_oversized = (
            self.codec == "snappy" and self._varint() > _MAX_SNAPPY_RATIO * size
        )
        self._stream.seek(marker_offset)
        if self._take(SYNC_BYTES) != self._sync:
            raise CorruptFileError("a block does not end in the sync marker")
        block = Block(offset, marker_offset + SYNC_BYTES, n_records)
        if (
            is_oversized
            or not 0 <= n_records < 2**31
            or (not n_records and self.content(block))
        ):
            raise CorruptFileError("a block declares an impossible size")
        return block

    def _after_markers(self, start: int, end: int) -> Iterator[int]:
        limit = min(end, self.size) - SYNC_BYTES
        for offset in range(
            max(start, self.header_bytes) - SYNC_BYTES, limit, _SEARCH_BYTES
        ):
            self._stream.seek(offset)
            window = self._stream.read(
                min(_SEARCH_BYTES, limit - offset) + SYNC_BYTES - 1
            )
            match_index = -1
            while (match_index := window.find(self._sync, match_index + 1)) >= 0:
                yield offset + match_index + SYNC_BYTES

    def _long(self) -> int:
        zigzag = self._varint()
        return (zigzag >> 1) ^ -(zigzag & 1)

    def _varint(self) -> int:
        return _decode_varint(iter(lambda: self._take(1)[0], None))

    def _take(self, length: int) -> bytes:
        if not 0 <= length <= self.size - self._stream.tell():
            raise CorruptFileError("cut off")
        return self._stream.read(length)


@contextmanager
def open_container(uri: str) -> Iterator[ContainerReader]:
    """Open an Avro container file and parse its header."""
    file = open_seekable(uri)
    with io.BufferedReader(file) as stream:
        yield ContainerReader(stream, file.size())


def write_container(
    uri: str, schema_text: bytes, runs: Iterable[tuple[int, bytes]]
) -> None:
    """Write ``(record count, encoded records)`` runs to a file, merging small runs into blocks."""
    sync = uuid.uuid4().bytes
    metadata = [b"avro.schema", schema_text, b"avro.codec", b"deflate"]
    with replacing(uri) as file:
        file.write(
            b"".join(
                [_MAGIC, encode_long(2), *map(_encode_bytes, metadata), b"\0", sync]
            )
        )
        for n_records, content in _coalesce_runs(runs):
            payload = zlib.compress(content, zlib.Z_BEST_SPEED, -zlib.MAX_WBITS)
            file.write(encode_long(n_records) + _encode_bytes(payload) + sync)


def encode_long(value: int) -> bytes:
    """Encode a non-negative integer as an Avro long (zigzag varint)."""
    remaining, encoded = value << 1, bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def _encode_bytes(content: bytes) -> bytes:
    return encode_long(len(content)) + content


def _decode_varint(content: Iterable[int]) -> int:
    value = 0
    for shift, byte in zip(range(0, 64, 7), content, strict=False):
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value
    raise CorruptFileError("a number is too long")


def _coalesce_runs(runs: Iterable[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    n_buffered, buffer = 0, bytearray()
    for n_records, content in runs:
        n_buffered += n_records
        buffer += content
        if len(buffer) >= _BLOCK_BYTES:
            yield n_buffered, buffer
            n_buffered, buffer = 0, bytearray()
    if n_buffered:
        yield n_buffered, buffer


def _decompress(payload: bytes, codec: str) -> bytes:
    match codec:
        case "deflate":
            return zlib.decompress(payload, -zlib.MAX_WBITS)
        case "bzip2":
            return bz2.decompress(payload)
        case "xz":
            return lzma.decompress(payload)
        case "zstandard":
            return pa.input_stream(pa.py_buffer(payload), "zstd").read()
        case "snappy":
            compressed = payload[:-_CHECKSUM_BYTES]
            checksum = payload[-_CHECKSUM_BYTES:]
            content = pa.decompress(
                compressed, _decode_varint(compressed), codec, asbytes=True
            )
            if zlib.crc32(content).to_bytes(_CHECKSUM_BYTES) != checksum:
                raise CorruptFileError("a block does not have its checksum")
            return content
    return payload
