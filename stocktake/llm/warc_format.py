"""Parse and serialize WARC (ISO 28500) records, either uncompressed or as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

# Standard WARC-Profile URI for a revisit record whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_CONTENT_LENGTH_RE = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_FIELD_RE = re.compile(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)")
_LINE_FOLD_RE = re.compile(r"\r\n[ \t]+")
_INITIAL_READ_BYTES = 4096
_MAX_READ_BYTES = 1024**2


class CorruptArchiveError(ValueError):
    """Raised when there is no complete, valid record at an expected offset."""


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block without its HTTP headers, if any. Transfer encodings are not decoded."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_HEADER_TERMINATOR)[2]
        return self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize one record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    record = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


class ArchiveRange:
    """Reader for bytes ``start`` to ``end`` of an open archive. Records that start in the range are read in full."""

    def __init__(self, source: pa.NativeFile, start: int, end: int):
        self._source = source
        self._start = start
        self._end = end
        self._size = source.size()
        self._compressed = source.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._held = source.read_at(end - start + 16 * _INITIAL_READ_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record, including false positives inside payloads."""
        magic = _GZIP_MAGIC if self._compressed else _WARC_MAGIC
        limit = self._end - self._start + len(magic) - 1
        pos = self._held.find(magic, 0, limit)
        while pos >= 0:
            offset = self._start + pos
            with suppress(CorruptArchiveError):
                yield offset, (
                    self._inflate(offset, None)
                    if self._compressed
                    else self._plain_end(offset)
                )
            pos = self._held.find(magic, pos + 1, limit)

    def record(self, offset: int) -> tuple[Record, int]:
        """Return the record at ``offset`` and the offset of the next record."""
        if self._compressed:
            chunks = []
            next_offset = self._inflate(offset, chunks)
            data = b"".join(chunks)
        else:
            next_offset = self._plain_end(offset)
            data = self._read(offset, next_offset - offset)
        header_length, record_length = _parse_record_lengths(data)
        if record_length != len(data) or not data.endswith(_HEADER_TERMINATOR):
            raise CorruptArchiveError("the record does not have its declared length")
        header = _LINE_FOLD_RE.sub(" ", data[:header_length].decode(errors="replace"))
        fields = {
            name.lower(): value.rstrip()
            for name, value in _HEADER_FIELD_RE.findall(header)
        }
        return (
            Record(fields, data[header_length : -len(_HEADER_TERMINATOR)]),
            next_offset,
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        pos = offset - self._start
        n_bytes = min(n_bytes, self._size - offset)
        if pos + n_bytes <= len(self._held):
            return self._held[pos : pos + n_bytes]
        return self._source.read_at(n_bytes, offset)

    def _plain_end(self, offset: int) -> int:
        prefix = self._read(offset, _INITIAL_READ_BYTES)
        end = (
            offset
            + _parse_record_lengths(
                prefix
                if _HEADER_TERMINATOR in prefix
                else self._read(offset, _MAX_READ_BYTES)
            )[1]
        )
        if end > self._size:
            raise CorruptArchiveError("the record is cut short")
        return end

    def _inflate(self, offset: int, chunks: list[bytes] | None) -> int:
        """Decompress the gzip member at ``offset`` and return its end offset. Append output to ``chunks`` if given."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        n_bytes = _INITIAL_READ_BYTES
        pending = b""
        while not decompressor.eof:
            if not pending:
                pending = self._read(offset, n_bytes)
                offset = offset + len(pending)
                n_bytes = min(4 * n_bytes, _MAX_READ_BYTES)
            try:
                data = decompressor.decompress(pending, _MAX_READ_BYTES)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if not pending and not data:
                raise CorruptArchiveError("the record is cut short")
            if chunks is not None:
                chunks.append(data)
            pending = decompressor.unconsumed_tail
        return offset - len(decompressor.unused_data)


def _parse_record_lengths(data: bytes) -> tuple[int, int]:
    """Return the header length and total length of the record at the start of ``data``."""
    header_length = data.find(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR)
    length_match = _CONTENT_LENGTH_RE.search(data, 0, header_length)
    if not data.startswith(_WARC_MAGIC) or not length_match:
        raise CorruptArchiveError("there is no record head")
    return header_length, header_length + int(length_match[1]) + len(_HEADER_TERMINATOR)
