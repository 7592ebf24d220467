"""Parsing, serialization and file access for WARC records (ISO 28500), uncompressed or one per gzip member."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

BLANK_LINE = b"\r\n\r\n"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_GZIP = 16 + zlib.MAX_WBITS
_STEP_BYTES = 8 << 10


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return b32encode(sha1(payload).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize and optionally gzip a WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP)
    return compressor.compress(record) + compressor.flush()


class Split:
    """An archive byte range from ``start`` to ``end``, buffered in memory. Records may extend past ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._is_gzip = bool(_GZIP_MAGIC.match(file.read_at(_MAGIC_BYTES, 0)))
        self._held = file.read_at(end - start + _MAGIC_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for everything in the split that parses as a record, even inside payloads."""
        for match in (_GZIP_MAGIC if self._is_gzip else _VERSION).finditer(self._held):
            offset = self._start + match.start()
            if offset < self._end and (
                parsed := (
                    self._inflate(offset) if self._is_gzip else self._frame(offset)
                )
            ):
                yield offset, parsed[-1]

    def record_at(self, offset: int) -> tuple[Record, int]:
        """Return the record at a candidate offset and the offset of the next record."""
        if self._is_gzip:
            return self._inflate(offset)
        fields, block_start, next_offset = self._frame(offset)
        return (
            Record(
                fields,
                self._read(block_start, next_offset - len(BLANK_LINE) - block_start),
            ),
            next_offset,
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        if offset + n_bytes <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + n_bytes]
        return self._file.read_at(n_bytes, offset) if offset < self._size else b""

    def _frame(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Return an uncompressed record's fields, block offset and next record offset without reading its block."""
        header = b""
        while BLANK_LINE not in header:
            chunk = self._read(offset + len(header), max(_STEP_BYTES, len(header)))
            if not chunk:
                return None
            header += chunk
        fields, block_start, block_end = _parse_header(header)
        if (
            block_end is None
            or self._read(offset + block_end, len(BLANK_LINE)) != BLANK_LINE
        ):
            return None
        return fields, offset + block_start, offset + block_end + len(BLANK_LINE)

    def _inflate(self, offset: int) -> tuple[Record, int] | None:
        """Decompress a gzip member and return its record and end offset, or None if it is invalid."""
        decompressor = zlib.decompressobj(_GZIP)
        data = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _STEP_BYTES)
            offset += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or len(data) >= _MAGIC_BYTES and not _VERSION.match(data):
                return None
        fields, block_start, block_end = _parse_header(data)
        if block_end is None or data[block_end:] != BLANK_LINE:
            return None
        return Record(fields, bytes(data[block_start:block_end])), offset - len(
            decompressor.unused_data
        )


def _parse_header(data: bytes | bytearray) -> tuple[dict[str, str], int, int | None]:
    """Parse the leading WARC header into fields, block start and block end (None without a valid Content-Length)."""
    header = data[: max(0, data.find(BLANK_LINE))]
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block_start = len(header) + len(BLANK_LINE)
    content_length = fields.get("content-length", "")
    return (
        fields,
        block_start,
        (
            block_start + int(content_length)
            if re.fullmatch(r"[0-9]{1,18}", content_length)
            else None
        ),
    )
