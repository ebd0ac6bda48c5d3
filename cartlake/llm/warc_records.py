"""Byte-level I/O for uncompressed and gzipped WARC files within a single task."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem

_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES, _BUFFER_BYTES = 1 << 14, 1 << 20
_VERSION_BYTES = 16
_MAX_LINE_BYTES = 1 << 22
_MAX_HEADER_LINES = 1_000
_VERSION_RE = re.compile(rb"WARC/[0-9]\.[0-9]+\r\n")
# Matches a header field, a continuation line, or the terminating blank line.
_HEADER_LINE_RE = re.compile(rb"(?:[^:]*+:|\s).*+\n")
_CONTENT_LENGTH_RE = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_CHUNKED_ENCODING_RE = re.compile(
    rb"\r\nTransfer-Encoding:[ \t]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_RE = re.compile(rb"(?:\A|\r\n)([0-9A-Fa-f]{1,15})(?:[ \t;][^\r\n]*)?\r\n")


class DamagedArchiveError(ValueError):
    """Raised when an expected record is missing, truncated or corrupt."""


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI for Arrow: percent-encode non-ASCII characters and map s3a/s3n to s3."""
    return quote(re.sub("^s3[an]:", "s3:", uri), safe=punctuation)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(uri))


def write_archive(uri: str, attempt_id: int, records: Iterable[bytes]) -> None:
    """Write records to a hidden temporary file, then rename it so that task retries are safe."""
    fs, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    if name.endswith(".gz"):
        records = (
            zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) for record in records
        )
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{attempt_id}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for record in records:
            file.write(record)
    fs.move(temp_path, path)


class Archive:
    """Random-access WARC reader that can probe for a record at any offset."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        raw_file = fs.open_input_file(path)
        self.uri, self.size = uri, raw_file.size()
        self._is_compressed = raw_file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        raw_file.seek(0)
        self._file = io.BufferedReader(raw_file, _BUFFER_BYTES)

    def close(self) -> None:
        self._file.close()

    def candidates(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate record offsets in a byte range and their successors' offsets."""
        magic = _GZIP_MAGIC if self._is_compressed else _MAGIC
        self._file.seek(start)
        content = self._file.read(end - start + len(magic) - 1)
        offsets = (
            start + match.start() for match in re.finditer(re.escape(magic), content)
        )
        links = [
            (offset, next_offset)
            for offset in offsets
            if (next_offset := self.successor(offset))
        ]
        return tuple(np.array(links, np.int64).reshape(-1, 2).T)

    def successor(self, offset: int) -> int | None:
        """Skip over the record at `offset` and return its end offset, or None if it is invalid."""
        self._file.seek(offset)
        try:
            if self._is_compressed:
                member = _GzipMemberReader(self._file)
                while member.read(_CHUNK_BYTES):
                    pass
            else:
                _, length = _read_header(self._file)
                self._file.seek(min(self._file.tell() + length, self.size))
                _read_terminator(self._file)
        except DamagedArchiveError:
            return None
        return self._file.tell()

    def records(self, offset: int, end: int) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield the offset, header and payload of each record that starts in `[offset, end)`.

        `offset` must be a valid record boundary. Raises `DamagedArchiveError` if the record chain
        is broken within the range or at the first record after it.
        """
        try:
            while offset < min(end, self.size):
                self._file.seek(offset)
                if self._is_compressed:
                    yield from ((offset, *record) for record in self._member_records())
                else:
                    yield offset, *_read_record(self._file)
                offset = self._file.tell()
            if offset < self.size and self.successor(offset) is None:
                raise DamagedArchiveError("no record")
        except DamagedArchiveError as error:
            raise DamagedArchiveError(f"{self.uri} at byte {offset}: {error}") from None

    def _member_records(self) -> Iterator[tuple[bytes, bytes]]:
        """Stream a gzip member's records, peeking to verify its checksum before the last one."""
        reader = io.BufferedReader(_GzipMemberReader(self._file), _CHUNK_BYTES)
        has_more = reader.peek(1)
        while has_more:
            record = _read_record(reader)
            has_more = reader.peek(1)
            yield record


class _GzipMemberReader(io.RawIOBase):
    """Decompressed stream of the gzip member at the current file position.

    Reading to EOF leaves the underlying file positioned just after the member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, content = self._inflater, b""
        while not (content or inflater.eof):
            compressed = inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                content = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise DamagedArchiveError(str(error)) from None
            if inflater.eof:
                self._file.seek(self._file.tell() - len(inflater.unused_data))
            elif not (compressed or content):
                raise DamagedArchiveError("the gzip member is cut short")
        buffer[: len(content)] = content
        return len(content)


def _read_header(file: BinaryIO) -> tuple[bytes, int]:
    """Return a record's header, including the trailing blank line, and its content length."""
    lines = [file.readline(_VERSION_BYTES)]
    if not _VERSION_RE.fullmatch(lines[0]):
        raise DamagedArchiveError("no record")
    while lines[-1] != b"\r\n":
        lines.append(file.readline(_MAX_LINE_BYTES))
        # Fail fast so a payload with many false record markers is not rescanned for each one.
        if len(lines) > _MAX_HEADER_LINES or not _HEADER_LINE_RE.fullmatch(lines[-1]):
            raise DamagedArchiveError("the header does not end")
    header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH_RE.search(header)):
        raise DamagedArchiveError("the header gives no length")
    return header, int(length_match[1])


def _read_terminator(file: BinaryIO) -> None:
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise DamagedArchiveError("the record does not end where its header says")


def _read_record(file: BinaryIO) -> tuple[bytes, bytes]:
    header, length = _read_header(file)
    # A corrupt Content-Length can be arbitrarily large, so read in chunks to avoid over-allocating.
    block = io.BytesIO()
    while chunk := file.read(min(length - block.tell(), _BUFFER_BYTES)):
        block.write(chunk)
    _read_terminator(file)
    return header, (
        _parse_http_body(block.getvalue())
        if _HTTP_CONTENT_TYPE_RE.search(header)
        else block.getvalue()
    )


def _parse_http_body(message: bytes) -> bytes:
    """Return an HTTP message's body, decoding chunked transfer encoding unless it is malformed."""
    headers, _, body = message.partition(_BLANK_LINE)
    if not _CHUNKED_ENCODING_RE.search(headers):
        return body
    chunks, end = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, end):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        end = size_match.end() + size
        chunks.append(body[size_match.end() : end])
    return body
