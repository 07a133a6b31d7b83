"""Recover all valid records from a corrupt WARC file, either uncompressed or gzipped per record.

A record is valid only if it passes every check: gzip checksum, version line, headers, length, terminator and block
digest. After a failure, parsing resumes at the next gzip member or version line that starts a valid record, and the
skipped bytes are reported as a corrupt range. Together, the records and corrupt ranges cover the whole file.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_CANDIDATE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_LINE = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_HEADER_FOLDING = re.compile(r"\r\n[ \t]+")
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
BLANK_LINE = b"\r\n\r\n"

_FIRST_READ_BYTES = 4096
_WINDOW_BYTES = 2**16
_MAX_HEADER_BYTES = 2**24
# Spark's size limit for a single value.
_MAX_RECORD_BYTES = 2**31 - 1


class Record(NamedTuple):
    """A valid WARC record. In a compressed file, ``offset`` and ``length`` refer to its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range with no readable record. ``problem`` describes the first check that failed."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def base32_digest(data: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def recover_records(
    file: BinaryIO, size: int, compressed: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield a seekable file's records and corrupt ranges in order, buffering one record or gzip member at a time."""
    offset, corrupt_range = 0, None
    while offset < size:
        try:
            file.seek(offset)
            is_gzip_member = compressed and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            entries = (
                _read_gzip_member(file, offset)
                if is_gzip_member
                else [_read_record(file, offset, size)]
            )
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset = offset + entries[0].length
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _find_next_record_start(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _WINDOW_BYTES):
        file.seek(start)
        if match := _RECORD_START_CANDIDATE.search(
            file.read(_WINDOW_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return size


def _read_gzip_member(file: BinaryIO, offset: int) -> list[Record | CorruptRange]:
    decompressor = zlib.decompressobj(wbits=31)
    content = io.BytesIO()
    file.seek(offset)
    while not decompressor.eof:
        if not (chunk := file.read(_FIRST_READ_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if content.tell() > _MAX_RECORD_BYTES:
            raise _CorruptRecordError("oversized gzip member")
    length = file.tell() - len(decompressor.unused_data) - offset
    entries = list(recover_records(content, content.tell(), compressed=False))
    if not any(isinstance(entry, Record) for entry in entries):
        raise _CorruptRecordError(
            entries[0].problem if entries else "empty gzip member"
        )
    return [entry._replace(offset=offset, length=length) for entry in entries]


def _read_record(file: BinaryIO, offset: int, size: int) -> Record:
    file.seek(offset)
    buffer = file.read(_FIRST_READ_BYTES)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptRecordError("no version line")
    while (header_end := buffer.find(BLANK_LINE)) < 0:
        if len(buffer) >= _MAX_HEADER_BYTES or not (chunk := file.read(len(buffer))):
            raise _CorruptRecordError("unterminated headers")
        buffer += chunk
    headers = _parse_headers(buffer[_MAX_START_MARKER_BYTES:header_end])

    block_start = offset + header_end + len(BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    if (
        block_end + len(BLANK_LINE) > size
        or block_end - block_start > _MAX_RECORD_BYTES
    ):
        raise _CorruptRecordError("truncated record")
    file.seek(block_end)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    file.seek(block_start)
    block = file.read(block_end - block_start)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(offset, block_end + len(BLANK_LINE) - offset, headers, block)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = [
        _HEADER_LINE.fullmatch(line)
        for line in _HEADER_FOLDING.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\r\n")
    ]
    if not all(fields):
        raise _CorruptRecordError("malformed header")
    headers = {field[1].lower(): field[2].strip() for field in fields}
    if not _REQUIRED_HEADERS <= headers.keys():
        raise _CorruptRecordError("missing header")
    # Truncated headers run into the next record's headers, which shows up as duplicate required fields.
    has_duplicates = sum(
        field[1].lower() in _REQUIRED_HEADERS for field in fields
    ) > len(_REQUIRED_HEADERS)
    if has_duplicates or not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed header")
    return headers


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check a block against its expected digest. A missing digest or unsupported algorithm always passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
