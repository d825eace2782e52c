"""Encode WARC 1.1 records as gzip members and read them from byte ranges."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
# Maximum size in bytes of a stored (uncompressed) deflate block.
_STORED_BLOCK = 65_535
_READ_BYTES = 8192


class CorruptArchiveError(ValueError):
    """Raised when archive bytes cannot be parsed as a WARC record."""


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    headers: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is `None`."""
    fields = headers | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([head, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_FORMAT,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}, body


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Record]:
    """Yield the records that start in `[start, stop)`, reading past `stop` to finish the last one.

    Also validates the next record boundary, so the range that contains it is sure to detect it.
    Together, the ranges of a file therefore return every record exactly once, or one of them raises.
    """
    candidates = (
        pos
        for pos in _find_magic_offsets(file, start, stop)
        if _is_record_boundary(file, file_size, pos)
    )
    offset = 0 if start == 0 else next(candidates, None)
    if offset is None:
        return
    while offset < min(stop, file_size):
        record = _read_record(file, offset)
        yield record
        offset = record.end
    if not _is_record_boundary(file, file_size, offset):
        raise CorruptArchiveError(
            f"a record at or shortly after byte {offset} is damaged"
        )


def _find_magic_offsets(file: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _is_record_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Check that valid records run from `offset` to EOF, or for more than one stored block.

    An archive nested in a payload appears verbatim where deflate stores it uncompressed. Its
    records look valid individually, but the sequence breaks at the end of the stored block.
    """
    validation_end = min(file_size, offset + _STORED_BLOCK + 1)
    try:
        while offset < validation_end:
            offset = _read_record(file, offset).end
    except CorruptArchiveError:
        return False
    return True


def _read_record(file: BinaryIO, offset: int) -> Record:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    message = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            message += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no gzip member at byte {offset}: {error}"
            ) from error
        if not chunk or not _VERSION.startswith(message[: len(_VERSION)]):
            raise CorruptArchiveError(f"no whole WARC record at byte {offset}")

    headers, body = split_message(bytes(message))
    length = headers.get("content-length", "")
    has_valid_length = length.isdecimal() and body[int(length) :] == _BLANK_LINE
    if not (
        has_valid_length and "warc-type" in headers and "warc-record-id" in headers
    ):
        raise CorruptArchiveError(
            f"the member at byte {offset} is not exactly one WARC record"
        )
    return Record(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )
