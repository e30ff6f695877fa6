"""Encode and parse individual WARC records (ISO 28500), either uncompressed or one per gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"

_RECORD_END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_FIELD_LINE = re.compile(r"([!-9;-~]+):(.*)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
# Longer headers are treated as invalid. This bounds the cost of rejecting a payload full of header-like lines.
_MAX_HEADER_LINES = 1000
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_READ_BYTES = 2**13

Fields = dict[str, str]


def sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding Content-Length."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compress else record


def find_next_record_offset(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the offset just past the record at `offset`, or None if no well-formed record starts there."""
    file.seek(offset)
    if compressed:
        prefix = b""
        try:
            for chunk in _inflate_member(file):
                prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
        except zlib.error:
            return None
        return file.tell() if prefix == PLAIN_MAGIC else None
    fields = _read_header(file)
    if (
        fields is None
        or (block_end := file.tell() + int(fields["content-length"])) > file_size
    ):
        return None
    file.seek(block_end)
    return file.tell() if file.read(len(_RECORD_END)) == _RECORD_END else None


def read_records(
    file: BinaryIO, start: int, end: int, compressed: bool
) -> Iterator[tuple[int, Fields, bytes]]:
    """Yield (offset, fields, block) for each record between two verified boundaries. Field names are lowercased."""
    file.seek(start)
    while (offset := file.tell()) < end:
        if compressed:
            member = b"".join(_inflate_member(file))
            for _, fields, block in read_records(
                io.BytesIO(member), 0, len(member), compressed=False
            ):
                yield offset, fields, block
            continue
        fields = _read_header(file)
        block = file.read(int(fields["content-length"])) if fields else None
        if block is None or file.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("an intact gzip member holds a malformed WARC record")
        yield offset, fields, block


def extract_payload(fields: Fields, block: bytes) -> bytes:
    """Return the raw body of an HTTP message, or the unchanged block for any other content type."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block


def _read_header(file: BinaryIO) -> Fields | None:
    if not _VERSION_LINE.fullmatch(file.readline(16)):
        return None
    fields, field_name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = file.readline().decode(errors="replace")
        if line == "\r\n":
            return (
                fields
                if _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
                else None
            )
        if field_name and line.startswith((" ", "\t")):
            fields[field_name] += f" {line.strip()}"
        elif field_match := _FIELD_LINE.fullmatch(line):
            field_name = field_match[1].lower()
            fields[field_name] = field_match[2].strip()
        else:
            break
    return None


def _inflate_member(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the current position, then seek to the member's end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise zlib.error("the file ends inside a gzip member")
        yield decompressor.decompress(data)
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
