"""Serialization and parsing of WARC 1.1 records (ISO 28500), and executor-side file I/O on shared storage."""

import base64
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

from journeykit.errors import DataError

BLANK_LINE = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: its raw header, its header fields keyed by lowercase name, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return self.header + self.block + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records one at a time. Blocks are read by Content-Length, so they may contain arbitrary bytes."""
    while first_line := stream.readline(_MAX_HEADER_BYTES):
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise DataError(f"a record starts with {first_line[:20]!r}")
        header = bytearray(first_line)
        fields = {}
        name = ""
        while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
            header += line
            if not line or len(header) > _MAX_HEADER_BYTES:
                raise DataError("a record's header does not end")
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] = f"{fields[name]} {text.strip()}".strip()
            else:
                name, _, value = text.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t\r\n")
        length = parse_int64(fields.get("content-length"))
        if length is None or length < 0:
            raise DataError("a record has no Content-Length")
        yield WarcRecord(bytes(header + line), fields, _read_block(stream, length))


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so that a corrupt length fails at EOF instead of exhausting memory."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise DataError("a record is cut short")
        length -= len(chunks[-1])
    return b"".join(chunks)


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, malformed or out of range."""
    if text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters in a URL, so that it cannot terminate its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


def open_temp_file(path: str) -> tuple[str, BinaryIO]:
    """Open a hidden temporary file next to ``path``, with a name that is unique across task attempts."""
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system, location = resolve_filesystem(temp_path)
    file_system.create_dir(posixpath.dirname(location))
    return temp_path, file_system.open_output_stream(
        location, compression=None, buffer_size=_READ_BYTES
    )


def commit_temp_file(temp_path: str, path: str) -> None:
    """Move a completed temporary file to its final path. This operation is idempotent."""
    (file_system, source), (_, target) = resolve_filesystem(
        temp_path
    ), resolve_filesystem(path)
    try:
        file_system.move(source, target)
    except FileNotFoundError:
        if not file_system.get_file_info(target).is_file:
            raise


@contextmanager
def published(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and commit it on success. Every task attempt must write identical bytes."""
    temp_path, stream = open_temp_file(path)
    with stream:
        yield stream
    commit_temp_file(temp_path, path)
