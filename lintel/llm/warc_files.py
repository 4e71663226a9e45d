"""Executor-side helpers to rewrite a WARC file (ISO 28500) or read records at known offsets."""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

RECORD_END = b"\r\n\r\n"
INDEX_SUFFIX = ".index.jsonl"

_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to a file system and path."""
    scheme, colon, rest = path.partition(":")
    if path.startswith("/") or not colon:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    escaped = (
        rest.replace("%", "%25")
        .replace(" ", "%20")
        .replace("#", "%23")
        .replace("?", "%3F")
    )
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{escaped}"
    )


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    filesystem, target = resolve_path(path)
    temp_path = f"{target.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields by lowercase name, or None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record begins with {line[:20]!r}")
    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("A header does not end")
        content = line.decode(errors="replace")
        if name and content[0] in " \t":
            fields[name] = f"{fields[name]} {content.strip()}".strip()
        else:
            name, _, value = content.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no valid Content-Length")
    return bytes(header + line), fields


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, gzip member) per record of a decompressed stream, buffering one at a time."""
    while parsed := read_header(stream):
        header, fields = parsed
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise CorruptArchiveError("A record is cut short")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def rewrite_archive(
    source: str, target: str, level: int
) -> tuple[int, int, str | None]:
    """Recompress ``source`` into ``target`` and write its index in a single pass.

    Returns the record count, the bytes written, and an error message if the source is corrupt.
    The output depends only on the source, so a retry can safely overwrite an earlier attempt.
    """
    record_count, offset, error_message = 0, 0, None
    filesystem, path = resolve_path(source)
    with (
        filesystem.open_input_file(path) as raw,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=raw, mode="rb"), level
            ):
                entry = {
                    "archive": target.rpartition("/")[2],
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return record_count, offset, error_message


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return the block's HTTP body, or the entire block if it is not an HTTP message."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block
    header_ends = [
        pos + len(sep) for sep in (b"\n\r\n", b"\n\n") if (pos := block.find(sep)) >= 0
    ]
    return block[min(header_ends, default=len(block)) :]
