"""Encode and parse WARC 1.1 records, uncompressed or with one gzip member per record.

Like other archivers, this module stores each record's compressed length in the gzip extra field
"sl", so a reader can skip a payload without decompressing it.
"""

import base64
import hashlib
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_HAS_EXTRA = 4
# Gzip header layout: magic, method, flags, mtime, level, OS and extra length, followed by the
# subfield id and length and the record's compressed and uncompressed sizes.
_GZIP_HEAD = "<2sBBIBBH2sHII"
_GZIP_HEAD_SIZE = struct.calcsize(_GZIP_HEAD)
_MAX_LINE = 1 << 20
_HEAD_BYTES = 512
_SKIP_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


class Block:
    """A record's content block, readable until the next record is requested."""

    def __init__(self, stream: BinaryIO, length: int):
        self._stream, self.unread = stream, length

    def readline(self, limit: int) -> bytes:
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line

    def read(self, limit: int | None = None) -> bytes:
        n_bytes = self.unread if limit is None else min(limit, self.unread)
        data = self._stream.read(n_bytes)
        if len(data) < n_bytes:
            raise CorruptArchiveError("a record is cut short")
        self.unread -= n_bytes
        return data

    def skip(self) -> None:
        if self.unread and self._stream.seekable():
            # Read the last byte instead of seeking past it, to detect a truncated file.
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self.read(_SKIP_BYTES)


def payload_digest(payload: bytes) -> str:
    """Return the WARC payload digest: a base32-encoded SHA-1 hash prefixed with "sha1:"."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Encode a record as a gzip member, or uncompressed if ``compression_level`` is None.

    Line breaks in headers are percent-encoded.
    """
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    )
    uncompressed = (
        "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    )
    if compression_level is None:
        return uncompressed
    body = zlib.compress(uncompressed, compression_level, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(uncompressed), len(uncompressed))
    sizes = _GZIP_HEAD_SIZE + len(body), len(uncompressed)
    gzip_header = struct.pack(
        _GZIP_HEAD, _GZIP_MAGIC, 8, _HAS_EXTRA, 0, 0, 255, 12, b"sl", 8, *sizes
    )
    return gzip_header + body


def read_records(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], Block]]:
    """Yield each record's file offset, headers and unread content block.

    For a compressed record, the offset is the start of its gzip member.
    """
    while prefix := file.read(_GZIP_HEAD_SIZE):
        offset = file.seek(-len(prefix), io.SEEK_CUR)
        if not prefix.startswith(_GZIP_MAGIC):
            while version_line := _find_record(file):
                offset = file.tell() - len(version_line)
                headers, block = _open_record(file)
                yield offset, headers, block
                block.skip()
            return
        member_length = _parse_member_length(prefix)
        member = io.BufferedReader(_GzipMemberReader(file), _HEAD_BYTES)
        while _find_record(member):
            headers, block = _open_record(member)
            yield offset, headers, block
            # A fully read record is decompressed to the end, which verifies its checksum.
            if member_length and block.unread:
                file.seek(offset)
                Block(file, member_length).skip()
                break
            block.skip()


def read_fields(stream: BinaryIO | Block) -> dict[str, str]:
    """Parse headers up to a blank line, lowercasing names and joining repeated ones with commas."""
    fields, name = {}, None
    while line := stream.readline(_MAX_LINE).decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _find_record(stream: BinaryIO) -> bytes:
    """Consume and return the next record's version line, or return b"" at EOF."""
    while (line := stream.readline(_MAX_LINE)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    return line


def _open_record(stream: BinaryIO) -> tuple[dict[str, str], Block]:
    headers = read_fields(stream)
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return headers, Block(stream, int(headers["content-length"]))


def _parse_member_length(gzip_header: bytes) -> int | None:
    if len(gzip_header) < _GZIP_HEAD_SIZE:
        return None
    _, _, flags, *_, subfield_id, subfield_size, member_length, _ = struct.unpack(
        _GZIP_HEAD, gzip_header
    )
    return (
        member_length
        if flags & _HAS_EXTRA and (subfield_id, subfield_size) == (b"sl", 8)
        else None
    )


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress one gzip member, leaving the file positioned at the next once exhausted."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(
                max(len(buffer), _HEAD_BYTES)
            )
            data = inflater.decompress(compressed, len(buffer))
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise CorruptArchiveError("a gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)
