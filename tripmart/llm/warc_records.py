"""Read and write individual WARC (ISO 28500) records, uncompressed or as gzip members."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]

# A gzip header with the WARC "sl" extra field: the member's compressed and uncompressed sizes.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_UINT32_PAIR_FORMAT = "<II"
_FRAME_BYTES = len(_GZIP_MEMBER_PREFIX) + 2 * struct.calcsize(_UINT32_PAIR_FORMAT)
_MAX_LINE_BYTES = 1 << 20


def compress_record(
    headers: Iterable[tuple[str, str]], block: bytes, level: int
) -> bytes:
    """Compress a record into one gzip member that stores its own size.

    Control characters in the headers are percent-encoded.
    """
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers)]
    lines = [
        re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), line) for line in lines
    ]
    header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = struct.pack(
        _UINT32_PAIR_FORMAT, len(compressed) + _FRAME_BYTES, len(record)
    )
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    return b"".join([_GZIP_MEMBER_PREFIX, sizes, compressed, trailer])


def scan_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers and, optionally, the content block of each record matching ``predicate``.

    Header names are lowercased. Unneeded blocks are skipped by seeking; only gzip members without
    a size field must be decompressed to find their end. Corrupt or truncated records raise errors.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while True:
        frame = file.read(_FRAME_BYTES)
        file.seek(offset)
        if (
            frame[:4] != _GZIP_MEMBER_PREFIX[:4]
            or frame[12:16] != _GZIP_MEMBER_PREFIX[12:]
        ):
            break
        offset += max(int.from_bytes(frame[16:20], "little"), _FRAME_BYTES)
        if offset > file_size:
            raise ValueError("the last record is cut off")
        member = io.BufferedReader(_GzipMemberReader(file), buffer_size=512)
        if (headers := _read_headers(member)) and predicate(headers):
            yield headers, (
                _block(io.BytesIO(member.read()), headers) if include_blocks else None
            )
        file.seek(offset)

    stream = (
        gzip.GzipFile(fileobj=file) if frame[:2] == _GZIP_MEMBER_PREFIX[:2] else file
    )
    while headers := _read_headers(stream):
        is_match, block = predicate(headers), None
        if is_match and include_blocks:
            block = _block(stream, headers)
        else:
            stream.seek(int(headers["content-length"]), io.SEEK_CUR)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("a record doesn't end where its length says")
        if is_match:
            yield headers, block


def split_block(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (None if it isn't an HTTP message) and raw payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    http_head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return http_head.decode("latin-1"), b"".join(payload)


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return headers


def _block(stream: BinaryIO, headers: Headers) -> bytes:
    size = int(headers["content-length"])
    if len(block := stream.read(size)) < size:
        raise ValueError("a record is cut off")
    return block


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            if not compressed:
                raise ValueError("a record is cut off")
            decompressed = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
