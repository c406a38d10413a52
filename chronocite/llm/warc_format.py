"""Encode and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 2**15
_MAX_HEADER_BYTES = 2**24


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or fails digest verification."""


class Record(NamedTuple):
    """A verified record, or the ``error`` encountered at byte ``offset`` of the archive."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_digest(data: bytes) -> str:
    """Return the SHA-1 of ``data`` in the conventional ``sha1:<base32>`` header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding length and block digest and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        _HEADER_TERMINATOR.join([header_bytes, block, b""]), level, _GZIP
    )


def scan_records(pieces: Iterable[bytes]) -> Iterator[Record]:
    """Stream records from an archive's byte chunks, holding one record in memory at a time.

    After a corrupt record, resynchronize at the next gzip member with a WARC version line.
    """
    source = _CompressedStream(pieces)
    is_resyncing = False
    while source.fill():
        offset = source.begin_member()
        member = io.BufferedReader(_GzipMember(source))
        try:
            if version := member.readline(16):
                if not version.startswith(b"WARC/"):
                    raise CorruptRecordError("no WARC version line")
                is_resyncing = False
                yield Record(offset, *_read_record(member))
        except (CorruptRecordError, zlib.error) as error:
            if not is_resyncing:
                yield Record(offset, error=str(error))
            is_resyncing = True
            source.find_member()


class _CompressedStream:
    """A compressed stream that buffers the bytes not yet consumed by a gzip member."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._chunks = (
            piece[start : start + _CHUNK_BYTES]
            for piece in pieces
            for start in range(0, len(piece), _CHUNK_BYTES)
        )
        self._again: deque[bytes] = deque()
        # Keep the current member's chunks for replay: a corrupt member may overrun into the next.
        self._taken: list[bytes] = []
        self._read = 0
        self.pending = b""

    def fill(self) -> bool:
        self.pending = self.pending or self._take()
        return bool(self.pending)

    def begin_member(self) -> int:
        self._taken = [self.pending]
        return self._read - len(self.pending)

    def find_member(self) -> None:
        replay_chunks = list(filter(None, [self._taken[0][1:], *self._taken[1:]]))
        self._again.extendleft(reversed(replay_chunks))
        self._read -= sum(map(len, replay_chunks))
        self.pending = window = b""
        while chunk := self._take():
            self._taken.clear()
            window = window[-len(GZIP_MAGIC) :] + chunk
            if (start := window.find(GZIP_MAGIC)) >= 0:
                self.pending = window[start:]
                return

    def _take(self) -> bytes:
        chunk = self._again.popleft() if self._again else next(self._chunks, b"")
        self._taken.append(chunk)
        self._read += len(chunk)
        return chunk


class _GzipMember(io.RawIOBase):
    """A reader that lazily decompresses the next gzip member of a stream."""

    def __init__(self, source: _CompressedStream) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            if not self._source.fill():
                raise CorruptRecordError("the archive ends inside a gzip member")
            data = inflater.decompress(self._source.pending, len(buffer))
            self._source.pending = inflater.unused_data or inflater.unconsumed_tail
        buffer[: len(data)] = data
        return len(data)


def _read_record(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    headers = _read_headers(member)
    length = headers.get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        raise CorruptRecordError("no valid Content-Length")
    chunks, remaining_bytes = [], int(length)
    while chunk := member.read(min(remaining_bytes, _CHUNK_BYTES)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if member.read(len(_HEADER_TERMINATOR) + 1) != _HEADER_TERMINATOR:
        raise CorruptRecordError(
            "the gzip member does not end where Content-Length says"
        )
    payload = block = b"".join(chunks)
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_HEADER_TERMINATOR)[2]
    _verify_digest(block, headers, "warc-block-digest")
    # Revisit and truncated records do not contain the full payload that the digest covers.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(payload, headers, "warc-payload-digest")
    return headers, payload


def _read_headers(member: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        field = line.decode(errors="replace")
        if name and field.startswith((" ", "\t")):
            headers[name] += f" {field.strip()}"
        elif ":" in field:
            raw_name, value = field.split(":", 1)
            name = raw_name.lower()
            headers[name] = value.strip(" \t\r\n")
        else:
            raise CorruptRecordError("malformed header")
    return headers


def _verify_digest(data: bytes, headers: Mapping[str, str], name: str) -> None:
    if name not in headers:
        return
    algorithm, _, expected = headers[name].lower().partition(":")
    try:
        digest = hashlib.new(algorithm.replace("-", ""), data).digest()
    except (ValueError, TypeError):
        raise CorruptRecordError(f"{name} names an unknown algorithm") from None
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    if expected.rstrip("=") not in (base32_digest, digest.hex()):
        raise CorruptRecordError(f"{name} does not match")
