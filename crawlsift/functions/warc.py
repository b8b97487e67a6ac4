"""Per-file helpers for gzipped WET archives: validation and record parsing.

These run inside ``mapInArrow`` tasks, one staged file at a time. Inflation is
incremental (bounded chunks, any number of gzip members), so a file's expanded
text is never held whole; only the current record is.

Record format: a line starting ``WARC/1.0`` opens a record; header lines follow
until a line that is blank after trimming; then ``Content-Length`` bytes of UTF-8
payload. Lines end at LF, CR LF or CR.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

_CHUNK = 1 << 20
_BLOCK = 1 << 16  # short, as what follows a member is copied
_LINE_END = re.compile(rb"[\r\n]")
_NUMBER = re.compile(r"[+-]?[0-9]+")
_LOW = "".join(chr(i) for i in range(0x21))


class ArchiveError(ValueError):
    """Raised in strict mode for damaged archives and unreadable records."""


def trim_low(text: str) -> str:
    """Strip characters up to U+0020 from both ends."""
    return text.strip(_LOW)


def inflate(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Inflate gzip data that comes in blocks, member after member, in bounded chunks.

    Raises ``zlib.error`` or ``EOFError`` when the data is not a sequence of
    complete gzip members ending exactly at the last byte.
    """
    member, empty = None, True
    for block in blocks:
        while block:
            empty = False
            member = member or zlib.decompressobj(zlib.MAX_WBITS | 16)
            out = member.decompress(block, _CHUNK)
            while out:
                yield out
                out = member.decompress(member.unconsumed_tail, _CHUNK) if member.unconsumed_tail and not member.eof else b""
            block = member.unused_data
            if member.eof:
                member = None
    if empty:
        raise EOFError("empty content")
    if member is not None:
        raise EOFError("gzip member is cut off")


def inflate_chunks(content: bytes) -> Iterator[bytes]:
    """``inflate`` for data that is at hand."""
    data = memoryview(content)
    return inflate(data[at : at + _BLOCK] for at in range(0, len(data), _BLOCK))


def validate(content: bytes | None) -> str | None:
    """``None`` when ``content`` inflates completely, else a description of the failure."""
    if content is None:
        return "no content"
    try:
        for _ in inflate_chunks(content):
            pass
    except (zlib.error, EOFError) as exc:
        return f"{type(exc).__name__}: {exc}"
    return None


class _Reader:
    """Line and byte reads over a stream of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = chunks
        self._buf = bytearray()
        self._pos = 0
        self._eof = False

    def _fill(self) -> bool:
        if self._eof:
            return False
        chunk = next(self._chunks, None)
        if chunk is None:
            self._eof = True
            return False
        if self._pos:
            del self._buf[: self._pos]
            self._pos = 0
        self._buf += chunk
        return True

    def readline(self) -> bytes | None:
        """Next line without its terminator; ``None`` once no data is left."""
        scan = self._pos
        while True:
            m = _LINE_END.search(self._buf, scan)
            if m is None:
                scan_off = len(self._buf) - self._pos
                if self._fill():
                    scan = self._pos + scan_off
                    continue
                if self._pos >= len(self._buf):
                    return None
                line = bytes(self._buf[self._pos:])
                self._pos = len(self._buf)
                return line
            i = m.start()
            if self._buf[i] == 0x0D and i + 1 == len(self._buf):
                off = i - self._pos
                if self._fill():
                    scan = self._pos + off
                    i = scan
                else:
                    line = bytes(self._buf[self._pos: i])
                    self._pos = i + 1
                    return line
            width = 2 if self._buf[i] == 0x0D and i + 1 < len(self._buf) and self._buf[i + 1] == 0x0A else 1
            line = bytes(self._buf[self._pos: i])
            self._pos = i + width
            return line

    def read(self, n: int) -> bytes:
        """Up to ``n`` bytes; fewer at the end of the data."""
        while len(self._buf) - self._pos < n and self._fill():
            pass
        out = bytes(self._buf[self._pos: self._pos + n])
        self._pos += len(out)
        return out


def _length(text: str | None) -> int:
    """A record's length in bytes; one with more digits than any file size has reads to the end."""
    digits = (text or "").lstrip("+-0")
    length = int(digits) if digits and len(digits) < 19 else (1 << 62) * bool(digits)
    return -length if text and text[0] == "-" else length


@dataclass
class Record:
    record_no: int
    headers: dict[str, str]
    warc_type: str
    url: str
    content_length: str | None
    length_ok: bool
    text: str | None


def parse_records(content: bytes, with_text: bool = True, strict: bool = False) -> Iterator[Record]:
    """Every record of a valid archive, numbered from 1 in file order.

    ``length_ok`` is false when ``Content-Length`` is present but not an optional
    sign followed by digits; such a record has no text and its payload is not
    skipped. A length of zero or less gives ``''``; a payload cut short by the end
    of the file gives what is there. Text is decoded as UTF-8 with U+FFFD for
    invalid bytes.
    """
    reader = _Reader(inflate_chunks(content))
    record_no = 0
    while True:
        line = reader.readline()
        if line is None:
            return
        if not line.startswith(b"WARC/1.0"):
            continue
        record_no += 1
        headers: dict[str, str] = {}
        while True:
            raw = reader.readline()
            if raw is None:
                break
            text = raw.decode("utf-8", "replace")
            if trim_low(text) == "":
                break
            colon = text.find(":")
            if colon <= 0:
                continue
            headers[trim_low(text[:colon]).lower()] = trim_low(text[colon + 1:])
        clen = headers.get("content-length")
        length_ok = clen is None or _NUMBER.fullmatch(clen) is not None
        if not length_ok and strict:
            raise ArchiveError(f"record {record_no}: non-numeric Content-Length {clen!r}")
        payload: str | None = None
        if length_ok:
            length = _length(clen)
            body = reader.read(length) if length > 0 else b""
            payload = body.decode("utf-8", "replace") if with_text else None
        yield Record(record_no, headers, headers.get("warc-type", ""), headers.get("warc-target-uri", ""),
                     clen, length_ok, payload)


def build_archive(records: list[tuple[str, str, str]], warcinfo: bool = True,
                  member_per_record: bool = False) -> bytes:
    """Gzipped WET bytes for (warc_type, url, text) records, CRLF framed, lengths in bytes."""
    import gzip

    parts = []
    if warcinfo:
        body = b"software: crawlsift\r\n"
        parts.append(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: " + str(len(body)).encode()
                     + b"\r\n\r\n" + body + b"\r\n\r\n")
    for wtype, url, text in records:
        body = (text or "").encode("utf-8")
        head = f"WARC/1.0\r\nWARC-Type: {wtype}\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(body)}\r\n\r\n"
        parts.append(head.encode("utf-8") + body + b"\r\n\r\n")
    if member_per_record:
        return b"".join(gzip.compress(p) for p in parts)
    return gzip.compress(b"".join(parts))
