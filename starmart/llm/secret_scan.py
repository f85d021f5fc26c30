"""Find credentials in texts, also under layers of encoding.

A worklist starts with the text itself. Each layer taken from it is scanned; whatever in it is
URL-encoded, escaped as Unicode, in base64 or compressed is unwrapped into further layers, until
none is left. A layer remembers where each of its characters stands in the text, so that a finding
inside it is reported as the span of the text that hides it. A layer that was seen before at the same
place, as in archives that contain themselves, is not unwrapped again.

Base64 may be wrapped over several lines. Such lines are read together, and also one by one, as adjacent
lines may be tokens of their own.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame

from starmart.llm.common import stored_map

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
# A run that is too short holds no match either, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Escapes whose own first character is escaped, however often, are one match: peeled layer by layer, a long chain
# of them would take a pass over the text for each of its links.
URL_ESCAPES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
URL_CHAIN = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
UNICODE_ESCAPES = re.compile(r"(?:\\(?:u005[Cc]|x5[Cc])*(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))+")
UNICODE_CHAIN = re.compile(r"\\(?:u005[Cc]|x5[Cc])+(?=u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]++)+={0,2}")
WRAPPED_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# The beginnings of compressed data in a URL, where letters and digits may stand for themselves.
URL_PACKED = re.compile(r"(?:%1[Ff]%8[Bb]|x%(?:01|5[Ee]|9[Cc]|[Dd][Aa])|BZh[1-9]|%[Ff][Dd]7zXZ)(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~!*'()-])+")
# Compressed data is searched in pieces of this size, so that its memory does not depend on what it unpacks to.
# A piece begins with the end of the one before it.
LAYER_BYTES = 64_000_000
OVERLAP = 1_000_000

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """The plain credentials in ``text``, kind by kind: leftmost, not overlapping."""
    lower = text.lower()
    found = []
    if "pass" in lower or "secret" in lower or "token" in lower or "api" in lower:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class Places:
    """Where the characters of a layer stand in the text."""

    def __init__(self, starts: list[int], places: list[tuple[int, int, bool]]):
        # From starts[i] on, characters stand at places[i]: (from, to, one by one or all together).
        self.starts, self.places = starts, places

    def span(self, start: int, end: int) -> tuple[int, int]:
        return self._of(start)[0], self._of(end - 1)[1]

    def _of(self, at: int) -> tuple[int, int]:
        i = bisect.bisect_right(self.starts, at) - 1
        start, end, single = self.places[i]
        return (start + at - self.starts[i], start + at - self.starts[i] + 1) if single else (start, end)


def _unescape_url(escapes: str) -> bytes:
    return unquote_to_bytes(URL_CHAIN.sub("%", escapes))


def _unescape_unicode(escapes: str) -> str:
    codes = re.findall(r"\\[ux]([0-9A-Fa-f]+)", UNICODE_CHAIN.sub(r"\\", escapes))
    units = b"".join(int(code, 16).to_bytes(2, "big") for code in codes)
    return units.decode("utf-16-be", "replace")


def _replaced(text: str, places: Places, pattern: re.Pattern, decode) -> tuple[str, Places] | None:
    """``text`` with every match decoded in place; None if there is none."""
    parts, starts, spots, last, length = [], [], [], 0, 0

    def copy(start: int, end: int) -> None:
        nonlocal length
        while start < end:  # piece by piece, as the places of ``text`` go on
            i = bisect.bisect_right(places.starts, start) - 1
            stop = min(end, places.starts[i + 1] if i + 1 < len(places.starts) else end)
            first, last_place, single = places.places[i]
            starts.append(length)
            spots.append((first + start - places.starts[i], last_place, True) if single else places.places[i])
            length += stop - start
            start = stop

    for match in pattern.finditer(text):
        copy(last, match.start())
        parts += [text[last : match.start()], decoded := decode(match[0])]
        if decoded:
            starts.append(length)
            spots.append((*places.span(*match.span()), False))
            length += len(decoded)
        last = match.end()
    if not last:
        return None
    copy(last, len(text))
    return "".join([*parts, text[last:]]), Places(starts, spots)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What ``data`` unpacks to, piece by piece, if it is gzip, zlib, bzip2 or xz; all streams that follow each other."""
    while True:
        if data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] == 0x78 and int.from_bytes(data[:2], "big") % 31 == 0:
            stream = zlib.decompressobj(47)
        elif data[:3] == b"BZh":
            stream = bz2.BZ2Decompressor()
        elif data[:6] == b"\xfd7zXZ\x00":
            stream = lzma.LZMADecompressor()
        else:
            return
        try:
            while not stream.eof and (piece := stream.decompress(data, LAYER_BYTES)):
                yield piece
                data = getattr(stream, "unconsumed_tail", b"")
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            return
        data = stream.unused_data


def _decoded_token(token: str) -> bytes | None:
    token = token.rstrip("=").replace("-", "+").replace("_", "/")
    if len(token) % 4 == 1:
        return None
    try:
        return base64.b64decode(token + "=" * (-len(token) % 4), validate=True)
    except binascii.Error:
        return None


def _wrapped(layer: str) -> Iterator[list[tuple[int, int]]]:
    """The places of lines that may be one base64 text: equally long ones, the first and last perhaps shorter."""
    for match in WRAPPED.finditer(layer):
        lines = [m.span() for m in WRAPPED_LINE.finditer(layer, *match.span())]
        length = [end - start for start, end in lines]
        first = 0
        while first + 1 < len(lines):
            last = first + 1
            while last + 1 < len(lines) and length[last + 1] <= length[last] == length[first + 1]:
                last += 1
            yield lines[first : last + 1]
            first = last + (length[last] < length[first + 1] or last + 1 == len(lines))


def _decoded(data: bytes, encoding: str) -> list[str]:
    try:
        return [data.decode(encoding)]
    except UnicodeDecodeError:
        return []


def _wide(data: bytes) -> list[str]:
    """``data`` read as UTF-16, where credentials, being ASCII, have a NUL in each character."""
    return _decoded(data, "utf-16-le") + _decoded(data, "utf-16-be") if b"\0" in data else []


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The credentials in plain sight, and all those found, both by start, then kind."""
    text = text or ""
    key = lambda span: (span[1], KINDS.index(span[0]), span[2])
    base = scan(text)
    found = set(base)
    work = [(text, Places([0], [(0, len(text), True)]))]
    seen = set()

    def unwrap(data: bytes | None, span: tuple[int, int]) -> bool:
        """Search ``data``, which stands at ``span``. False if it is neither UTF-8 nor compressed."""
        if data is None or (state := (span, hashlib.sha256(data).digest())) in seen:
            return data is not None
        seen.add(state)
        plain = _decoded(data, "utf-8")
        held, packed = b"", False
        for piece in () if plain else _unpacked(data):
            held, packed = held + piece, True
            if len(held) >= LAYER_BYTES:
                work.append((held, span))
                drain(len(work) - 1)
                held = held[-OVERLAP:]
        if packed:
            work.append((held, span))
            return True
        # Credentials are ASCII, which reads the same in every one-byte encoding.
        for inside in (plain or [data.decode("latin-1")]) + _wide(data):
            found.update((kind, *span) for kind, _, _ in scan(inside))
            work.append((inside, Places([0], [(*span, False)])))
        return bool(plain)

    def drain(left: int) -> None:
        """Search layers until only ``left`` are waiting."""
        while len(work) > left:
            layer, places = work.pop()
            if isinstance(layer, bytes):
                unwrap(layer, places)
            else:
                explore(layer, places)

    def explore(layer: str, places: Places) -> None:
        for pattern, decode, mark in (
            (URL_ESCAPES, lambda s: _unescape_url(s).decode("utf-8", "replace"), "%"),
            (UNICODE_ESCAPES, _unescape_unicode, "\\"),
        ):
            if mark in layer and (inner := _replaced(layer, places, pattern, decode)):
                state = (inner[1].places[0][0] if inner[1].places else 0, hashlib.sha256(inner[0].encode("utf-8", "replace")).digest())
                if state not in seen:
                    seen.add(state)
                    found.update((kind, *inner[1].span(a, b)) for kind, a, b in scan(inner[0]))
                    work.append(inner)
        for match in BASE64.finditer(layer):
            unwrap(_decoded_token(match[0]), places.span(*match.span()))
        for match in URL_PACKED.finditer(layer) if "%" in layer else ():
            unwrap(unquote_to_bytes(match[0]), places.span(*match.span()))
        for lines in _wrapped(layer):
            # The line before or after may be ordinary text.
            for part in (lines, lines[:-1], lines[1:], lines[1:-1]):
                if len(part) > 1 and unwrap(_decoded_token("".join(layer[a:b] for a, b in part)), places.span(part[0][0], part[-1][1])):
                    break

    drain(0)
    return sorted(base, key=key), sorted(found, key=key)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the arrays ``base`` and ``spans`` of ``kind, start, end``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``base`` has what is written
    plainly, ``spans`` also what encodings hide. Positions count code points, the end is exclusive. A
    null or empty text has no spans.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end")
        for batch in batches:
            found = [[[dict(zip(names, s)) for s in spans] for spans in find_secrets(t)] for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "base": [f[0] for f in found], "spans": [f[1] for f in found]}
            )

    span = "array<struct<kind: string, start: long, end: long>>"
    return stored_map(docs.select("doc_id", "text"), search, f"doc_id long, base {span}, spans {span}", "secret_spans")
