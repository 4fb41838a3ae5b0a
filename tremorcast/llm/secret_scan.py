"""Secrets in texts, also behind layers of encoding.

A worklist holds the text and everything decoded from it. Each layer is
scanned for secrets and for encoded parts -- percent and Unicode escapes,
base64 (also wrapped over several lines), and compressed data within base64
-- which join the worklist unless the same layer was seen before. So nested encodings are unwrapped until
nothing new appears. Every layer knows which characters of the original text
it came from, and findings are reported there.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tremorcast.llm.rows import map_texts, texts_by_id

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ESCAPE = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# A line may also break by an escape, as in JSON.
_BREAK = re.compile(r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+")
_WRAPPED = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++)++")
_STANDARD = str.maketrans("-_", "+/")


@dataclass(frozen=True)
class _Layer:
    text: str
    # The original start of each character and the end of the last; one value for data that decodes as a whole.
    starts: list[int] | None = None
    whole: tuple[int, int] | None = None

    def original(self, start: int, end: int) -> tuple[int, int]:
        if self.whole:
            return self.whole
        return (self.starts[start], self.starts[end]) if self.starts else (start, end)


def direct_secrets(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of the secrets that stand in the text as they are, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _unescaped(layer: _Layer) -> _Layer:
    """The layer with its escapes decoded, character by character traced back."""
    text = layer.text
    out, starts, at = [], [], 0
    for m in _ESCAPE.finditer(text):
        out.append(text[at : m.start()])
        starts += range(at, m.start())
        if m[1]:
            raw = bytes.fromhex(m[1].replace("%", ""))
            decoded, byte = raw.decode("utf-8", "replace"), 0
            for c in decoded:
                starts.append(m.start() + 3 * min(byte, len(raw) - 1))
                byte += 1 if c == "�" else len(c.encode("utf-8"))
        else:
            decoded = chr(int(m[2] or m[3], 16))
            starts.append(m.start())
        out.append(decoded)
        at = m.end()
    out.append(text[at:])
    starts += range(at, len(text) + 1)
    if layer.whole:
        return _Layer("".join(out), whole=layer.whole)
    return _Layer("".join(out), [layer.starts[s] for s in starts] if layer.starts else starts)


def _texts(data: bytes) -> Iterator[str]:
    """Decoded data as text, and what it unpacks to, however often it is compressed."""
    work, seen = [data], set()
    while work:
        data = work.pop()
        if not data or data in seen:
            continue
        seen.add(data)
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
            unpacking = zlib.decompressobj(47)
            try:
                work += [unpacking.decompress(data), unpacking.unused_data]
            except zlib.error:
                pass
        yield data.decode("utf-8", "replace")
        if b"\0" in data:
            for wide in ("utf-16-le", "utf-16-be", "utf-32-le", "utf-32-be"):
                yield data.decode(wide, "replace")


def _wrapped(text: str) -> Iterator[tuple[str, int, int]]:
    """Base64 over several lines, joined, with its start and end.

    All lines but the first and the last are equally long. Words on lines of
    their own look alike, so blocks are given with and without the line before.
    """
    for m in _WRAPPED.finditer(text):
        edges = [m.start(), *(i for b in _BREAK.finditer(text, *m.span()) for i in b.span()), m.end()]
        lines = list(zip(edges[::2], edges[1::2], strict=True))
        at = 0
        for width, group in groupby(lines, lambda line: line[1] - line[0]):
            first, at = at, at + len(list(group))
            last = at + (at < len(lines) and lines[at][1] - lines[at][0] < width)
            for begin in {first, max(first - 1, 0)}:
                if width >= 16 and last - begin > 1:
                    part = lines[begin:last]
                    yield "".join(text[i:j] for i, j in part), part[0][0], part[-1][1]


def _decoded(layer: _Layer) -> Iterator[_Layer]:
    text = layer.text
    if ("%" in text or "\\" in text) and _ESCAPE.search(text):
        yield _unescaped(layer)
    single = ((m[0].rstrip("="), m.start(), m.end()) for m in _BASE64.finditer(text))
    for part, start, end in chain(single, _wrapped(text)):
        # One character too many can't be part of the data.
        part = part[: len(part) - (len(part) % 4 == 1)].translate(_STANDARD)
        place = layer.original(start, end)
        for inner in _texts(base64.b64decode(part + "=" * (-len(part) % 4))):
            yield _Layer(inner, whole=place)


def secrets(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of all secrets, direct or encoded, as places in ``text``."""
    found = set(direct_secrets(text))
    work, seen = list(_decoded(_Layer(text))), set()
    while work:
        layer = work.pop()
        place = layer.original(0, len(layer.text))
        if (layer.text, place) in seen:
            continue
        seen.add((layer.text, place))
        for start, kind, end in direct_secrets(layer.text):
            first, last = layer.original(start, end)
            found.add((first, kind, last))
        work += _decoded(layer)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every row: ``doc_id`` and two arrays of kind, start and end.

    ``direct`` holds those that stand in the text as they are, ``spans`` also
    those found in decoded layers, both by start and then kind. Places are
    code points, end exclusive. Kinds: assign (a password, secret, token or
    key being set to 12 or more characters), access (cloud access key ids)
    and hex (16 or more hexadecimal digits). Null and empty texts have none.
    Repeated rows and null ids are treated like any other row; other columns
    are ignored.
    """

    def run(text: str) -> Iterator[tuple]:
        yield tuple(
            [{"kind": kind, "start": start, "end": end} for start, kind, end in spans]
            for spans in (direct_secrets(text), secrets(text))
        )

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return map_texts(texts_by_id(docs, id_col, text_col), {"direct": spans, "spans": spans}, lambda: run)
