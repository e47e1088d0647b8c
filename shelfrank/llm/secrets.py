"""Passwords, access keys and long hexadecimal strings in texts, also inside encoded parts.

A text is scanned as it stands.  Then its URL and Unicode escapes are resolved
and its base64 runs decoded and, where compressed, unpacked.  Each result is a
new layer that is scanned and unwrapped in turn, until no new layer appears.
A text that several places lead to is scanned once, and its secrets are reported
at each of them; a text that leads back to itself is not opened again inside
itself.  A secret of a deeper layer is reported where the encoded part stands in
the original text; in base64 over several lines, these are the lines that hold it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.storage import with_fields

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")

RUN = re.compile(r"[A-Za-z0-9+/_-]+")
#: a run of base64 characters, with the line before it if that ends in such a run, and whole lines of them after it
BASE64 = re.compile(r"""(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]++\r?\n[\x20\t]*+)?[A-Za-z0-9+/_-]{16,}+
    (?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++(?=["'`<=]|[\x20\t\r]*+(?:\n|\Z)))*+={0,2}""", re.X)
#: characters of base64 that can also stand between an encoded part and its neighbours
BETWEEN = re.compile(r"[+/_-]")
#: no secret is shorter than this
LEAST_BYTES = 12

#: UTF-8 text without control characters
TEXT = re.compile(rb"""(?:[\t-\r\x20-\x7f]++|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}
    |\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})*+""", re.X)
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))

#: bytes of unpacked content in one text; more content gives several texts, each with the last half of the one before
UNPACKED_BYTES = 64 << 20

#: bytes that are unpacked at once, and by which a stream is known again inside itself
CHUNK_BYTES = 1 << 20

SPANS = "array<struct<kind:string,start:bigint,end:bigint,depth:int>>"


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand openly in ``text``: kind, start and end."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield "assign", *m.span()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()


def is_packed(data: bytes) -> bool:
    """Whether zlib or gzip content begins with ``data``, which may go on."""
    if data[:2] != b"\x1f\x8b" and data[:1] != b"\x78":
        return False
    try:
        zlib.decompressobj(47).decompress(data, 1)
    except zlib.error:
        return False
    return TEXT.match(data).end() < len(data) - 3


def inflated(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, int]]:
    """Content of all members of a zlib or gzip stream up to its end or first fault, each time with the bytes read so far."""
    unpack, read = zlib.decompressobj(47), 0
    for chunk in chunks:
        read, out = read + len(chunk), b""
        while chunk or len(out) == CHUNK_BYTES:
            try:
                out = unpack.decompress(chunk, CHUNK_BYTES)
            except zlib.error:
                return
            chunk = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
            yield out, read - len(chunk)
            if unpack.eof:
                unpack, chunk, out = zlib.decompressobj(47), chunk.lstrip(b"\0"), b""


def unpacked(data: bytes) -> Iterator[str]:
    """Texts of what ``data`` holds below all its layers of compression.

    A stream that holds itself is not unpacked again.
    """
    chunks, outer = iter([data]), set()
    while True:
        first = b""
        for chunk in chunks:
            first += chunk
            if len(first) >= CHUNK_BYTES:
                break
        chunks = chain([first], chunks)
        key = hashlib.sha256(first).digest()
        if key in outer or not is_packed(first):
            break
        outer.add(key)
        chunks = (out for out, _ in inflated(chunks))
    held, new = bytearray(), 0
    for chunk in chunks:
        held += chunk
        new += len(chunk)
        if len(held) >= UNPACKED_BYTES:
            yield held.decode(errors="replace")
            del held[:-UNPACKED_BYTES // 2]
            new = 0
    if new:
        yield held.decode(errors="replace")


def readable(data: bytes) -> str | None:
    """``data`` as text, or None if it isn't UTF-8 text without control characters."""
    return data.decode() if data and TEXT.fullmatch(data) else None


class Run:
    """Base64 characters of one or more lines, and the parts of them that hold text.

    A part begins with a line or behind one of the characters ``BETWEEN``, as in
    a URL path, and goes on as long as it gives text.
    """

    def __init__(self, text: str, start: int, end: int):
        self.lines = [m.span() for m in RUN.finditer(text, start, end)]
        self.firsts = [0, *accumulate(b - a for a, b in self.lines)]
        self.chars = "".join(text[a:b] for a, b in self.lines)
        self.lines[-1] = self.lines[-1][0], end
        self.edges = sorted({*self.firsts, *(m.start() for m in BETWEEN.finditer(self.chars))})

    def decoded(self, shift: int) -> bytes:
        chars = self.chars[shift:].replace("-", "+").replace("_", "/")
        chars = chars[:len(chars) - (len(chars) % 4 == 1)]
        return base64.b64decode(chars + "=" * (-len(chars) % 4))

    def layers(self) -> Iterator[Layer]:
        data: dict[int, bytes] = {}
        done = [0] * 4
        for edge in self.edges:
            start = edge + bool(BETWEEN.match(self.chars, edge))
            shift = start % 4
            if start < done[shift] or len(self.chars) - start < LEAST_BYTES * 4 // 3:
                continue
            if shift not in data:
                data[shift] = self.decoded(shift)
            at = start // 4 * 3
            size = 0
            if is_packed(data[shift][at: at + 64]):
                for _, size in inflated(iter([data[shift][at:]])):
                    pass
            packed = size > 0
            if not packed:
                size = TEXT.match(data[shift], at).end() - at
            if size >= LEAST_BYTES:
                done[shift] = start + size * 4 // 3
                end = self.end_of_part(start - (-size * 4 // 3)) if at + size < len(data[shift]) else len(self.chars)
                if packed:
                    for text in unpacked(data[shift][at: at + size]):
                        yield Layer(text, [(0, self.place(start), self.pieces(start, end, b"")[-1][2], False)])
                else:
                    here = data[shift][at: at + min(size, (end - start) * 3 // 4)]
                    yield Layer(here.decode(errors="ignore"), self.pieces(start, end, here))

    def end_of_part(self, end: int) -> int:
        """The edge that ``end`` has just passed, as the characters behind a part can add a few bytes to its text; else the next one."""
        i = bisect_right(self.edges, end)
        return self.edges[i - 1] if self.edges[i - 1] >= end - 4 else self.edges[i]

    def place(self, at: int) -> int:
        line = bisect_right(self.firsts, at) - 1
        return self.lines[line][0] + at - self.firsts[line]

    def pieces(self, start: int, end: int, data: bytes) -> list[tuple[int, int, int, bool]]:
        """For each line of ``[start, end)``: the first character of ``data`` in it, and its place."""
        out, here, at = [], 0, 0
        for line in range(bisect_right(self.firsts, start) - 1, len(self.lines)):
            first, stop = max(start, self.firsts[line]), self.firsts[line + 1]
            if first >= end:
                break
            there = self.lines[line][1] if stop <= end else self.place(end)
            out.append((here, self.place(first), there, False))
            upto = -(-(stop - start) * 3 // 4)
            here, at = here + len(data[at:upto].translate(None, INSIDE_CHARACTER)), upto
        return out


class Layer:
    """A text and how its places lead back to those of the layer that it came from.

    ``pieces`` are ``(start here, start there, end there, copied)``, by start;
    the places of a copied piece lead to single places, those of a decoded
    piece to the whole encoded part.
    """

    def __init__(self, text: str, pieces: list[tuple[int, int, int, bool]] = ()):
        self.text, self.pieces = text, pieces
        self.starts = [p[0] for p in pieces]
        self.key = hashlib.sha256(text.encode()).digest()

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span that ``[start, end)`` comes from, one layer up."""
        here, there, _, copied = self.pieces[bisect_right(self.starts, start) - 1]
        first = there + (start - here) * copied
        here, there, stop, copied = self.pieces[bisect_right(self.starts, end - 1) - 1]
        return first, there + end - here if copied else stop

    def inner(self) -> Iterator[Layer]:
        """Layers one step deeper."""
        if "%" in self.text or "\\u" in self.text:
            yield from self.without_escapes()
        for m in BASE64.finditer(self.text):
            yield from Run(self.text, *m.span()).layers()

    def without_escapes(self) -> Iterator[Layer]:
        out, pieces, size, at = [], [], 0, 0

        def add(text: str, start: int, end: int, copied: bool) -> None:
            nonlocal size
            if text:
                pieces.append((size, start, end, copied))
                out.append(text)
                size += len(text)

        for m in ESCAPES.finditer(self.text):
            add(self.text[at: m.start()], at, m.start(), True)
            at = m.start()
            if m[0][0] == "%":
                data, width = bytes.fromhex(m[0].replace("%", "")), lambda c: 3 * len(c.encode())
                whole = is_packed(data)
                texts = unpacked(data) if whole else iter([readable(data)])
                text = next(texts, None)
                for more in texts:
                    yield Layer(more, [(0, *m.span(), False)])
            else:
                text, whole = bytes.fromhex(m[0].replace("\\u", "")).decode("utf-16-be", "replace"), False
                width = lambda c: 6 * (1 + (ord(c) > 0xFFFF))
            if text is None or whole:
                add(text or m[0], m.start(), m.end(), text is None)
            else:
                for c in text:
                    add(c, at, at + width(c), False)
                    at += width(c)
            at = m.end()
        if at:
            add(self.text[at:], at, len(self.text), True)
            yield Layer("".join(out), pieces)


def secrets_of(text: str) -> list[tuple[str, int, int, int]]:
    """All secrets of one text by start, kind and end, each with the smallest depth at which it was found."""
    known: dict[bytes, dict[tuple[str, int, int], int]] = {}
    path: list[tuple[Layer, dict[tuple[str, int, int], int], Iterator[Layer]]] = []

    def enter(layer: Layer) -> None:
        known[layer.key] = {}
        path.append((layer, dict.fromkeys(matches(layer.text), 0), layer.inner()))

    enter(Layer(text))
    while True:
        layer, found, inner = path[-1]
        deeper = next(inner, None)
        if deeper and deeper.key not in known:
            enter(deeper)
            continue
        if not deeper:
            known[layer.key] = found
            path.pop()
            if not path:
                break
            deeper, found = layer, path[-1][1]
        for (kind, start, end), depth in known[deeper.key].items():
            span = (kind, *deeper.origin(start, end))
            found[span] = min(depth + 1, found.get(span, depth + 1))
    return sorted(((*span, depth) for span, depth in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), spans: str = "spans") -> DataFrame:
    """``keep`` and the secrets of every whole text as an array of kind, start, end and depth.

    Places count code points, and the end is exclusive.  Depth 0 holds what
    stands openly in the text.  A null or empty text has no secrets; every
    input row gives one output row.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = with_fields(rows.drop("_text").schema, "`{}` {}".format(spans, SPANS))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]))
    names = ("kind", "start", "end", "depth")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, s)) for s in secrets_of(t.as_py() or "")] for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=[*keep, spans])

    return rows.mapInArrow(scan, schema)


def redacted(text: str, spans: str, mask: str = "[redacted]"):
    """An expression for column ``text`` with every span of column ``spans`` replaced by ``mask``; overlapping spans give one mask."""
    return F.expr(f"""
        CASE WHEN coalesce(size(`{spans}`), 0) = 0 THEN `{text}` ELSE
          aggregate(array_sort(transform(`{spans}`, s -> struct(s.start AS start, s.end AS end))),
            struct('' AS done, CAST(0 AS BIGINT) AS at),
            (a, s) -> struct(
              CASE WHEN s.start >= a.at AND (a.at = 0 OR s.start > a.at OR s.end > a.at)
                   THEN concat(a.done, substring(`{text}`, CAST(a.at + 1 AS INT), CAST(s.start - a.at AS INT)), '{mask}')
                   ELSE a.done END AS done,
              greatest(a.at, s.end) AS at),
            a -> concat(a.done, substring(`{text}`, CAST(a.at + 1 AS INT)))) END""")
