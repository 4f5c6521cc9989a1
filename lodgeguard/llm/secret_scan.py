"""Secret scan: credentials in plain text and inside nested encodings.

Every text is searched for three kinds of secret.  Parts that look encoded (URL escapes, Unicode
escapes, base64, and compressed data inside it) are then decoded and searched again, layer by
layer, until nothing new appears.  What is found in a layer is reported at the place in the
original text that it was decoded from.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Kinds of secret, in the order in which equal starts are listed: pattern, measured group, least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
# No run of hexadecimal digits is long enough without this; it spares most texts the slow pattern.
_LONG_HEX = re.compile(r"[0-9a-f]{32}")
_NAMES = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
_ORDER = {kind: place for place, kind in enumerate(KINDS)}
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|&#(?:[xX][0-9A-Fa-f]{1,6}|[0-9]{1,7});")
# Characters of the shortest base64 token that is decoded.
LEAST_TOKEN = 16
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_TOKEN},}}={{0,2}}")
# A further line of wrapped base64: nothing else stands on it but closing signs.
_NEXT_LINE = re.compile(r"""\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=["'<,;)\]}\x20\t]*(?:[\r\n]|\Z))""")
_JOINTS = re.compile(r"[/_-]")
_SIGNS = re.compile(r"[A-Z0-9+/_=-]")
_CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")
_CONTROL_BYTES = re.compile(_CONTROL.pattern.encode())
# Decompressed bytes of one layer that are searched; larger ones are refused as decompression bombs.
LARGEST_LAYER = 64 * 2**20

Span = tuple[str, int, int]


def plain_secrets(text: str) -> list[Span]:
    """(kind, start, end) of secrets in ``text`` as it stands, leftmost and apart within a kind."""
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        if (kind == "access" and "AKIA" not in text or kind == "hex" and not _LONG_HEX.search(text)
                or kind == "assign" and not _NAMES.search(text)):
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


class _Token:
    """Origin of text that was decoded from one token: all of it comes from the whole token."""

    def __init__(self, start: int, end: int):
        self.span = start, end

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return self.span


class _Pieces:
    """Text with its escapes replaced, and where each of its pieces comes from."""

    def __init__(self, text: str):
        self._starts, self._spans, plain = [], [], []
        self._length = at = 0
        for match in _ESCAPE.finditer(text):
            plain += [self._add(text[at:match.start()], at), self._add_escape(match)]
            at = match.end()
        plain.append(self._add(text[at:], at))
        self.text = "".join(plain)

    def _add(self, plain: str, start: int, size: int | None = None) -> str:
        if plain:
            self._starts.append(self._length)
            self._spans.append((start, start + (len(plain) if size is None else size), size is None))
            self._length += len(plain)
        return plain

    def _add_escape(self, match: re.Match) -> str:
        code, start = match.group(), match.start()
        if code[0] == "%":
            plain = bytes.fromhex(code.replace("%", "")).decode("utf-8", "replace")
            if "\ufffd" in plain:  # not all UTF-8: the bytes of each character are unknown
                return self._add(plain, start, len(code))
            for char in plain:
                size = 3 * len(char.encode())
                self._add(char, start, size)
                start += size
            return plain
        digits = code.strip("\\uxX{}&#;")
        point = int(digits, 10 if code[:2] == "&#" and code[2] not in "xX" else 16)
        return self._add(chr(point) if point < 0x110000 and not 0xD800 <= point < 0xE000 else "\ufffd", start, len(code))

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from ``start`` up to ``end`` come from."""
        first, last = bisect_right(self._starts, start) - 1, bisect_right(self._starts, end - 1) - 1
        (low, _, exact), (low_last, high, exact_last) = self._spans[first], self._spans[last]
        return low + (start - self._starts[first]) * exact, low_last + end - self._starts[last] if exact_last else high


def _bytes(token: str) -> bytes:
    """The whole bytes that the base64 characters of ``token`` give."""
    body = token.rstrip("=")
    body = body[:len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] == 0x78 and (data[0] * 256 + data[1]) % 31 == 0


def _inflated(run: str, start: int) -> tuple[str, int] | None:
    """The text compressed in ``run`` from ``start`` on, and how many bytes it takes there; empty if it is refused or no text.

    The run is read in growing parts, as most of what looks compressed turns out not to be after a few bytes.
    """
    stream, out, left, read, size = zlib.decompressobj(47), [], LARGEST_LAYER, 0, 256
    try:
        while start < len(run) and left > 0 and not stream.eof:
            data = _bytes(run[start:start + size])
            out.append(stream.decompress(data, left))
            left, read, start, size = left - len(out[-1]), read + len(data), start + size, size * 4
    except zlib.error:
        return None
    try:
        refused = stream.unconsumed_tail or left <= 0 and not stream.eof
        text = "" if refused else codecs.utf_8_decode(b"".join(out), "strict", stream.eof)[0]
    except UnicodeDecodeError:
        text = ""
    return "" if _CONTROL.search(text) else text, read - len(stream.unused_data)


def _readable(data: bytes, final: bool) -> int:
    """How many bytes at the start of ``data`` are text; unless ``final``, its last character may be cut."""
    try:
        codecs.utf_8_decode(data, "strict", final)
        size = len(data)
    except UnicodeDecodeError as error:
        size = error.start
    control = _CONTROL_BYTES.search(data, 0, size)
    return control.start() if control else size


def _decoded(run: str, start: int, ends: list[int]) -> tuple[str, int] | None:
    """The text that a token from ``start`` holds, decompressed if need be, and where the token ends.

    It ends with ``run`` or else at the last of ``ends`` up to which it is text.
    """
    head = _bytes(run[start:start + LEAST_TOKEN])
    if _is_packed(head) and (found := _inflated(run, start)):
        text, size = found
        end = start + (4 * size + 2) // 3
        return (text, len(run) if run[end:].strip("=") == "" else end) if text else None
    if _readable(head, False) < len(head):
        return None
    size = 256
    while True:  # in growing parts, as a run may hold many tokens
        data, whole = _bytes(run[start:start + size]), start + size >= len(run)
        good = _readable(data, whole)
        if whole or good < len(data):
            break
        size *= 8
    if whole and good == len(data) and len(run[start:].rstrip("=")) % 4 != 1:
        return data.decode(), len(run)
    for place in range(bisect_right(ends, start + (4 * good + 2) // 3) - 1, -1, -1):
        end = ends[place]
        if end < start + LEAST_TOKEN:
            break
        part = data[:(end - start) * 3 // 4]
        if (end - start) % 4 != 1 and _readable(part, True) == len(part):
            return part.decode(), end
    return None


def _tokens(run: str, breaks: list[int]) -> Iterator[tuple[int, int, str]]:
    """(start, end, text) of the base64 tokens in ``run`` that hold text.

    The signs / _ and - belong to base64, but also join tokens to paths and names, so tokens may
    start after and end before each of them, as at ``breaks``.
    """
    if not _SIGNS.search(run):
        return
    signs = [m.start() for m in _JOINTS.finditer(run)]
    ends, done = sorted([*breaks, *signs]), 0
    run = run.replace("-", "+").replace("_", "/")
    last = len(run.rstrip("=")) - LEAST_TOKEN
    # Neither text nor compressed data begins with a sign.
    for start in sorted({0, *breaks, *(sign + 1 for sign in signs if run[sign + 1:sign + 2] not in ("+", "/"))}):
        if done <= start <= last and (found := _decoded(run, start, ends)):
            text, done = found
            yield start, done, text


def _runs(text: str) -> Iterator[tuple[str, list[int], list[int]]]:
    """Runs of base64 characters: the run, where its lines begin in it, and where in ``text``.

    Each run within a line is given.  Lines of equal width and a last one that is not wider are
    also given as one run, for that is how long tokens are wrapped.
    """
    joined = 0
    for match in _BASE64.finditer(text):
        first, at = match.group(), match.end()
        yield first, [0], [match.start()]
        if match.start() < joined or len(first) % 4 or first[-1] == "=":
            continue
        lines, places = [first], [match.start()]
        while len(lines[-1]) == len(first) and lines[-1][-1] != "=" and (more := _NEXT_LINE.match(text, at)) and len(more[1]) <= len(first):
            lines.append(more[1])
            places.append(more.start(1))
            at = more.end()
        if len(lines) > 1:
            joined = at
            yield "".join(lines), [len(first) * i for i in range(len(lines))], places


def _layers(text: str) -> Iterator[tuple[str, _Pieces | _Token]]:
    """Decoded layers of ``text``, each with the places in ``text`` that it comes from."""
    if ("%" in text or "\\" in text or "&#" in text) and _ESCAPE.search(text):
        pieces = _Pieces(text)
        yield pieces.text, pieces
    for run, breaks, places in _runs(text):
        for start, end, inner in _tokens(run, breaks[1:]):
            first, last = bisect_right(breaks, start) - 1, bisect_right(breaks, end - 1) - 1
            yield inner, _Token(places[first] + start - breaks[first], places[last] + end - breaks[last])


def find_secrets(text: str, plain: list[Span] | None = None) -> list[Span]:
    """All secrets of ``text`` and its decoded layers, by start, kind and end, without repeats.

    ``plain`` saves a search if the secrets of ``text`` as it stands are known.
    """
    # Secrets of each text met so far, at their places in it.  Every text is decoded once, and what
    # it holds is reported wherever it is decoded from; one that contains itself is not entered again.
    known = {text: set(plain_secrets(text) if plain is None else plain)}
    path = [(text, None, _layers(text))]
    while path:
        layer, places, layers = path[-1]
        for inner, inside in layers:
            if inner not in known:
                known[inner] = set(plain_secrets(inner))
                path.append((inner, inside, _layers(inner)))
                break
            known[layer] |= _placed(known[inner], inside)
        else:
            path.pop()
            if path:
                known[path[-1][0]] |= _placed(known[layer], places)
    return in_order(known[text])


def _placed(spans: set[Span], places: _Pieces | _Token) -> set[Span]:
    return {(kind, *places.origin(start, end)) for kind, start, end in spans}


def in_order(spans: set[Span] | list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], _ORDER[span[0]], span[2]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: ``id_col``, ``plain`` and ``spans``.

    Both are arrays of (kind, start, end) in code points, end exclusive: ``plain`` has the
    secrets readable as they stand, ``spans`` also those found in decoded layers.  Null text
    counts as empty.
    """
    docs = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            plain = [in_order(plain_secrets(t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(named, plain), pa.list_(span)),
                 pa.array([named(find_secrets(t, p)) for t, p in zip(texts, plain)], pa.list_(span))], [id_col, "plain", "spans"])
    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.mapInArrow(scan, f"`{id_col}` {kind}, plain {spans}, spans {spans}")
