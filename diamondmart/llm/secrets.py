"""Secrets in texts, also inside nested encodings.

Three kinds are looked for: assignments to names such as ``password`` or ``api_key``,
cloud access keys, and long hexadecimal strings.  A worklist starts with the text
itself.  Each layer is scanned, then its percent escapes, backslash escapes, base64 runs
and compressed base64 runs are decoded into further layers, until nothing new
comes up.  A run that stands at several places of a layer is opened once, for all of them; none is opened
twice for the same place.  Base64 that is wrapped into lines is read as one run, besides each line by itself.  Findings are given as spans of the original text: exact where a layer kept its characters, and the whole escape or base64 run otherwise.

Null texts count as empty and have no secrets.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from codecs import utf_8_decode
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import chain
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.words import in_slices, text_udf

KINDS = ("assign", "access", "hex")
#: A compressed layer that unfolds to more bytes is read in overlapping pieces of about this size.
PIECE_BYTES = 64 << 20
OVERLAP_BYTES = 4096

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGNED_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_BACKSLASH = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The next line of wrapped base64: a line that holds nothing else before it, and no armour.
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t>]*((?!-----)[A-Za-z0-9+/_-]++={0,2})(?![ \t]*\w)")
_RUN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\\r\n"
_NOT_TEXT = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")

Span = tuple[int, int]
#: From a span of a layer to all places of the original text that it stands for.
Places = Callable[[int, int], set[Span]]


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """Leftmost, non-overlapping matches of each kind in one layer."""
    lowered = text.lower()
    if any(name in lowered for name in _ASSIGNED_NAMES):
        yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in _ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))


def _unescape(text: str, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[str, Callable[[int, int], Span]] | None:
    """The text with all escapes of one sort decoded, and how its spans lie in the given text."""
    parts, at, made = [], 0, 0
    begins, origins, kept = [], [], []
    for m in pattern.finditer(text):
        for piece, start, plain in ((text[at:m.start()], at, True), (decode(m[0]), m.start(), False)):
            if piece:
                parts.append(piece), begins.append(made), origins.append((start, m.start() if plain else m.end())), kept.append(plain)
                made += len(piece)
        at = m.end()
    if not parts:
        return None
    parts.append(text[at:]), begins.append(made), origins.append((at, len(text))), kept.append(True)

    def place(position: int, side: int) -> int:
        i = bisect_right(begins, position) - 1
        return origins[i][0] + position - begins[i] if kept[i] else origins[i][side]

    return "".join(parts), lambda start, end: (place(start, 0), place(end - 1, 1) + kept[bisect_right(begins, end - 1) - 1])


def _from_percent(escapes: str) -> str:
    return unquote_to_bytes(escapes).decode("utf-8", "replace")


def _from_backslash(escapes: str) -> str:
    units = b"".join(int(x, 16).to_bytes(2, "little") for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", escapes))
    return units.decode("utf-16-le", "replace")


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Contents of gzip or zlib data, all members, a bounded part at a time, up to where the data breaks off."""
    stream = zlib.decompressobj(wbits=47)
    try:
        for chunk in chunks:
            while chunk:
                if stream.eof:
                    stream = zlib.decompressobj(wbits=47)
                yield stream.decompress(chunk, 1 << 20)
                chunk = stream.unused_data or stream.unconsumed_tail
        yield stream.flush()
    except zlib.error:
        return


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] & 15 == 8 and int.from_bytes(data[:2], "big") % 31 == 0


def _unpack(data: bytes) -> bytes | None:
    """Contents of gzip or zlib data, all members, or None; of large contents a little more than one piece."""
    contents, rest = b"", data
    while _is_packed(rest) and len(contents) <= PIECE_BYTES:
        stream = zlib.decompressobj(wbits=47)
        try:
            contents += stream.decompress(rest, PIECE_BYTES + 1 - len(contents))
        except zlib.error:
            break
        rest = stream.unused_data
    return None if rest is data else contents


def _pieces(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Large contents in pieces, through further compression; a run that meets the end of a piece is whole in the next.

    A run longer than half a piece is continued at a multiple of four characters, where base64 can be read on.
    """
    while _is_packed(first := next(filter(None, chunks), b"")):
        chunks = _inflate(chain([first], chunks))
    held = bytearray(first)
    for chunk in chunks:
        held += chunk
        if len(held) >= PIECE_BYTES:
            yield bytes(held)
            run = len(held.rstrip(_RUN_BYTES))
            start = min(run, len(held) - OVERLAP_BYTES)
            if len(held) - start > PIECE_BYTES // 2:
                start = run + (len(held) - OVERLAP_BYTES - run) // 4 * 4
            while held[start] & 0xC0 == 0x80:
                start += 1
            del held[:start]
    yield bytes(held)


def _texts_in(run: str) -> Iterator[str]:
    """Text inside a base64 run, through compression if there is any; nothing if it holds no text."""
    body = run.rstrip("=").translate({45: 43, 95: 47})
    try:
        data = base64.b64decode(body[:len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))
    except (binascii.Error, ValueError):
        return
    pieces = None
    while pieces is None and (inner := _unpack(data)) not in (None, data):
        if len(inner) > PIECE_BYTES:
            pieces = _pieces(_inflate([data]))
        data = inner
    for piece in pieces or [data]:
        try:
            text = utf_8_decode(piece, "strict", pieces is None)[0]
        except UnicodeDecodeError:
            continue
        if not _NOT_TEXT.search(text):
            yield text


def _runs(layer: str) -> Iterator[tuple[str, int, int]]:
    """Base64 runs and where they lie: each line by itself, and lines of equal width with a shorter last one as a whole."""
    joined = 0
    for m in _BASE64.finditer(layer):
        yield m[0], *m.span()
        if m.start() < joined:
            continue
        lines, ends, width = [m[0]], [m.end()], len(m[0])
        while len(lines[-1]) == width and lines[-1][-1] != "=" and (line := _NEXT_LINE.match(layer, ends[-1])) and len(line[1]) <= width:
            joined = line.start(1)
            lines.append(line[1]), ends.append(line.end())
        if len(lines[-1]) < width and next(_texts_in("".join(lines)), None) is None:
            lines.pop(), ends.pop()
        if len(lines) > 1:
            yield "".join(lines), m.start(), ends[-1]


def _key(text: str) -> bytes:
    """Stands for a text that may be too long to keep."""
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def scan(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, layer) of every secret; layer 0 is the text as it stands."""
    found: dict[tuple[str, int, int], int] = {}
    #: Places of the original text at which an unescaped layer was read, and at which a base64 run was opened.
    read: dict[bytes, set[Span]] = defaultdict(set)
    opened: dict[bytes, set[Span]] = defaultdict(set)
    work: list[tuple[Iterator[str], Places, int]] = [(iter([text]), lambda a, b: {(a, b)}, 0)]
    while work:
        layers, places, depth = work[-1]
        if (layer := next(layers, None)) is None:
            work.pop()
            continue
        for kind, a, b in find(layer):
            for span in places(a, b):
                found[kind, *span] = min(depth, found.get((kind, *span), depth))
        for sign, pattern, decode in (("%", _PERCENT, _from_percent), ("\\", _BACKSLASH, _from_backslash)):
            if sign in layer and (inner := _unescape(layer, pattern, decode)):
                whole, key = places(0, len(layer)), _key(inner[0])
                if not whole <= read[key]:
                    read[key] |= whole
                    work.append((iter([inner[0]]), lambda a, b, place=inner[1], places=places: places(*place(a, b)), depth + 1))
        runs = defaultdict(set)
        for run, a, b in _runs(layer):
            runs[run] |= places(a, b)
        for run, spans in runs.items():
            key = _key(run)
            if new := spans - opened[key]:
                opened[key] |= new
                work.append((_texts_in(run), lambda a, b, new=new: new, depth + 1))
    return sorted(((*place, depth) for place, depth in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret, overlapping ones together, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end, _ in scan(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, layer) in code points, ordered by start and kind."""

    @text_udf("array<struct<kind: string, start: int, end: int, layer: int>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.int32())]))
        names = ("kind", "start", "end", "layer")
        for texts in in_slices(batches):
            yield pa.array([[dict(zip(names, s)) for s in scan(t.as_py() or "")] for t in texts], kind)

    return run(text)


def without_secrets(text: Column) -> Column:
    """The texts with their secrets replaced; null stays null."""

    @text_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield pa.array([redact(t.as_py()) if t.is_valid else None for t in texts], pa.string())

    return run(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the secrets in plain sight by kind, a digest of their places, and all spans as text."""
    spans = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["layer"] == 0)
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda found: F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return spans.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return secret_report(spark.read.parquet(f"{source_dir}/documents.parquet"))
