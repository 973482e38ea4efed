"""Finding credentials in texts, also inside encoded layers.

Each text is scanned as it stands. Then a worklist unwraps what it contains:
URL escapes, Unicode escapes, base64 runs and compressed data, layer after
layer until nothing new appears. Decoded bytes that aren't UTF-8 stay in the
layer as lone surrogates, so one odd byte hides nothing and places stay exact. A layer that has been seen at the same place
isn't scanned again, so data that decodes to itself ends. Every layer can map
its positions back, and a span found deep inside is reported where its encoded
form stands in the original text.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

URL_ESCAPE = re.compile(r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
UNICODE_ESCAPE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#x[0-9A-Fa-f]{1,6};")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Characters of base64, also over several lines.
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]++(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)*+={0,2}")
LEAST_BASE64 = 16
URL_SAFE = {ord("-"): "+", ord("_"): "/"}
#: First bytes of compressed data and what unpacks it.
PACKED = re.compile(rb"(\x1f\x8b\x08)|(BZh[1-9]1AY&SY)|(\xfd7zXZ\x00)|\x78[\x01\x5e\x9c\xda]")
UNPACKERS = (lambda: zlib.decompressobj(47), lambda: zlib.decompressobj(31), bz2.BZ2Decompressor, lzma.LZMADecompressor)
FED_AT_ONCE = 1 << 16

Locate = Callable[[int, int], tuple[int, int]]
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand in ``text`` as they are: kind, start, end."""
    for found in ASSIGN.finditer(text):
        if len(found[1]) >= 6:
            yield "assign", found.start(), found.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for found in pattern.finditer(text):
            yield kind, found.start(), found.end()


def _url_text(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")


def _unicode_text(escape: str) -> str:
    digits = escape.strip("\\&#ux;")
    code = int(digits, 10 if escape[:2] == "&#" and escape[2] != "x" else 16)
    return chr(code) if code < 0xD800 or 0xDFFF < code < 0x110000 else "�"


def _unescape(text: str, escapes: re.Pattern, to_text: Callable[[str], str],
              locate: Locate) -> Iterator[tuple[str, Locate]]:
    """The whole text with its escapes resolved."""
    # Stretches of the result: where each begins there, where it begins and ends in ``text``.
    parts, begins, sources, done, length = [], [], [], 0, 0
    for found in escapes.finditer(text):
        for part, start, end in ((text[done:found.start()], done, None), (to_text(found[0]), found.start(), found.end())):
            if part:
                parts.append(part)
                begins.append(length)
                sources.append((start, end))
                length += len(part)
        done = found.end()
    if not parts:
        return
    parts.append(text[done:])
    begins.append(length)
    sources.append((done, None))

    def source(position: int) -> tuple[int, int]:
        stretch = bisect_right(begins, position) - 1
        start, end = sources[stretch]
        if end is not None:
            return start, end
        return (at := start + position - begins[stretch]), at + 1

    yield "".join(parts), lambda start, end: locate(source(start)[0], source(max(start, end - 1))[1])


def _to_text(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _to_bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _unpack(data: bytes, start: int, unpacker: Callable) -> tuple[bytes, int]:
    """What the compressed data at ``start`` holds, and its end; nothing if it is damaged. It may be cut off."""
    parts, stream, at = [], unpacker(), start
    try:
        while at < len(data) and not stream.eof:
            parts.append(stream.decompress(data[at:at + FED_AT_ONCE]))
            at = min(at + FED_AT_ONCE, len(data))
        if not stream.eof and hasattr(stream, "flush"):
            parts.append(stream.flush())
    except (OSError, EOFError, zlib.error, lzma.LZMAError, ValueError):
        return b"", start
    return b"".join(parts), at - len(stream.unused_data)


def _unwrap_packed(text: str, locate: Locate) -> Iterator[tuple[str, Locate]]:
    """The text inside compressed data, wherever that begins."""
    data, done = _to_bytes(text), 0
    while found := PACKED.search(data, done):
        inner, end = _unpack(data, found.start(), UNPACKERS[found.lastindex or 0])
        done = max(end, found.start() + 1)
        if inner:
            first = len(_to_text(data[:found.start()]))
            last = first + len(_to_text(data[found.start():end]))
            yield _to_text(inner), lambda start, end, place=locate(first, last): place


def _unwrap_base64(text: str, locate: Locate) -> Iterator[tuple[str, Locate]]:
    """What each base64 run holds, decoded from each of its first four characters.

    That covers base64 that begins anywhere in the run, such as after a slash.
    Runs over several lines are also read line by line, as they may be several.
    """
    for found in BASE64_RUN.finditer(text):
        if found.end() - found.start() < LEAST_BASE64:
            continue
        lines = [range(*line.span()) for line in BASE64_LINE.finditer(text, *found.span())]
        for part in [lines] if len(lines) == 1 else [lines, *([line] for line in lines)]:
            places = part[0] if len(part) == 1 else [*chain.from_iterable(part)]
            if len(places) < LEAST_BASE64:
                continue
            run = "".join(text[line.start:line.stop] for line in part).rstrip("=").translate(URL_SAFE)
            for shift in range(4):
                whole = len(run) - ((len(run) - shift) % 4 == 1)  # a single last character holds no byte
                inner = _to_text(binascii.a2b_base64(run[shift:whole] + "=" * (-(whole - shift) % 4)))

                def place(start: int, end: int, places=places, shift=shift, inner=inner) -> tuple[int, int]:
                    first = len(_to_bytes(inner[:start]))
                    last = first + len(_to_bytes(inner[start:end]))
                    return locate(places[shift + first // 3 * 4], places[min(shift - (-last // 3) * 4, len(places)) - 1] + 1)

                yield inner, place


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """Spans of ``text`` as (kind, start, end, whether it stands there in plain)."""
    spans = {span: True for span in plain_spans(text)}
    work: list[tuple[str, Locate]] = [(text, lambda start, end: (start, end))]
    seen = {(text, 0, len(text))}
    while work:
        layer, locate = work.pop()
        if layer is not text:
            for kind, start, end in plain_spans(layer):
                spans.setdefault((kind, *locate(start, end)), False)
        children = [*_unwrap_base64(layer, locate)]
        if layer is not text:
            children += _unwrap_packed(layer, locate)
        if "%" in layer:
            children += _unescape(layer, URL_ESCAPE, _url_text, locate)
        if "\\" in layer or "&#" in layer:
            children += _unescape(layer, UNICODE_ESCAPE, _unicode_text, locate)
        for child, place in children:
            key = (child, *place(0, len(child))) if child else None
            if child and key not in seen:
                seen.add(key)
                work.append((child, place))
    return sorted(((*span, base) for span, base in spans.items()),
                  key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan_secrets(df: DataFrame, text: str, out: str = "secrets") -> DataFrame:
    """Add ``out``, the secrets of the whole text in order of their start.

    Positions are code points, the end exclusive. ``base`` marks spans that
    stand in the text as they are; the others were found inside an encoded
    layer. Null and empty texts have none.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(SPANS)
    def spans_of(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "base")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        return pa.array([[dict(zip(names, span)) for span in find_secrets(value.as_py() or "")] for value in texts], kind)

    return df.withColumn(out, spans_of(F.col(text)))
