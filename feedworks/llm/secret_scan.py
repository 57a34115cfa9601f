"""Search for credentials in texts, also inside nested encodings.

Every layer of a text is scanned. Lines with URL or Unicode escapes and base64 runs, compressed or not,
are unwrapped into further layers until nothing new turns up; a layer that was seen before at the same
place of the text is not entered again. Each finding in a decoded layer is mapped to the part of the text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import accumulate, chain, groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Signs that were escaped again and again: each round of decoding would take away a few characters only.
_PERCENT_AGAIN = re.compile(r"%(?:25){2,}")
_ESCAPE_AGAIN = re.compile(r"\\(?:u005[Cc]){2,}")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
LEAST_ENCODED = 16
#: Encoders break lines at this width or later, at 64 or 76 as a rule.
USUAL_WIDTH = 60
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_SEPARATOR = re.compile(r"[+/_-]")
#: Decompressed bytes that are scanned at a time, and characters that stay for the next piece.
PIECE, OVERLAP = 1 << 20, 1 << 12

Span = tuple[int, str, int]


@dataclass(frozen=True)
class Layer:
    """A decoded text, and for each of its characters the begin and end of its source in the original text."""

    text: str
    begins: list[int] | range
    ends: list[int] | range

    def part(self, begin: int, end: int) -> Layer:
        return Layer(self.text[begin:end], self.begins[begin:end], self.ends[begin:end])


def find(text: str) -> list[Span]:
    """Begin, kind and end of the credentials that stand openly in text; of each kind, none overlap."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str], width: int) -> Layer:
    """The layer with each match decoded; width source characters make one character where that is even."""
    parts, begins, ends, last = [], [], [], 0
    for m in pattern.finditer(layer.text):
        new = decode(m[0])
        parts += [layer.text[last : m.start()], new]
        begins += layer.begins[last : m.start()]
        ends += layer.ends[last : m.start()]
        if len(new) * width == len(m[0]):
            begins += layer.begins[m.start() : m.end() : width]
            ends += layer.ends[m.start() + width - 1 : m.end() : width]
        else:
            begins += [layer.begins[m.start()]] * len(new)
            ends += [layer.ends[m.end() - 1]] * len(new)
        last = m.end()
    return Layer("".join(parts) + layer.text[last:], begins + list(layer.begins[last:]), ends + list(layer.ends[last:]))


def _from_percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode(errors="replace")


def _from_escapes(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", errors="replace")


def _bytes(run: str) -> bytes:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _readable(char: str) -> bool:
    return char.isprintable() or char.isspace()


def _compressed(data: bytes) -> bool:
    """Whether data begins like gzip or zlib data."""
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0


def _inflated(data: bytes) -> Iterator[bytes]:
    """What gzip or zlib data holds, a piece at a time, as far as it is intact."""
    unpacker = zlib.decompressobj(wbits=47)
    with suppress(zlib.error):
        while piece := unpacker.decompress(data, PIECE):
            yield piece
            data = unpacker.unconsumed_tail


def _texts(data: bytes) -> Iterator[str]:
    """The text in data, decompressed if it is gzip or zlib data, up to where it is no printable text.

    A few bytes can hold gigabytes, so long texts come in pieces that overlap.
    """
    pieces = _inflated(data) if _compressed(data) else iter(())
    # Plain text can begin like a header.
    first = next(pieces, data)
    decoder, text = codecs.getincrementaldecoder("utf-8")(), ""
    with suppress(UnicodeDecodeError):
        for piece in chain([first], pieces):
            text = text[-OVERLAP:] + decoder.decode(piece)
            if not (text.isprintable() or all(map(_readable, text))):
                return
            # A text that ends within a character is none.
            if len(piece) < PIECE:
                decoder.decode(b"", True)
            yield text


def _from_base64(run: str) -> Iterator[str]:
    """The text in a base64 run; nothing if it holds no printable text."""
    with suppress(binascii.Error):
        yield from _texts(_bytes(run))


def _parts(run: str) -> Iterator[tuple[int, int, str]]:
    """Begin, end and text of the parts of a run, from one separator to another, that are base64 of their own.

    Where a part begins matters to its decoding only by the remainder of four, so the run is decoded four
    times at most, and each readable stretch gives the longest part in it.
    """
    run = run.rstrip("=")
    cuts = [m.start() for m in _SEPARATOR.finditer(run)]
    ends = [*cuts, len(run)]
    for shift in range(4):
        begins = [b for b in (0, *(c + 1 for c in cuts)) if b % 4 == shift and len(run) - b >= LEAST_ENCODED]
        if not begins:
            continue
        data = _bytes(run[shift : len(run) - ((len(run) - shift) % 4 == 1)])
        for begin in begins:
            at = (begin - shift) // 4 * 3
            if _compressed(data[at : at + 2]):
                yield from ((begin, len(run), text) for text in _texts(data[at:]))
        at = 0
        for readable, chars in groupby(data.decode(errors="surrogateescape"), _readable):
            last = at + len("".join(chars).encode(errors="surrogateescape"))
            first = bisect_left(begins, shift + -(-at // 3) * 4)
            end = ends[max(0, bisect_right(ends, shift + (4 * last + 3) // 3) - 1)]
            if readable and first < len(begins) and end - begins[first] >= LEAST_ENCODED:
                begin = begins[first]
                yield begin, end, data[(begin - shift) // 4 * 3 : (end - shift) * 3 // 4].decode(errors="ignore")
            at = last


def _joined(layer: Layer) -> Iterator[Layer]:
    """The texts of base64 that is broken into lines of one width, of which the last can be shorter.

    Each character comes from the lines that hold its bytes, or from all of them if the data was compressed.
    """
    for m in _WRAPPED.finditer(layer.text):
        lines, first = list(_LINE.finditer(layer.text, *m.span())), 0
        while first < len(lines):
            width, end = len(lines[first][0]), first + 1
            while end < len(lines) and len(lines[end][0]) == width:
                end += 1
            shorter = end < len(lines) and len(lines[end][0]) < width
            for stop in (end + 1, end) if shorter else (end,):
                block = lines[first:stop]
                run = "".join(line[0] for line in block)
                texts = _from_base64(run)
                if len(block) < 2 or not (first_text := next(texts, None)):
                    continue
                # Short lines that each hold a credential were encoded one by one; the line below them is no part of them.
                if width >= USUAL_WIDTH or not all(find(next(_from_base64(line[0]), "")) for line in lines[first:end]):
                    for text in chain([first_text], texts):
                        at = list(accumulate((len(c.encode()) for c in text), initial=0))
                        whole = at[-1] != len(run.rstrip("=")) * 3 // 4
                        begins = [block[0 if whole else a * 4 // 3 // width] for a in at[:-1]]
                        ends = [block[-1 if whole else ((b - 1) * 4 // 3 + 1) // width] for b in at[1:]]
                        yield Layer(text, [layer.begins[line.start()] for line in begins], [layer.ends[line.end() - 1] for line in ends])
                break
            first = end


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers right below this one."""
    for sign, pattern, decode, width, again in (("%", _PERCENT, _from_percent, 3, _PERCENT_AGAIN), ("\\u", _ESCAPE, _from_escapes, 6, _ESCAPE_AGAIN)):
        end = -1
        while (at := layer.text.find(sign, end + 1)) >= 0:
            begin = layer.text.rfind("\n", 0, at) + 1
            end = layer.text.find("\n", at)
            end = len(layer.text) if end < 0 else end
            if again.search(layer.text, at, end):
                yield _replaced(layer.part(begin, end), again, lambda run: run[0], width)
            elif pattern.search(layer.text, at, end):
                yield _replaced(layer.part(begin, end), pattern, decode, width)
    for m in _BASE64.finditer(layer.text):
        texts = _from_base64(m[0])
        first = next(texts, None)
        for begin, end, text in ((0, len(m[0]), t) for t in chain([first], texts)) if first else _parts(m[0]):
            yield Layer(text, [layer.begins[m.start() + begin]] * len(text), [layer.ends[m.start() + end - 1]] * len(text))
    yield from _joined(layer)


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """What stands openly in text, and that together with what its decoded layers hold."""
    base = find(text)
    known = lambda text, begin, end: (hashlib.blake2b(text.encode(errors="surrogatepass"), digest_size=16).digest(), begin, end)
    spans, seen = set(base), set()
    # Layers are made when their turn comes, so just those on the way to the present one are held.
    work = [unwrap(Layer(text, range(len(text)), range(1, len(text) + 1)))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (mark := known(layer.text, layer.begins[0], layer.ends[-1])) not in seen:
            seen.add(mark)
            spans.update((layer.begins[a], kind, layer.ends[b - 1]) for a, kind, b in find(layer.text))
            work.append(unwrap(layer))
    return base, in_order(spans)


def mask(text: str, spans: list[Span], sign: str) -> str:
    """text with every stretch that spans cover replaced by sign."""
    parts, last = [], 0
    for begin, _, end in spans:
        if begin >= last:
            parts += [text[last:begin], sign]
        last = max(last, end)
    return "".join(parts) + text[last:]


SPANS = "array<struct<kind: string, start: long, end: long>>"


def scan(text: Column, sign: str = "[SECRET]") -> Column:
    """Struct of base and spans (kind, start, end in code points) and masked, the text without them.

    base has what stands openly in the text, spans also what is encoded in it. A missing text has no
    findings and stays missing; masked is NULL as well where there is nothing to mask.
    """

    @F.pandas_udf(f"base {SPANS}, spans {SPANS}, masked string")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        listed = lambda spans: [{"kind": k, "start": a, "end": b} for a, k, b in spans]
        for batch in batches:
            rows = []
            for value in batch.tolist():
                base, spans = find_all(value or "")
                rows.append((listed(base), listed(spans), mask(value, spans, sign) if spans else None))
            yield pd.DataFrame(rows, columns=["base", "spans", "masked"])

    return scanned(text)
