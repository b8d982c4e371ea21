"""Secret scans through nested encodings.

Three kinds of secret are searched: assignments of a password-like name,
access keys, and long hexadecimal strings.  A text may also hide them in URL
escapes, Unicode escapes, base64 (in one line or several) or compressed data,
nested in any order.  Each
text is therefore the first layer on a worklist: a layer is scanned, whatever
decodes in it becomes a new layer, and layers already seen at the same place are
skipped, until nothing is left to unwrap.  Every decoded character remembers which characters
of the original text it came from, so a find in any layer is reported as a
span of the original.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import text_slices

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ASSIGN_CHARS = 6
# Runs are matched greedily, so asking for the least length gives the same
# matches as taking whole runs and dropping the short ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPES = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|((?:\\u[0-9A-Fa-f]{4})+)")
BASE64_CHARS = 16
BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{{BASE64_CHARS},}}")
# Runs that only single line breaks, with or without indentation, part.
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++")
URL_SAFE = str.maketrans("-_", "+/")
# Compressed data is unpacked and scanned in blocks of this size; each block
# starts with the end of the one before, so no secret falls between two.
BLOCK_BYTES = 8_000_000
BLOCK_OVERLAP = 4_096
# Whole groups of four characters.
PIECE_CHARS = 16_384

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType(), False), T.StructField("start", T.LongType(), False),
    T.StructField("end", T.LongType(), False), T.StructField("encoded", T.BooleanType(), False)]), False)


class Layer(NamedTuple):
    """A text and, by character, where it starts and ends in the original (None: as it stands)."""

    text: str
    starts: np.ndarray | None
    ends: np.ndarray | None

    def original(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])


def plain_finds(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the secrets that stand in ``text`` unencoded."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _units(pattern: str, run: str, at: int) -> tuple[str, list[int], list[int]]:
    """Decode a run of escapes that begins at ``at``; start and end by decoded character."""
    if pattern == "%":
        text = bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
        width, sizes = 3, [len(c.encode("utf-8")) if c != "�" else 1 for c in text]
    else:
        units = bytes.fromhex(run.replace("\\u", ""))
        text = units.decode("utf-16-be", "replace")
        width, sizes = 6, [2 if ord(c) > 0xFFFF else 1 for c in text]
    stops = at + width * np.cumsum(sizes)
    return text, [at, *stops[:-1].tolist()], np.minimum(stops, at + len(run)).tolist()


def unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole layer with its URL and Unicode escapes resolved, if it has any."""
    text, starts, ends, at = [], [], [], 0
    if "%" not in layer.text and "\\u" not in layer.text:
        return
    for m in ESCAPES.finditer(layer.text):
        plain = np.arange(at, m.start())
        decoded, first, last = _units("%" if m[1] else "u", m[0], m.start())
        text += [layer.text[at:m.start()], decoded]
        starts += [plain, first]
        ends += [plain + 1, last]
        at = m.end()
    if text:
        plain = np.arange(at, len(layer.text))
        start = np.concatenate([*starts, plain]).astype(np.int64)
        end = np.concatenate([*ends, plain + 1]).astype(np.int64)
        if layer.starts is not None:
            start, end = layer.starts[start], layer.ends[end - 1]
        yield Layer("".join([*text, layer.text[at:]]), start, end)


def is_packed(data: bytes) -> bool:
    """Whether data begins like gzip or zlib data."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0)


def _inflated(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Unpack compressed data that comes in blocks, up to its end or first fault."""
    reader = zlib.decompressobj(wbits=47)
    try:
        for data in blocks:
            while data and not reader.eof:
                block = reader.decompress(data, BLOCK_BYTES)
                data = reader.unconsumed_tail
                if block:
                    yield block
            if reader.eof:
                return
        if block := reader.flush():
            yield block
    except zlib.error:
        return


def unpacked(data: bytes) -> Iterator[bytes]:
    """Blocks of gzip or zlib data, then of what is packed in it, and so on; nothing for other bytes."""
    # Data can be made that unpacks to itself, so known beginnings end the search.
    depth, begin, known = 0, data, set()
    while is_packed(begin) and begin not in known:
        known.add(begin)
        depth += 1
        blocks = iter([data])
        for _ in range(depth):
            blocks = _inflated(blocks)
        begin = tail = b""
        for block in blocks:
            begin = begin or block
            yield tail + block
            tail = block[-BLOCK_OVERLAP:]


def _base64_bytes(run: str) -> bytes:
    run = run[:len(run) - (len(run) % 4 == 1)].translate(URL_SAFE)
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _unpacked_layers(data: bytes, start: int, end: int) -> Iterator[Layer]:
    for block in unpacked(data):
        text = block.decode("utf-8", "replace")
        # One number each, however long the text is.
        yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)))


def decoded_base64(layer: Layer) -> Iterator[Layer]:
    """Every base64 run of the layer that holds readable text or compressed data."""
    for m in BASE64.finditer(layer.text):
        data, packed = _base64_bytes(m[0]), False
        for inner in _unpacked_layers(data, *layer.original(m.start(), m.end())):
            packed = True
            yield inner
        if packed:
            continue
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if all(c.isprintable() or c.isspace() for c in text):
            stops = np.cumsum([len(c.encode("utf-8")) for c in text])
            first = m.start() + np.concatenate([[0], stops[:-1]]) * 4 // 3
            last = np.minimum(m.start() + -(-stops * 4 // 3), m.end())
            if layer.starts is not None:
                first, last = layer.starts[first], layer.ends[last - 1]
            yield Layer(text, first, last)


def _packed_chars(run: str, at: int) -> int:
    """Length of the base64 characters from ``at`` on that hold compressed data, up to its end or first fault."""
    reader = zlib.decompressobj(wbits=47)
    for begin in range(at, len(run), PIECE_CHARS):
        piece = data = _base64_bytes(run[begin:begin + PIECE_CHARS])
        try:
            while data and not reader.eof:
                reader.decompress(data, BLOCK_BYTES)
                data = reader.unconsumed_tail
        except zlib.error:
            return min(begin + PIECE_CHARS, len(run)) - at
        if reader.eof:
            used = len(piece) - len(reader.unused_data)
            return begin - at - (-used * 4 // 3)
    return len(run) - at


def decoded_base64_lines(layer: Layer) -> Iterator[Layer]:
    """What base64 broken into lines holds.

    Words before and after it may look like more of its lines.  Decoding
    therefore begins at every line that groups the characters differently, and
    compressed data is looked for at every line.  Bytes are read as Latin-1:
    secrets are ASCII, and what surrounds them need not be text.
    """
    for m in BASE64_LINES.finditer(layer.text) if "\n" in layer.text else ():
        lines = m[0].split()
        if max(map(len, lines)) < BASE64_CHARS:
            continue
        run = "".join(lines)
        first = m.start() + np.flatnonzero(np.frombuffer(m[0].encode("ascii"), np.uint8) > ord(" "))
        last = first + 1
        if layer.starts is not None:
            first, last = layer.starts[first], layer.ends[first]
        begins = np.cumsum([0, *map(len, lines[:-1])]).tolist()
        for at in {begin % 4: begin for begin in reversed(begins)}.values():
            data = _base64_bytes(run[at:])
            places = np.arange(len(data) + 1) * 4
            yield Layer(data.decode("latin-1"), first[at + places[:-1] // 3], last[at - (-places[1:] // 3) - 1])
        for at in begins:
            if is_packed(_base64_bytes(run[at:at + 4])):
                end = at + _packed_chars(run, at)
                yield from _unpacked_layers(_base64_bytes(run[at:end]), int(first[at]), int(last[end - 1]))


def decoded(layer: Layer) -> Iterator[Layer]:
    """Every layer that decodes directly from this one, made one at a time."""
    return chain(unescaped(layer), decoded_base64(layer), decoded_base64_lines(layer))


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Sorted ``(start, kind number, end, encoded)`` of all secrets of a text, each span once.

    The worklist holds one unfinished layer per depth of nesting, so a small
    text that unpacks to a very large one takes no more memory than a few blocks.
    """
    found, hidden = {(*x, False) for x in plain_finds(text)}, {}
    # Equal text may be encoded at several places, and each is a find.
    work, seen = [decoded(Layer(text, None, None))], {(_digest(text), 0, len(text))}
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        place = inner.text and (_digest(inner.text), *inner.original(0, len(inner.text)))
        if not place or place in seen:
            continue
        seen.add(place)
        work.append(decoded(inner))
        for at, kind, stop in plain_finds(inner.text):
            start, end = inner.original(at, stop)
            # A line by itself may hold only the beginning of a secret.
            hidden[start, kind] = max(end, hidden.get((start, kind), 0))
    found |= {(start, kind, end, True) for (start, kind), end in hidden.items() if (start, kind, end, False) not in found}
    return sorted(found)


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, spans)`` per input row.

    ``spans`` lists kind, start and end (code points, end exclusive) by start,
    then kind; ``encoded`` marks those found only after decoding.  Null and
    empty texts have none; repeated rows each keep a row.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("spans", SPANS, False)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text_col):
            found = [find_spans(t) if t else [] for t in rows.column(text_col).to_pylist()]
            flat = [x for spans in found for x in spans]
            values = pa.StructArray.from_arrays(
                [pa.array([KINDS[x[1]] for x in flat], pa.string()), pa.array([x[0] for x in flat], pa.int64()),
                 pa.array([x[2] for x in flat], pa.int64()), pa.array([x[3] for x in flat], pa.bool_())],
                fields=[pa.field("kind", pa.string(), False), pa.field("start", pa.int64(), False),
                        pa.field("end", pa.int64(), False), pa.field("encoded", pa.bool_(), False)])
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_col), pa.ListArray.from_arrays(offsets, values)], [id_col, "spans"])

    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, mask: str) -> str:
    """The text with every secret, and every run that encodes one, replaced by ``mask``."""
    out, at = [], 0
    for start, _, end, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace all secrets in ``text_col``; rows, their order and other columns stay as they are."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text_col):
            texts = [redacted(t, mask) if t else t for t in rows.column(text_col).to_pylist()]
            yield rows.set_column(rows.schema.get_field_index(text_col), text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(redact, docs.schema)
