"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into overlapping chunks that are pre-tokenised independently, in
parallel.  Two neighbouring chunks disagree at first, since the later one may
start inside a pre-token, but they resynchronise at the first boundary both
report inside their overlap; from there on every boundary is the same.  The
text is cut at those boundaries and each piece is encoded by itself, which
gives exactly the ids of encoding the text in one go.  Where an overlap holds
no common boundary (a very long word) the earlier chunk is carried on, so the
result never depends on the chunk size.

Decoding concatenates the raw bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventpulse.llm.batches import text_slices

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
# Boundaries this close to the cut end of a chunk may move once the text goes
# on: a contraction or a run of white space can be cut in two.
EDGE_CHARS = 4
# The encoder's own splitter fails on runs of white space above a million characters.
LONG_BLANK = regex.compile(r"\s{100000,}")


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (one base64 token and its id per line), once per process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def token_bytes(ranks_path: str) -> list[bytes]:
    """Raw bytes by token id."""
    encoding = load_encoding(ranks_path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def piece_starts(text: str, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS, pool: ThreadPoolExecutor | None = None) -> list[int]:
    """Positions at which ``text`` can be cut without changing its pre-tokens, 0 first.

    A cut never follows white space, because the pattern looks past white space
    to decide where it ends.
    """
    n = len(text)
    split = regex.compile(pattern)

    def ends(start: int, stop: int) -> list[int]:
        found = [m.end() for m in split.finditer(text, start, stop, concurrent=True)]
        return found if stop == n else [e for e in found if e <= stop - EDGE_CHARS]

    windows = [(at, min(n, at + chunk + overlap)) for at in range(0, n, chunk)]
    found = list((pool.map if pool else map)(ends, *zip(*windows))) if windows else []
    starts, true = [0], found[0] if found else []
    for (start, stop), own in zip(windows[1:], found[1:]):
        tail = {e for e in true if e > start}
        cut = next((e for e in own if e in tail and e < n and not text[e - 1].isspace()), None)
        if cut is None:
            true = true + ends(true[-1] if true else starts[-1], stop)
        else:
            starts.append(cut)
            true = [e for e in own if e >= cut]
    return starts


def plain_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Ids of a text whose white-space runs may have any length.

    A long run is one pre-token, except that its last character goes with what
    follows; so it can be encoded apart from the rest.
    """
    ids, at = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:]) if at else encoding.encode_ordinary(text)


def encode_text(text: str, encoding: tiktoken.Encoding, pattern: str = SPLIT_PATTERN,
                chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
                pool: ThreadPoolExecutor | None = None) -> list[int]:
    """Ids of one text; equal to encoding it whole."""
    if len(text) <= chunk:
        return plain_ids(text, encoding)
    starts = piece_starts(text, pattern, chunk, overlap, pool)
    pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
    return [i for ids in (pool.map if pool else map)(partial(plain_ids, encoding=encoding), pieces) for i in ids]


def encode_texts(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS, threads: int = 2) -> DataFrame:
    """Encode every text: one row ``(id_col, ids array<int>)`` per input row.

    Null and empty texts have no ids.  Repeated rows and null ids pass through
    as rows of their own; other columns are not read.  ``ranks_path`` must be
    readable on every executor.
    """
    schema = T.StructType([df.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path, pattern)
        with ThreadPoolExecutor(threads) as pool:
            for rows in text_slices(batches, text_col):
                ids = [np.asarray(encode_text(t or "", encoding, pattern, chunk, overlap, pool), np.int32)
                       for t in rows.column(text_col).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([rows.column(id_col), lists], [id_col, "ids"])

    return df.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the raw bytes that the ids stand for; null ids give null."""
    schema = T.StructType([*(f for f in df.schema.fields if f.name != out_col),
                           T.StructField(out_col, T.BinaryType())])
    kept = [f.name for f in schema.fields[:-1]]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = token_bytes(ranks_path).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                out = [b"".join(map(lookup, ids.values.tolist())) if ids.is_valid else None
                       for ids in rows.column(ids_col)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(out, pa.binary())], [*kept, out_col])

    return df.mapInArrow(decode, schema)
