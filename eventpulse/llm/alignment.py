"""Alignment of two tokenizers over a corpus, by inverted bitmaps of token pairs.

A token of the first tokenizer and one of the second are linked where both end
at the same byte of a text.  For every pair of ids that is linked, a compressed
bitmap marks the documents that hold the pair; further bitmaps, one for each
binary digit, hold how often they do beyond the first time.  Counting bits
gives the documents and the links of a pair in the whole corpus, and reading
the bitmaps backwards brings these counts to the documents again.

Bitmaps cover blocks of documents.  A block is what one task reads until it is
full, and the bitmaps of its parts are merged before they leave the task, so
neither a frequent pair nor a long document makes a large row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import text_slices
from eventpulse.llm.byte_bpe import encode_text, load_encoding, token_bytes
from eventpulse.session import cut_lineage

# A block is full at either limit; positions in it take two bytes.
BLOCK_DOCS = 65_536
BLOCK_LINKS = 4_000_000
# From so many documents on, a bit for each is smaller than a list of positions.
DENSE_DOCS = BLOCK_DOCS // 16
# Long texts are cut before a word for the piece tokenizer, whose pieces never hold a word's end and the next blank.
PIECE_CHARS = 100_000
BLANK = re.compile(r"(?<=\S) (?=\S)")
BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class PieceTokenizer:
    """A sentencepiece model with the bytes of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes.fromhex(m[1]) if (m := BYTE.fullmatch(p)) else p.replace("▁", " ").encode()
                      for p in pieces]

    def encode(self, text: str, chunk: int = PIECE_CHARS) -> list[int]:
        """Ids of the text with a blank in front, which the model adds; equal to encoding it whole."""
        ids, at = [], 0
        while len(text) - at > chunk and (cut := BLANK.search(text, at + chunk)):
            ids += self.model.encode(text[at:cut.start()])
            at = cut.end()
        return ids + self.model.encode(text[at:])


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


@lru_cache(maxsize=2)
def id_texts(size: int) -> np.ndarray:
    """Ids in decimal, followed by what stands after them: ``,`` or ``|`` or ``;``."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)


def aligned_ends(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the tokens that end at the same byte."""
    _, at_a, at_b = np.intersect1d(a_sizes[a].cumsum(), b_sizes[b].cumsum(), assume_unique=True, return_indices=True)
    return at_a, at_b


def groups_text(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, size: int) -> str:
    """Groups of ids below ``size`` between common ends, as ``a1,a2|b1;a3|b2,b3``."""
    names = id_texts(size)
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[at_a], marks_b[at_b] = 1, 2
    # Every group has its ids of `a` first; so an id moves behind those of the other side that precede it.
    group_a = np.searchsorted(at_a, np.arange(len(a)))
    group_b = np.searchsorted(at_b, np.arange(len(b)))
    before_a = np.concatenate([[0], at_b + 1])[group_a]
    before_b = (at_a + 1)[group_b]
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + before_a] = names[marks_a * size + a]
    out[np.arange(len(b)) + before_b] = names[marks_b * size + b]
    return "".join(out.tolist())[:-1]


def pair_bitmaps(pairs: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, int, bytes | None, bytes | None]]:
    """``(pair, plane, sparse, dense)`` of one block, from the links' pair ids and document positions.

    Plane -1 has the documents that hold the pair, plane ``k`` those whose
    further links have the binary digit ``2 ** k``.  A bitmap is a list of
    positions or, with many documents, the bits themselves.
    """
    held, times = np.unique(pairs.astype(np.int64) * BLOCK_DOCS + docs, return_counts=True)
    planes = [(-1, held)]
    further = times - 1
    planes += [(k, held[further >> k & 1 == 1]) for k in range(int(further.max(initial=0)).bit_length())]
    for plane, own in planes:
        pair, places = own // BLOCK_DOCS, (own % BLOCK_DOCS).astype("<u2")
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        for name, at, end in zip(pair[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(pair)]):
            if end - at < DENSE_DOCS:
                yield name, plane, places[at:end].tobytes(), None
            else:
                bits = np.zeros(BLOCK_DOCS, bool)
                bits[places[at:end]] = True
                yield name, plane, None, np.packbits(bits).tobytes()


def bitmap_places(sparse: bytes | None, dense: bytes | None) -> np.ndarray:
    """Positions of the documents in a bitmap."""
    if sparse is not None:
        return np.frombuffer(sparse, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(dense, np.uint8)))


def align_tokenizers(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE tokenizer, A, with a sentencepiece one, B.

    Returns two tables.  The first has a row for every pair of linked ids:
    ``(a, b, n_docs, n_links, best)``, ``best`` marking the pairs with the most
    links of their B id, ties included.  The second has a row for every input
    row: ``(id_col, n_a, n_b, n_groups, n_links, groups_sha256, n_best,
    count_sum)``, the last two being the links by a best pair and the sum of
    ``n_links`` of the pairs over all links.

    Both tokenizers read the text with a blank in front, special tokens as
    plain text.  Null and empty texts and those that a tokenizer does not
    return exactly have no tokens: zeros and an empty digest.  Repeated rows
    count as often as they occur, and rows without an id like any other.
    """
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("place", T.IntegerType()), docs.schema[id_col],
        *(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")),
        T.StructField("groups_sha256", T.StringType()), T.StructField("pair", T.LongType()),
        T.StructField("plane", T.IntegerType()), T.StructField("sparse", T.BinaryType()),
        T.StructField("dense", T.BinaryType())])
    types = dict(block=pa.int64(), place=pa.int32(), n_a=pa.int64(), n_b=pa.int64(), n_groups=pa.int64(),
                 n_links=pa.int64(), groups_sha256=pa.string(), pair=pa.int64(), plane=pa.int32(),
                 sparse=pa.binary(), dense=pa.binary())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pieces = load_encoding(ranks_path), load_pieces(pieces_path)
        a_bytes, b_bytes = token_bytes(ranks_path), pieces.bytes
        a_sizes, b_sizes = (np.array([len(t) for t in side]) for side in (a_bytes, b_bytes))
        size = max(len(a_bytes), len(b_bytes))
        block, place, held = TaskContext.get().partitionId() << 32, 0, 0
        pairs: list[np.ndarray] = []
        places: list[np.ndarray] = []

        def batch(names: tuple[str, ...], rows: list[tuple], ids: pa.Array) -> pa.RecordBatch:
            columns = {"block": [block] * len(rows), **dict(zip(names, zip(*rows)))}
            return pa.RecordBatch.from_arrays(
                [ids if c == id_col else pa.array(columns[c], types[c]) if c in columns else pa.nulls(len(rows), types[c])
                 for c in schema.names], schema.names)

        def bitmaps() -> Iterator[pa.RecordBatch]:
            found = list(pair_bitmaps(np.concatenate(pairs), np.concatenate(places))) if pairs else []
            for at in range(0, len(found), 100_000):
                part = found[at:at + 100_000]
                yield batch(("pair", "plane", "sparse", "dense"), part, pa.nulls(len(part), id_type))

        for rows in text_slices(batches, text_col):
            id_type = rows.schema.field(id_col).type
            for start in range(0, rows.num_rows, 1_024):
                part = rows.slice(start, 1_024)
                if place + part.num_rows > BLOCK_DOCS or held > BLOCK_LINKS:
                    yield from bitmaps()
                    pairs, places = [], []
                    block, place, held = block + 1, 0, 0
                out = []
                for i, text in enumerate(part.column(text_col).to_pylist()):
                    whole = (" " + (text or "")).encode("utf-8", "replace")
                    a = encode_text(" " + text, encoding) if text else []
                    b = pieces.encode(text) if text else []
                    if not text or b"".join(map(b_bytes.__getitem__, b)) != whole or (
                            b"".join(map(a_bytes.__getitem__, a)) != whole):
                        out.append((place + i, 0, 0, 0, 0, ""))
                        continue
                    a, b = np.array(a), np.array(b)
                    at_a, at_b = aligned_ends(a, b, a_sizes, b_sizes)
                    pairs.append(a[at_a] * len(b_bytes) + b[at_b])
                    places.append(np.full(len(at_a), place + i))
                    held += len(at_a)
                    digest = hashlib.sha256(groups_text(a, b, at_a, at_b, size).encode()).hexdigest()
                    out.append((place + i, len(a), len(b), len(at_a), len(at_a), digest))
                yield batch(("place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), out, part.column(id_col))
                place += len(out)
        yield from bitmaps()

    stored = cut_lineage(docs.select(id_col, text_col).mapInArrow(index, schema), "token-pairs")
    postings = stored.filter("pair is not null").select("block", "pair", "plane", "sparse", "dense")
    bits = F.coalesce(F.length("sparse") / 2, F.bitmap_count("dense")).cast("long")
    pieces = load_pieces(pieces_path).model.get_piece_size()
    scores = postings.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") < 0, bits).otherwise(0)).alias("n_docs"),
        F.sum(F.expr("shiftleft(1L, greatest(plane, 0))") * bits).alias("n_links"))
    scores = scores.withColumns({"a": F.expr(f"cast(pair div {pieces} as int)"), "b": (F.col("pair") % pieces).cast("int")})
    most = F.max("n_links").over(Window.partitionBy("b"))
    scores = cut_lineage(scores.withColumn("best", F.col("n_links") == most), "pair-counts")

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((2, BLOCK_DOCS), np.int64)
        for plane, sparse, dense, count, best in part[["plane", "sparse", "dense", "n_links", "best"]].itertuples(index=False):
            at, times = bitmap_places(sparse, dense), 1 << max(plane, 0)
            total[0, at] += times * best
            total[1, at] += times * count
        places = np.flatnonzero(total[1])
        return pd.DataFrame({"block": part["block"].iloc[0], "place": places, "n_best": total[0, places],
                             "count_sum": total[1, places]})

    returned = postings.join(scores.select("pair", "n_links", "best"), "pair").groupBy("block").applyInPandas(
        gather, "block long, place int, n_best long, count_sum long")
    texts = stored.filter("place is not null").drop("pair", "plane", "sparse", "dense")
    aligned = texts.join(returned, ["block", "place"], "left").drop("block", "place").fillna(0, ["n_best", "count_sum"])
    return scores.select("a", "b", "n_docs", "n_links", "best"), aligned

