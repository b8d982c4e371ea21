"""Best-fit packing of tokenised documents into training sequences.

Each document becomes its token ids and an end id.  Documents longer than a
sequence are cut into sequence-long pieces, of which the first may be shorter.
Pieces are placed online: every task keeps a fixed number of open sequences in
a bitset keyed by free space, puts a piece where it leaves the least room, and
closes the fullest sequence when there are too many.  Only lengths decide, so
the shuffle can carry narrow rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import text_slices
from eventpulse.llm.byte_bpe import encode_text, load_encoding

SEQUENCE_TOKENS = 1_024
OPEN_SEQUENCES = 4_096


def piece_lengths(total: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document with ``total`` ids; a shorter one comes first."""
    first = total % longest
    return ([first] if first else []) + [longest] * (total // longest)


def tokenize_pieces(docs: DataFrame, ranks_path: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text", longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids into pieces: ``(id_col, piece, start, length, ids)``.

    ``start`` counts the document's ids before the piece; ``ids`` holds them as
    little-endian unsigned 32-bit numbers.  Null and empty texts consist of the
    end id alone.  Repeated rows are packed as often as they occur.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for rows in text_slices(batches, text_col):
            owner, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(rows.column(text_col).to_pylist()):
                own = np.array([*encode_text(text or "", encoding), end_id], "<u4")
                at = 0
                for k, n in enumerate(piece_lengths(len(own), longest)):
                    owner.append(row)
                    piece.append(k)
                    start.append(at)
                    length.append(n)
                    ids.append(own[at:at + n].tobytes())
                    at += n
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_col).take(pa.array(owner, pa.int32())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                schema.names)

    return docs.select(id_col, text_col).mapInArrow(tokenize, schema)


class OpenSequences:
    """A bounded set of sequences that still have room.

    Bit ``f`` of the bitset is set while some open sequence has ``f`` free
    tokens, so the best fit is the lowest set bit at or above a piece's length
    and the fullest sequence is the lowest set bit of all.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count, self.made, self.bits = size, most, 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        held = self.by_free[free]
        sequence = held.pop()
        if not held:
            self.bits ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into a sequence; returns the sequence and the offset in it."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.size - free


def assign_sequences(pieces: DataFrame, id_col: str = "doc_id", longest: int = SEQUENCE_TOKENS,
                     open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``longest`` tokens.

    Pieces are dealt out evenly by hash and each task packs its own share in a
    fixed order, so a task that runs again after a lost executor places them
    alike.  The rest of the columns are carried along.
    """
    kept = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    schema = T.StructType([*kept, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    names = [f.name for f in kept]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = OpenSequences(longest, open_sequences)
        for batch in batches:
            part = batch.column("_part")[0].as_py() << 40 if batch.num_rows else 0
            # Long pieces of a batch go first, so that short ones fill the gaps.
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            placed = np.empty((len(lengths), 2), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                placed[i] = held.place(int(lengths[i]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(placed[:, 0] + part), pa.array(placed[:, 1])],
                schema.names)

    order = F.xxhash64(F.col(id_col), F.col("piece"))
    return (pieces.select(*names).withColumn("_order", order).repartition("_order")
            .sortWithinPartitions("_order", id_col, "piece").drop("_order")
            .withColumn("_part", F.spark_partition_id().cast("long")).mapInArrow(pack, schema))
