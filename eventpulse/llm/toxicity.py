"""Toxicity scores by compression distance: toxic against ordinary zstandard dictionaries.

Text is compressed in windows of a few words, once with a dictionary trained on
ordinary text and once with one trained on toxic text.  A window that the
toxic dictionary shortens by more bytes holds toxic language; how many windows
pass which thresholds is calibrated to a probability on labelled documents.

Words are written as codes of equal length, so only whole words match and each
one saves the same.  Both dictionaries share an ordinary part, so that words of
both kinds of text cancel out; the rest of the toxic one is trained on those words of toxic texts
that are typical of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import text_slices
from eventpulse.session import cut_lineage

# Labelled documents used for fitting at most, and ordinary windows for the shared dictionary part.
TRAINING_ROWS = 20_000
TRAINING_WINDOWS = 20_000
WINDOW_WORDS = 16
CODE_BYTES = 8
ORDINARY_BYTES = 16_384
TOXIC_BYTES = 4_096
# Bytes by which the toxic dictionary must shorten a window for it to count; calibration weighs them.
THRESHOLDS = (2, 4, 6)
# A word is typical of toxic text if this share of toxic documents holds it, at
# least three of them, and if it is so many times rarer in ordinary ones.
TYPICAL_SHARE = 0.01
TYPICAL_RATIO = 5

# Runs of letters; scripts written without spaces count letter by letter.
WORD = re.compile(r"[^\W\d_฀-໿぀-ヿ㐀-鿿]+|[฀-໿぀-ヿ㐀-鿿]")
# Literals stay raw and matches need most of a code, so lengths change by whole words only.
_PARAMETERS = dict(compression_level=1, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
                   write_checksum=False, write_dict_id=False, strategy=zstd.STRATEGY_FAST, min_match=7,
                   target_length=1, window_log=17, hash_log=16, chain_log=14, search_log=1)


class ToxicityModel(NamedTuple):
    """Two dictionaries and the weights that turn window gains into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def word_codes(text: str) -> bytes:
    """The codes of all words of a text, one after the other; case makes no difference."""
    return b"".join(xxhash.xxh3_64_digest(w.encode("utf-8", "replace")) for w in WORD.findall(text.lower()))


def compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    """Compressed length of every window."""
    if not windows:
        return np.zeros(0, np.int64)
    parameters = zstd.ZstdCompressionParameters(**_PARAMETERS)
    shared = zstd.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstd.ZstdCompressor(dict_data=shared, compression_params=parameters)
    return np.array([len(c) for c in compressor.multi_compress_to_buffer(windows, threads=1)])


def gain_statistics(texts: list[str], ordinary: bytes, toxic: bytes) -> np.ndarray:
    """One row of statistics on the window gains of each whole text; zeros without words."""
    size = WINDOW_WORDS * CODE_BYTES
    codes = [word_codes(t or "") for t in texts]
    counts = np.array([-(-len(c) // size) for c in codes], np.int64)
    windows = [c[at:at + size] for c in codes for at in range(0, len(c), size)]
    gains = compressed_lengths(windows, ordinary) - compressed_lengths(windows, toxic)
    owner, n = np.repeat(np.arange(len(texts)), counts), len(texts)
    most = np.zeros(n)
    np.maximum.at(most, owner, gains)
    passed = [np.bincount(owner, gains >= t, n) for t in THRESHOLDS]
    number = np.maximum(counts, 1)
    return np.stack([*map(np.log1p, passed), *(p / number for p in passed), np.minimum(most, 20) / 4,
                     np.clip(np.bincount(owner, gains, n) / number, -3, 5), np.ones(n)], 1)


def fit_weights(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last column is the constant."""
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(ridge)
        weights = weights + np.linalg.solve(curve, rows.T @ (labels - p) - ridge * weights)
    return weights


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; few samples are used as they are."""
    if sum(map(len, samples)) <= size:
        return b"".join(samples)
    return zstd.train_dictionary(size, samples, k=3 * CODE_BYTES, d=CODE_BYTES, level=1).as_bytes()


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", use: Column | None = None, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents, chosen evenly by a hash of their id.

    ``use`` restricts the labels (for a held-out part).  Labels that are null
    or belong to no document are ignored; without labels of both kinds every
    text gets their share as its score, 0.5 without any.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"),
                           (use if use is not None else F.lit(True)).alias("_use"))
    chosen = (chosen.filter("_use and _id is not null and _label is not null").drop("_use").distinct()
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_rows))
    # The sample is bounded, so it is sent to the documents and no other text is read twice.
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
    sample = cut_lineage(sample.select(F.col("_label").alias("label"), "text"), "labelled-texts")

    def cut_windows(batches: Iterator[pa.RecordBatch], only: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            for text in rows.column("text").to_pylist():
                words = np.frombuffer(word_codes(text or ""), "<i8")
                kept = words if only is None else words[np.isin(words, only)]
                parts = [kept[at:at + WINDOW_WORDS].tobytes() for at in range(0, len(kept), WINDOW_WORDS)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["codes"])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            for label, text in zip(rows.column("label").to_pylist(), rows.column("text").to_pylist()):
                words = np.unique(np.frombuffer(word_codes(text or ""), "<i8"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(words), label)), pa.array(words)], ["label", "word"])

    kinds = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic_docs, ordinary_docs = kinds.get(1.0, 0), kinds.get(0.0, 0)
    share = toxic_docs / (toxic_docs + ordinary_docs) if kinds else 0.5
    if not toxic_docs or not ordinary_docs:
        constant = np.zeros(2 * len(THRESHOLDS) + 3)
        constant[-1] = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return ToxicityModel(b"", b"", constant)

    # Each typical word stands in a fixed share of the toxic documents, so their number is bounded.
    typical = (sample.mapInArrow(distinct_words, "label double, word long").groupBy("word")
               .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
               .filter((F.col("toxic") >= max(3, TYPICAL_SHARE * toxic_docs))
                       & (F.col("toxic") / toxic_docs >= TYPICAL_RATIO * (F.col("ordinary") + 1) / ordinary_docs)))
    telling = np.array([r.word for r in typical.select("word").collect()], np.int64)

    def training_windows(label: int, only: np.ndarray | None = None) -> list[bytes]:
        rows = sample.filter(F.col("label") == label).mapInArrow(partial(cut_windows, only=only), "codes binary")
        return [bytes(r.codes) for r in rows.orderBy(F.xxhash64("codes"), "codes").limit(TRAINING_WINDOWS).collect()]

    base = train_dictionary(training_windows(0), ORDINARY_BYTES)
    added = train_dictionary(training_windows(1, telling), TOXIC_BYTES)
    model = ToxicityModel(base, base + added, np.zeros(0))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found = gain_statistics(rows.column("text").to_pylist(), *model[:2])
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.array(list(found), pa.list_(pa.float64()))], ["label", "found"])

    got = sample.mapInArrow(measured, "label double, found array<double>").toPandas()
    rows = np.array(got["found"].tolist(), float)
    return model._replace(weights=fit_weights(rows, got["label"].to_numpy(float)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null texts and texts without words get a score, too."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        rows = [gain_statistics(part.column("text").to_pylist(), *model[:2]) for part in text_slices([batch], "text")]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(rows) @ model.weights, -30, 30))))

    return score(text)
