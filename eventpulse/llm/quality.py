"""A quality classifier: histogram gradient-boosted trees over document statistics.

The statistics are character-class shares and repetition measures, so a score
depends on the text alone.  Trees are grown on binned values of a bounded
sample of labelled documents and flattened into arrays, which numpy walks for
a whole batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import text_slices

# Labelled documents used for fitting at most; their statistics (a few hundred
# bytes each) are the only rows brought to the driver.
TRAINING_ROWS = 20_000

LOWER, UPPER, DIGIT, BLANK, BREAK, STOP, BANG, SYMBOL, OTHER = range(9)
FEATURES = ("log_chars", "log_words", "chars_per_word", "lower", "upper", "digit", "blank", "break", "stop",
            "bang", "symbol", "other", "upper_after_upper", "symbol_after_symbol", "letters_then_symbol",
            "distinct_words", "distinct_lines", "words_per_line", "longest_word", "worst_part_symbol",
            "worst_part_upper", "worst_part_bang")
PARTS = 8


def _classes() -> np.ndarray:
    """Class of every code point of the basic plane."""
    table = np.full(0x10000, OTHER, np.int8)
    for code in range(0x10000):
        c = chr(code)
        if c.isalpha():
            table[code] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            table[code] = DIGIT
        elif c in "\r\n":
            table[code] = BREAK
        elif c.isspace():
            table[code] = BLANK
    for kind, chars in ((STOP, ".,;:?'\"()-"), (BANG, "!"), (SYMBOL, "#$%&*+/<=>@[\\]^_`{|}~")):
        table[[ord(c) for c in chars]] = kind
    return table


_TABLE: list[np.ndarray] = []


def text_statistics(text: str) -> list[float]:
    """The values of ``FEATURES`` for one whole text; an empty text has zeros."""
    if not text:
        return [0.0] * len(FEATURES)
    if not _TABLE:
        _TABLE.append(_classes())
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kinds = _TABLE[0][np.minimum(codes, 0xFFFF)]
    n = len(kinds)
    shares = np.bincount(kinds, minlength=9) / n
    pairs = np.bincount(kinds[:-1].astype(np.int16) * 9 + kinds[1:], minlength=81) / n
    words, lines = text.split(), text.splitlines()
    # Junk may fill only one stretch of a text: the worst of a few equal parts shows it.
    edges = np.linspace(0, n, PARTS + 1).astype(int)[:-1] if n >= 40 * PARTS else np.array([0])
    worst = [np.add.reduceat(kinds == kind, edges, dtype=np.int64).max() * len(edges) / n
             for kind in (SYMBOL, UPPER, BANG)]
    return [np.log1p(n), np.log1p(len(words)), n / max(len(words), 1), *shares,
            pairs[UPPER * 9 + UPPER], pairs[SYMBOL * 9 + SYMBOL],
            pairs[LOWER * 9 + SYMBOL] + pairs[UPPER * 9 + SYMBOL] + pairs[STOP * 9 + SYMBOL],
            len(set(words)) / max(len(words), 1), len(set(lines)) / max(len(lines), 1),
            len(words) / max(len(lines), 1), max(map(len, words), default=0), *worst]


class Trees(NamedTuple):
    """Flattened trees: node arrays of shape (trees, nodes); a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 by row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, left, right, value in zip(*self[:5]):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = np.where(rows[every, feature[node]] <= threshold[node], left[node], right[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1,
              bins: int = 64, least_rows: int = 5, penalty: float = 1.0) -> Trees:
    """Boost trees on logistic loss; splits are searched in histograms of gradients."""
    n, width = rows.shape
    if not n:
        return Trees(*(np.zeros((0, 1), np.int64) for _ in range(5)), base=0.0, depth=depth)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)], 1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    total, out = np.full(n, base), []
    flat = binned + np.arange(width) * bins
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, curve = labels - p, p * (1 - p)
        nodes, work, step = [], [(np.arange(n), 0)], np.zeros(n)
        nodes.append([0, np.inf, 0, 0, 0.0])
        places = [0]
        while work:
            own, level = work.pop()
            at = places.pop()
            g, h = grad[own].sum(), curve[own].sum()
            best = None
            if level < depth and len(own) >= 2 * least_rows:
                keys = flat[own].ravel()
                sums = [np.bincount(keys, np.repeat(w, width), width * bins).reshape(width, bins).cumsum(1)
                        for w in (grad[own], curve[own], np.ones(len(own)))]
                gl, hl, nl = sums
                gain = gl**2 / (hl + penalty) + (g - gl)**2 / (h - hl + penalty) - g**2 / (h + penalty)
                gain[(nl < least_rows) | (len(own) - nl < least_rows)] = 0
                f, b = np.unravel_index(gain.argmax(), gain.shape)
                best = (f, b) if gain[f, b] > 1e-6 else None
            if best is None:
                nodes[at][2:] = [at, at, rate * g / (h + penalty)]
                step[own] = nodes[at][4]
                continue
            f, b = best
            low = binned[own, f] <= b
            nodes[at][:4] = [f, cuts[f][b], len(nodes), len(nodes) + 1]
            for part in (own[low], own[~low]):
                places.append(len(nodes))
                nodes.append([0, np.inf, 0, 0, 0.0])
                work.append((part, level + 1))
        total += step
        out.append(nodes)
    most = max(map(len, out))
    table = np.array([nodes + [[0, np.inf, 0, 0, 0.0]] * (most - len(nodes)) for nodes in out])
    return Trees(table[..., 0].astype(int), table[..., 1], table[..., 2].astype(int), table[..., 3].astype(int),
                 table[..., 4], base, depth)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", use: Column | None = None, most_rows: int = TRAINING_ROWS) -> Trees:
    """Fit on at most ``most_rows`` labelled documents, chosen evenly by a hash of their id.

    ``use`` restricts the labels (for a held-out part).  Labels that are null
    or belong to no document are ignored; without any label every score is 0.5.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"),
                           (use if use is not None else F.lit(True)).alias("_use"))
    chosen = (chosen.filter("_use and _id is not null and _label is not null").drop("_use")
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # The sample is bounded, so it is sent to the documents and no text is shuffled.
    sample = texts.join(F.broadcast(chosen), "_id")
    schema = T.StructType([T.StructField("id", sample.schema["_id"].dataType), T.StructField("label", T.DoubleType()),
                           T.StructField("values", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "_text"):
            values = [text_statistics(t or "") for t in rows.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("_id"), rows.column("_label"), pa.array(values, pa.list_(pa.float64()))], schema.names)

    got = sample.select("_id", "_label", "_text").mapInArrow(measure, schema).toPandas()
    got = got.sort_values(["id", "label"], kind="stable")
    rows = np.array(got["values"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_trees(rows, got["label"].to_numpy(float))


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a whole text is good; null and empty texts are scored like texts without content."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t or "") for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(rows))

    return score(text)
