"""Near-duplicate groups by MinHash with tensored banding and exact verification.

Two collections of band hashes are computed per document, and every pair of one
band from each collection keys a hash table: ``m`` bands each way give ``m * m``
tables for ``2 * m`` band hashes.  Documents that share a table entry become
candidates; families of candidates are then compared on their full shingle
sets, all pairs at once as a matrix product, so no link inside a family is
missed and no list of pairs is ever written.

Texts with equal shingle sets are one class from the start, so thousands of
exact copies cost as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import text_slices
from eventpulse.llm.components import connected_components
from eventpulse.llm.shingles import SHINGLE_WORDS, mixed, shingle_set
from eventpulse.session import cut_lineage

# With 9 bands of 3 minhashes each way, a pair at similarity 0.85 shares no
# table with probability 0.0004, and a pair at 0.9 with 0.00002.
BANDS = 9
BAND_HASHES = 3
# Compared together by one task: documents and shingles of a block.
BLOCK_DOCS = 2_048
BLOCK_SHINGLES = 1_000_000
# Shingles shared by more documents than this are counted by matrix products,
# the others pair by pair.
DENSE = 32

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, 2 * BANDS * BAND_HASHES, np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 2**63, BAND_HASHES, np.uint64) | np.uint64(1)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """The 2 x BANDS band hashes of a non-empty shingle set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 8_192):
        least = np.minimum(least, (_FACTORS[:, None] * shingles[None, at:at + 8_192]).min(1))
    return mixed((mixed(least).reshape(-1, BAND_HASHES) * _PLACES).sum(1, dtype=np.uint64)).view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, n_shingles, set_a, set_b, first, second)``: set size, a 128-bit set key, the bands."""
    bands = T.ArrayType(T.LongType(), False)
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_shingles", T.LongType(), False),
        T.StructField("set_a", T.LongType(), False), T.StructField("set_b", T.LongType(), False),
        T.StructField("first", bands, False), T.StructField("second", bands, False)])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text_col):
            sizes, keys, first, second = [], [], [], []
            for text in rows.column(text_col).to_pylist():
                own = shingle_set(text, words)
                sizes.append(len(own))
                keys.append([mixed(own).sum(dtype=np.uint64), mixed(own + _PLACES[0]).sum(dtype=np.uint64)])
                both = band_hashes(own) if len(own) else np.empty(0, np.int64)
                first.append(both[:BANDS])
                second.append(both[BANDS:])
            key = np.array(keys, np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_col), pa.array(sizes, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]),
                 pa.array(first, pa.list_(pa.int64())), pa.array(second, pa.list_(pa.int64()))], schema.names)

    return docs.select(id_col, text_col).mapInArrow(sketch, schema)


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every shingle set the smallest position it is linked with, directly or through others."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    _, column, shared_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    spread = shared_by[column]
    common = np.zeros((m, m), np.float32)
    few = (spread > 1) & (spread <= DENSE)
    col, own = column[few], owner[few]
    for off in range(1, int(spread[few].max(initial=1))):
        same = col[off:] == col[:-off]
        common += np.bincount(own[:-off][same] * m + own[off:][same], minlength=m * m).reshape(m, m)
    many = spread > DENSE
    cols, col = np.unique(column[many], return_inverse=True)
    own = owner[many]
    common += common.T
    for at in range(0, len(cols), 1_024):
        part = (col >= at) & (col < at + 1_024)
        present = np.zeros((m, min(1_024, len(cols) - at)), np.float32)
        present[own[part], col[part] - at] = 1
        common += present @ present.T
    links = (100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(links, True)
    roots = np.arange(m)
    while True:
        least = np.where(links, roots[None, :], m).min(1)
        if (least == roots).all():
            return roots
        roots = least


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80, words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents linked by ``100 * |A & B| >= percent * |A | B|`` on word shingles.

    One row ``(id_col, n_shingles, component_id, kept)`` per input row:
    ``component_id`` is the smallest id that links lead to and ``kept`` marks
    the document with that id.  Texts without words (null, empty, blank) are
    linked with nothing.  Rows without an id stand alone: their component is
    null and they are kept.  Repeated rows share one id and one decision.
    """
    known = cut_lineage(sketches(docs, id_col, text_col, words), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(
        known.filter("n_shingles > 0 and id is not null").groupBy(*key)
        .agg(F.min("id").alias("id"), F.first("first").alias("first"), F.first("second").alias("second")),
        "classes")

    tables = classes.select("id", F.explode(F.flatten(F.transform(
        "first", lambda a, i: F.transform("second", lambda b, j: F.xxhash64(i, j, a, b))))).alias("table"))
    hubs = tables.groupBy("table").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).filter("hub < _last")
    candidates = tables.join(hubs.drop("_last"), "table").select("id", "hub")
    families = connected_components(candidates, "id", "hub")

    members = families.join(classes.select("id", "n_shingles"), "id")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    # With several blocks, every two of them meet in one task.
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    meetings = members.join(blocks, "root").select(
        "id", "root", block.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"), "blocks",
    ).filter("blocks = 1 or other != block").select(
        "id", "root", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("id").sort_values("id", ignore_index=True)
        roots = linked_roots([shingle_set(t, words) for t in pdf["text"]], percent)
        out = pd.DataFrame({"id": pdf["id"], "hub": pdf["id"].to_numpy()[roots]})
        return out[out["id"] != out["hub"]]

    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = texts.join(meetings, "id").groupBy("root", "low", "high").applyInPandas(
        link, T.StructType([T.StructField("id", id_type), T.StructField("hub", id_type)]))
    groups = connected_components(links, "id", "hub")

    component = classes.join(groups, "id", "left").select(*key, F.coalesce("root", "id").alias("component_id"))
    return known.join(component, key, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
