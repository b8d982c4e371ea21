"""Removal of passages that repeat across a corpus, by sliding sentence spans.

Every run of ``SPAN`` consecutive sentences, or more where they are short, is hashed.  Where a hash occurs
more than once in the corpus, all spans but the first are repeats, and every
sentence inside one of them is removed.  A sentence of more than
``SENTENCE_CHARS`` characters counts as several, so passages of a few long
sentences are found as well.  Where it is cut depends on the words nearby only,
so a passage is cut alike whatever stands before it in its first sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import free_names, text_slices
from eventpulse.llm.shingles import mixed

SPAN = 3
# A passage is found if it holds a whole span, so pieces must be much shorter than
# the passages looked for: some eight words each, for passages of fifty words.
SENTENCE_CHARS = 60
# Spans of fewer characters, some fifteen words, can repeat by chance; they take in more sentences.
LEAST_CHARS = 80

# Text up to the end of a sentence or of a line, with the white space behind; or
# what is left of stops and white space.
SENTENCE = re.compile(r"[^.!?\n]++[.!?]*+\s*+|[.!?\s]++")
WORD = re.compile(r"\S++\s*+|\s++")
# Long sentences are cut after words whose hash is the least among so many words
# on either side, and where a piece gets too long again, as when one word repeats.
NEARBY_WORDS = 4


def sentences(text: str) -> list[str]:
    """The text cut into sentences; joined without separator they are the text again."""
    parts = []
    for sentence in SENTENCE.findall(text):
        if len(sentence) > SENTENCE_CHARS:
            parts += _pieces(sentence)
        else:
            parts.append(sentence)
    return parts


def _pieces(sentence: str) -> Iterator[str]:
    words = WORD.findall(sentence)
    hashes = list(map(xxhash.xxh3_64_intdigest, sentence.split()))
    if len(hashes) < len(words):
        # White space at the very start is a word of its own.
        hashes.insert(0, xxhash.xxh3_64_intdigest(""))
    start, size, last = 0, 0, len(words) - 1
    for i, word in enumerate(words):
        size += len(word)
        # Most words are ruled out by a direct neighbour.
        if size < SENTENCE_CHARS and (i and hashes[i - 1] <= hashes[i] or i < last and hashes[i + 1] < hashes[i]):
            continue
        first = max(i - NEARBY_WORDS, 0)
        nearby = hashes[first:i + NEARBY_WORDS + 1]
        # Of equal hashes the first one counts.
        if size >= SENTENCE_CHARS or first + nearby.index(min(nearby)) == i:
            yield "".join(words[start:i + 1])
            start, size = i + 1, 0
    if start < len(words):
        yield "".join(words[start:])


def span_ends(parts: list[str], span: int, least_chars: int) -> np.ndarray:
    """For each sentence the end of the span that starts there, or -1 where too little text follows.

    A span has ``span`` sentences, and more where those have fewer than ``least_chars`` characters.
    """
    chars = np.cumsum([0, *(len(s.strip()) for s in parts)])
    starts = np.arange(len(parts))
    ends = np.maximum(np.searchsorted(chars, chars[:-1] + least_chars), starts + span)
    return np.where(ends <= len(parts), ends, -1)


def span_hashes(text: str, span: int, least_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the spans of a text."""
    parts = sentences(text)
    ends = span_ends(parts, span, least_chars)
    at = np.flatnonzero(ends > 0)
    single = np.array([xxhash.xxh3_64_intdigest(s.strip()) for s in parts], np.uint64)
    total, left = np.zeros(len(at), np.uint64), np.arange(len(at))
    for k in range(int((ends[at] - at).max(initial=0))):
        left = left[at[left] + k < ends[at[left]]]
        total[left] = mixed(total[left] + single[at[left] + k])
    return at.astype(np.int32), total.view(np.int64)


def without(text: str, spans: list[int], span: int, least_chars: int) -> tuple[str, int]:
    """The text without the sentences of the spans at these places, and their number."""
    parts = sentences(text)
    ends = span_ends(parts, span, least_chars)
    cut = {i for at in spans for i in range(at, ends[at])}
    return "".join(s for i, s in enumerate(parts) if i not in cut), len(cut)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             span: int = SPAN, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Remove sentences covered by a span of ``span`` sentences or more that occurs earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Adds ``removed_sentences``.  Null and empty texts, texts with fewer
    sentences than a span and rows without an id are returned as they are.
    Equal rows with one id count as one document.  A document that only repeats
    earlier text ends up empty.  Other columns, whatever their names, are kept.
    """
    version = F.xxhash64(F.col(text_col))
    rows = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), version.alias("version"), F.col(text_col).alias("text"))
    spans_schema = T.StructType([rows.schema["doc"], T.StructField("version", T.LongType()),
                                 T.StructField("at", T.IntegerType()), T.StructField("name", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [span_hashes(t, span, least_chars) for t in part.column("text").to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found), dtype=np.int32), [len(at) for at, _ in found]))
            at, names = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(owner), part.column("version").take(owner), pa.array(at), pa.array(names)],
                spans_schema.names)

    spans = rows.mapInArrow(hashed, spans_schema)
    place = F.struct("doc", "version", "at")
    copies = spans.groupBy("name").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    repeats = spans.join(copies.drop("times"), "name").filter(place > F.col("first"))
    of_doc, of_version, cut_col = free_names(docs, "doc", "version", "cut")
    cuts = repeats.groupBy(F.col("doc").alias(of_doc), F.col("version").alias(of_version)).agg(
        F.collect_set("at").alias(cut_col))
    joined = docs.join(cuts, (F.col(id_col) == F.col(of_doc)) & (version == F.col(of_version)), "left").drop(
        of_doc, of_version)
    schema = T.StructType([*docs.schema.fields, T.StructField("removed_sentences", T.IntegerType())])
    columns = docs.columns

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            texts, removed = part.column(text_col).to_pylist(), [0] * part.num_rows
            for i, cut in enumerate(part.column(cut_col).to_pylist()):
                if cut:
                    texts[i], removed[i] = without(texts[i], cut, span, least_chars)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(texts, pa.string()) if c == text_col else part.column(c) for c in columns),
                 pa.array(removed, pa.int32())], schema.names)

    return joined.mapInArrow(cleaned, schema)
