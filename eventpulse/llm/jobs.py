"""Ready-to-run corpus jobs taking ``(spark, data_dir)``.

They read ``<data_dir>/<table>.parquet``.  Tokenizer files lie in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm.alignment import align_tokenizers
from eventpulse.llm.byte_bpe import decode_ids, encode_texts
from eventpulse.llm.near_duplicates import near_duplicate_groups
from eventpulse.llm.neighbours import nearest_neighbours
from eventpulse.llm.packing import assign_sequences, tokenize_pieces
from eventpulse.llm.quality import fit_quality, quality_score
from eventpulse.llm.repeated_lines import remove_repeated_lines
from eventpulse.llm.repeated_sentences import remove_repeated_passages
from eventpulse.llm.secrets import KINDS, find_secrets, spans_text
from eventpulse.llm.toxicity import fit_toxicity, toxicity_score

# Ids of the byte-level vocabulary as ranks; the last id is free and ends documents.
RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
END_ID = 2
KEEP_SCORE = 0.3
TOXIC_SCORE = 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in 1,024-token training sequences, with a checksum of its ids."""
    pieces = tokenize_pieces(table(spark, data_dir, "documents"), tokenizer_file(RANKS), END_ID)
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from fitting."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, labels, use=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from fitting."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels, use=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document at a shingle similarity of 0.85."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), percent=85)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without line runs that earlier text holds."""
    docs = remove_repeated_lines(table(spark, data_dir, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without passages that earlier text holds."""
    docs = remove_repeated_passages(table(spark, data_dir, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of those in plain text, and the spans of all."""
    found = find_secrets(table(spark, data_dir, "documents")).withColumn(
        "plain", F.filter("spans", lambda s: ~s["encoded"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(spans_text(F.col("plain")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    ranks = tokenizer_file(MULTILINGUAL_RANKS)
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer line up on every document, by the pairs they form corpus-wide."""
    _, aligned = align_tokenizers(table(spark, data_dir, "documents"), tokenizer_file(RANKS), tokenizer_file(PIECES))
    return aligned
