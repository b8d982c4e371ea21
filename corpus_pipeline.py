"""Documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on; the last returns packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm import jobs
from eventpulse.llm.near_duplicates import near_duplicate_groups
from eventpulse.llm.packing import assign_sequences, tokenize_pieces
from eventpulse.llm.quality import fit_quality, quality_score
from eventpulse.llm.repeated_lines import remove_repeated_lines
from eventpulse.llm.secrets import redact_secrets
from eventpulse.session import cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, jobs.table(spark, data_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= jobs.KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line runs that earlier documents hold, and documents of which nothing is left."""
    cleaned = remove_repeated_lines(docs)
    cleaned = cleaned.filter("removed_lines = 0 or text rlike '\\\\S'").drop("removed_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    copies = near_duplicate_groups(docs).filter("not kept").select("doc_id")
    return docs.join(copies.distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets, encoded ones included, in every text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in 1,024-token sequences."""
    return assign_sequences(tokenize_pieces(docs, jobs.tokenizer_file(jobs.RANKS), jobs.END_ID))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
