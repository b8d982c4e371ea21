"""Every pipeline stage, and all of them in a row, on small documents made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Columns whose names the stages might use themselves.
DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, id string, line string, name string, "
             "version string, root string, score string, length string")
LABELS = "doc_id long, quality int"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def junk(seed):
    return prose(seed).replace(" ", "$$$ ").upper()


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), *"abcdefg") for i, t in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def rows():
    good = [(i, prose(i)) for i in range(60)]
    bad = [(100 + i, junk(i)) for i in range(60)]
    shared = "\n".join(prose(900 + i, 8) for i in range(4))
    # The key is made up.
    return [*good, *bad, (200, prose(3) + " end"), (201, prose(201) + "\n" + shared), (202, prose(202) + "\n" + shared),
            (203, prose(203) + " key AKIA" + "Q7" * 8), (204, prose(204, 3_000)), (None, prose(205)), (206, prose(206)), (206, prose(206)),
            (207, None), (208, ""), (209, " \n\t\n")]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100)) for i, _ in rows if i is not None and i < 200]
    spark.createDataFrame([*labels, (None, 1), (5, None)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.select("doc_id", "text").collect()), key=str)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_and_accept_no_rows(spark, data_dir, stored, name, stage):
    assert stage(spark, stored, data_dir).columns == stored.columns
    assert stage(spark, stored.limit(0), data_dir).count() == 0


def test_rejected_documents_go(spark, data_dir, stored):
    kept = {r.doc_id for r in corpus_pipeline.keep_good_documents(spark, stored, data_dir).collect()}
    assert not kept & set(range(100, 160)) and kept >= {*range(60), *range(200, 205), None}


def test_only_repeated_lines_go(spark, data_dir, stored, rows):
    got = texts(corpus_pipeline.drop_repeated_lines(spark, stored, data_dir))
    assert got == sorted(((i, prose(202) if i == 202 else t) for i, t in rows), key=str)


def test_one_near_copy_stays(spark, data_dir, stored, rows):
    got = texts(corpus_pipeline.drop_near_duplicates(spark, stored, data_dir))
    assert got == sorted(((i, t) for i, t in rows if i != 200), key=str)


def test_secrets_are_masked(spark, data_dir, stored, rows):
    got = texts(corpus_pipeline.mask_secrets(spark, stored, data_dir))
    assert got == sorted(((i, prose(203) + " key [secret]" if i == 203 else t) for i, t in rows), key=str)


def test_whole_pipeline_packs_what_is_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept >= {*range(60), 201, 202, 203, 204, 206, None} and not kept & {*range(100, 160), 200}
    per_sequence = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert per_sequence.where("n != end or n > 1024").count() == 0
