"""Toxicity scores on texts that were not used for fitting, made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventpulse.llm.toxicity import fit_toxicity, toxicity_score, word_codes

# Made-up words that stand for abuse.
ABUSE = ["grunkle", "vorp", "snarfid", "blegh", "quizzard"]


def text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ta", "ro", "min", "el", "us", "pe"], k=rng.randrange(1, 4))) for _ in range(120)]
    if toxic:
        for at in rng.sample(range(120), 5):
            words[at] = rng.choice(ABUSE)
    return " ".join(words)


def scores(spark, texts, model):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows.select("doc_id", toxicity_score(F.col("text"), model).alias("score")).collect()
    return np.array([r.score for r in sorted(got)])


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text(i, i % 5 == 0), f"{i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(5, None), (None, 1), (999, 1)],
                                   "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    toxic = scores(spark, [text(i, True) for i in range(1_000, 1_060)], model)
    clean = scores(spark, [text(i, False) for i in range(2_000, 2_200)], model)
    assert (toxic >= 0.5).mean() >= 0.95 and (clean < 0.5).mean() >= 0.98
    # Abuse counts wherever it stands in a long text, and in any case of letters.
    start = " ".join(text(i, False) for i in range(1, 30))
    late = start + " " + " ".join(text(i, True) for i in range(3_000, 3_010)).upper()
    assert (scores(spark, [start, late], model) >= 0.5).tolist() == [False, True]
    odd = scores(spark, [None, "", " \n", "漢字" * 10, "x" * 500_000], model)
    assert ((odd > 0) & (odd < 0.5)).all()


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert scores(spark, ["a", None], none).tolist() == [0.5, 0.5]
    clean = fit_toxicity(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert (scores(spark, ["a", None], clean) < 0.01).all()


def test_words_have_codes_of_equal_length():
    assert word_codes("Ab ab, AB!") == 3 * word_codes("ab") and len(word_codes("漢字 x1y")) == 4 * 8
