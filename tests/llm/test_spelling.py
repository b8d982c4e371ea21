"""Spelling variants against a comparison of all pairs of words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from eventpulse.llm.spelling import letter_runs, one_edit_pairs, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether two words are exactly one edit apart."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_pairs_equal_all_pairs_compared():
    for seed in range(300):
        rng = random.Random(seed)
        letters = "abc"[:rng.choice([2, 3])]
        words = sorted({"".join(rng.choices(letters, k=rng.randrange(7))) for _ in range(rng.randrange(1, 60))})
        got = [tuple(sorted(p)) for p in one_edit_pairs(words)]
        assert sorted(got) == [p for p in combinations(words, 2) if near(*p)]


def test_forms_and_roots_equal_plain_version(spark):
    rng = random.Random(1)
    rows = Counter({"".join(rng.choices("ab", k=rng.randrange(6, 12))): rng.choice([1, 2, 3, 20, 30, 300, 3_000])
                    for _ in range(400)})
    rows.update({"x" * 20_000: 2, "x" * 19_999 + "y": 2, "y" + "x" * 19_999: 2, "x" * 19_999: 20})
    occurrences = [(w,) for w, n in rows.items() for _ in range(n)] + [(None,)]
    got = spelling_variants(spark.createDataFrame(occurrences, "word string")).collect()
    n = {w: k for w, k in rows.items() if len(w) >= 7 and k >= 2}
    around = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if near(a, b):
            around[a].append(b)
            around[b].append(a)
    best = {w: min(own, key=lambda v: (-n[v], v)) for w, own in around.items() if own}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert {tuple(r) for r in got} == {
        (w, form.get(w), root(w), n[w], len(around[w]), n[form[w]] if w in form else None) for w in n}
    assert len(got) == len(n)


def test_letter_runs(spark):
    rows = [(1, "Abcdefg x1abcdefgh-ÄBCDEFÀ"), (2, None), (3, ""), (None, "abcdefg漢")]
    got = letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "abcdefg"), (1, "abcdefgh"), (1, "ÄbcdefÀ"), (None, "abcdefg")]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
