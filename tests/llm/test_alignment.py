"""Tokenizer alignment against a plain version that keeps every token with its bytes."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from eventpulse.llm import alignment
from eventpulse.llm.byte_bpe import load_encoding, token_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "it's  we'll\n\n ok  ", "é漢字 🎉🎉 ",
         "a ▁ b", "<s> <|endoftext|> </s> <0x41>", "x" * 3_000, " \t\r\n" * 50, "the the the the the the the"]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    sizes = token_bytes(RANKS)

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        a, b = first.encode(f" {text}", add_special_tokens=False).ids if text else [], second.encode(text) if text else []
        if not text or b"".join(map(piece, b)) != whole:
            found.append(None)
            continue
        ends_a = np.cumsum([len(sizes[i]) for i in a]).tolist()
        ends_b = np.cumsum([len(piece(i)) for i in b]).tolist()
        groups, links, last = [], [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            own = [[i for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
            last = end
        counts.update(links)
        found.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[2]), sum(counts[x] == most[x[1]] for x in f[2]), sum(counts[x] for x in f[2]), f[3])
            for f in found]


def test_alignment_equals_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice(["the ", "a", " cat", "\n", "é", "漢", "ing", "7", "  "]) for _ in range(60)) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, block int")
    pairs, docs = alignment.align_tokenizers(rows, RANKS, PIECES)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in docs.collect()}
    assert got == dict(enumerate(plain_alignment(texts)))
    assert sum(r.n_links for r in pairs.collect()) == sum(r[3] for r in got.values())


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    pairs, docs = alignment.align_tokenizers(spark.createDataFrame([], schema), RANKS, PIECES)
    assert pairs.count() == docs.count() == 0
    _, docs = alignment.align_tokenizers(spark.createDataFrame([(None, "a b"), (None, None), (1, "a b")], schema), RANKS, PIECES)
    assert sorted((r.doc_id is None, r.n_links) for r in docs.collect()) == [(False, 2), (True, 0), (True, 2)]


def test_bitmaps_hold_documents_and_repeats():
    pairs = np.repeat([7, 7, 7, 9], [5_000, 5_000, 1, 3])
    docs = np.concatenate([np.arange(5_000), np.arange(5_000), [4], [8, 8, 8]])
    times: Counter = Counter()
    for pair, plane, sparse, dense in alignment.pair_bitmaps(pairs, docs):
        assert (dense is not None) == (pair == 7 and plane < 1)
        times.update({(pair, int(d)): 2 ** max(plane, 0) for d in alignment.bitmap_places(sparse, dense)})
    assert times == Counter(zip(pairs.tolist(), docs.tolist()))


def test_long_texts_are_cut_where_no_piece_is():
    tokenizer = alignment.load_pieces(PIECES)
    text = " ".join(["some  words", "é漢字", "a\nb", "x" * 40]) * 200
    assert tokenizer.encode(text, chunk=50) == tokenizer.model.encode(text)


def test_very_long_blank_runs_are_encoded():
    from eventpulse.llm.byte_bpe import encode_text
    encoding = load_encoding(RANKS)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "a" + " " * 1_500_000 + "b c"):
        assert encoding.decode(encode_text(text, encoding)) == text
    run = "a" + " " * 150_000
    for text in (run, run + "b", run + "7" + run + "!", run + "\nb"):
        assert encode_text(text, encoding) == encoding.encode_ordinary(text)
