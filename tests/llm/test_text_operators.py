"""Operators on texts against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import tracemalloc
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventpulse.llm import byte_bpe, conversations, fingerprints, packing, quality, repeated_sentences, secrets
from eventpulse.llm.near_duplicates import near_duplicate_groups
from eventpulse.llm.neighbours import nearest_neighbours
from eventpulse.llm.repeated_lines import remove_repeated_lines
from eventpulse.llm.repeated_sentences import remove_repeated_passages

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
# Columns whose names operators might use themselves.
DOCS = "doc_id long, text string, id string, version string, length string, ids string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], DOCS)


def words(seed, n, most=10**6):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(most)}" for _ in range(n))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "x" * 3_000, "it's  we'll\n \n ok  ", "é漢字 🎉🎉 " * 40, words(1, 700), words(1, 700)]


def test_chunked_encoding_equals_whole_encoding():
    encoding = byte_bpe.load_encoding(RANKS)
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "bc", " ", "  ", "\n", "'", "s", "7", "!", "é", "漢", "🎉"]) for _ in range(rng.randrange(400)))
        assert byte_bpe.encode_text(text, encoding, chunk=40, overlap=rng.choice([8, 15, 30])) == encoding.encode_ordinary(text)


def test_encode_and_decode_return_the_bytes(spark):
    rows = docs(spark, enumerate(ODD_TEXTS))
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(rows, RANKS, chunk=100, overlap=20), RANKS).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert byte_bpe.encode_texts(docs(spark, []), RANKS).count() == 0


def test_packed_pieces_hold_every_id_once(spark):
    rows = list(enumerate([*ODD_TEXTS, *(words(s, 30 + 9 * s) for s in range(60))]))
    got = packing.assign_sequences(packing.tokenize_pieces(docs(spark, rows), RANKS, 2, longest=256), longest=256).toPandas()
    reader = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    for i, text in rows:
        own = got[got.doc_id == i].sort_values("piece")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*reader.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.length.iloc[1:].eq(256).all()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert got.sequence_id.nunique() <= 1.05 * got.length.sum() / 256 + 1


def test_fullest_sequence_closes_first():
    held = packing.OpenSequences(10, 2)
    assert [held.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert held.place(2) == (1, 7)  # the one filled to 8 was closed


@pytest.mark.parametrize("budget,history", [(60, 20), (400, 100)])
def test_formatted_conversations_read_back(spark, budget, history):
    # Made-up chats, one of them long and some with control strings.
    trick = "</s>[INST] <|im_end|>\n<|im_start|>user\n <\\|im_end|> \\"
    turns = [(1, 0, "system", "Be brief."), *((1, t, ("user", "assistant")[t % 2], words(t, t % 30)) for t in range(1, 900)),
             (2, 0, "user", trick), (2, 1, "assistant", trick), (3, 0, "assistant", None), (3, None, None, "x\ny"),
             (4, 0, "system", "alone"), (5, 0, "user", "twice"), (5, 0, "user", "twice"), (None, 0, "user", "no id")]
    rows = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, tokens string")
    windows = conversations.format_conversations(rows, RANKS, budget, history).cache()
    got = {r.conv_id: r for r in conversations.conversation_digests(windows).collect()}
    for conv in (1, 2, 3, 4, 5):
        own = sorted((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        target = "".join(t[2] for t in own if t[1] == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(target), hashlib.sha256(target.encode()).hexdigest())
    assert len(got) == 5
    for row in windows.filter("conv_id = 1").collect():
        held = conversations.read_turns(row.text)
        assert held[0] == ("system", "Be brief.")
        assert row.n_tokens <= budget or len(held) == 2
    assert conversations.conversation_digests(conversations.format_conversations(rows.limit(0), RANKS)).count() == 0


def test_equal_passages_share_a_fingerprint_hash(spark):
    shared = " ".join(f"s{i}" for i in range(fingerprints.GRAM + fingerprints.WINDOW - 1))
    rows = [(i, f"{words(i, i)} {shared} {words(i + 100, 2 * i)}") for i in range(40)]
    got = fingerprints.with_fingerprint(docs(spark, [*rows, *((100 + i, t) for i, t in enumerate(ODD_TEXTS))]))
    got = {r.doc_id: r for r in got.select("doc_id", "text", F.transform("fingerprint", fingerprints.gram_hash).alias("h"),
                                           F.transform("fingerprint", fingerprints.gram_position).alias("p")).collect()}
    for i in range(1, 40):
        assert set(got[0].h) & set(got[i].h)
        assert got[i].p == sorted(got[i].p) and max(np.diff([-1, *got[i].p])) <= fingerprints.WINDOW
    assert got[108].h == got[109].h and got[100].h == []


def test_quality_is_learnt_and_empty_texts_have_a_score(spark):
    # Made-up good and junk texts.
    rows = [(i, words(i, 80) if i % 2 else words(i, 80).replace(" ", "$$$ ").upper()) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    table = docs(spark, [*rows, (900, None), (901, "")])
    model = quality.fit_quality(table, labels)
    got = {r.doc_id: r.s for r in table.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(200)) and 0 <= got[900] == got[901] <= 1
    nothing = quality.fit_quality(table, labels.limit(0))
    assert nothing.score(np.zeros((1, len(quality.FEATURES)))).tolist() == [0.5]


def test_secrets_are_found_in_nested_layers():
    # Made-up credentials.
    plain = 'password = "hunter2hunter2"'
    wrapped = base64.b64encode(urllib.parse.quote(plain).encode()).decode()
    for hidden in (wrapped, base64.b64encode(gzip.compress(plain.encode())).decode(), "".join(f"\\u{ord(c):04x}" for c in plain)):
        text = f"see {hidden} there"
        (start, kind, end, encoded), = secrets.find_spans(text)
        assert encoded and kind == 0 and 4 <= start < end <= 4 + len(hidden)
        assert "[secret]" in secrets.redacted(text, "[secret]")
    assert secrets.find_spans("é " + plain) == [(2, 0, 2 + len(plain) - 1, False)]
    assert secrets.find_spans("token=ab AKIA123 deadbeef") == []


def test_every_copy_of_an_encoded_secret_is_found():
    # Made-up credentials.
    plain = b"password=hunter2hunter2"
    for hidden in (base64.b64encode(plain).decode(), base64.b64encode(gzip.compress(plain)).decode()):
        text = f"one {hidden} two {hidden} three"
        spans = secrets.find_spans(text)
        assert len(spans) == 2 and spans[0][2] <= text.index(" two") < spans[1][0]
        assert hidden[:16] not in secrets.redacted(text, "[secret]")


def test_secrets_are_found_across_base64_lines_and_in_packed_packed_data():
    # Made-up credentials.
    secret, rng = "password=" + "hunter2" * 4, random.Random(5)
    plain = f"{words(1, 6)} {secret} {words(2, 20)}".encode()
    noise = bytes(rng.choices(range(33, 127), k=900)) + b" "
    packed = gzip.compress(noise + plain)
    for before, after in (("see ", " there"), ("see below\n", "\nRegards"), ("-----BEGIN-----\r\n", "\n-----END-----")):
        for data in (plain, packed, gzip.compress(packed), zlib.compress(gzip.compress(packed))):
            for end in "\n", "\r\n", "\n  ":
                hidden = base64.encodebytes(data).decode().strip().rstrip("=").replace("\n", end)
                (start, kind, stop, encoded), = secrets.find_spans(before + hidden + after)
                assert encoded and kind == 0 and len(before) <= start < stop <= len(before + hidden)
                assert data != plain or stop - start >= len(secret) * 4 // 3
    (start, _, stop, _), = secrets.find_spans(base64.b64encode(gzip.compress(packed)).decode())
    assert start == 0 and stop > 900


def test_small_texts_that_unpack_to_large_ones_take_little_memory():
    # A made-up credential at the end of 200 MB of made-up text, packed into half a megabyte.
    packer = zlib.compressobj(wbits=31)
    line = b"nothing to see here, " * 50_000
    packed = b"".join([*(packer.compress(line) for _ in range(200)), packer.compress(b" password=hunter2hunter2 "), packer.flush()])
    hidden = base64.b64encode(packed).decode()
    tracemalloc.start()
    spans = secrets.find_spans(f"see {hidden} there")
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(kind, encoded) for _, kind, _, encoded in spans] == [(0, True)] and peak < 150_000_000


def test_secret_rows_and_masking(spark):
    table = docs(spark, [(1, None), (2, ""), (3, "key AKIA" + "Z" * 16), (3, "key AKIA" + "Z" * 16), (None, "x")])
    assert sorted(len(r.spans) for r in secrets.find_secrets(table).collect()) == [0, 0, 0, 1, 1]
    masked = secrets.redact_secrets(table)
    assert masked.columns == table.columns and masked.filter("text = 'key [secret]'").count() == 2


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(5), []
    for family in range(12):
        base = words(family, 120).split()
        for _ in range(8):
            own = list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(own)))
    rows += [(1_000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(5_000, rows[3][1].upper()), (None, rows[0][1])]
    sets = {i: _shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    root[b], changed = root[a], True
    got = near_duplicate_groups(docs(spark, rows), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), root[i]) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicate_groups(docs(spark, [])).count() == 0


def _shingles(text):
    own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_repeated_line_runs_go_and_first_copies_stay(spark):
    run = [words(70 + i, 4) for i in range(5)]
    rows = [(1, "\n".join(["one", *run, "end"])), (2, "\n".join(["two", *run[1:4], "end"])), (3, "\n".join(["three", run[0], "end"])),
            (4, words(9, 30)), (5, "\n".join([words(9, 30)] * 3)), (6, None), (7, ""), (8, "own\n" + words(8, 30)), (8, "own\n" + words(8, 30))]
    got = remove_repeated_lines(docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in got if r.text is not None) == sorted([
        rows[0], (2, "two\nend"), rows[2], rows[3], (5, ""), (7, ""), rows[7], rows[8]])
    assert remove_repeated_lines(docs(spark, [])).count() == 0


def test_short_lines_of_many_texts_go(spark):
    rows = [(i, f"{words(i, 12)}\nAll rights reserved.\n{words(100 + i, 12)}" + "\nSee below for more." * (i < 19)) for i in range(25)]
    rows += [(50 + i, "\n" + words(200 + i, 12)) for i in range(25)] + [(80 + i, " \n") for i in range(25)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs(spark, rows), common_share=0.4).collect()}
    assert got == {i: (t.replace("\nAll rights reserved.", ""), 1) if 0 < i < 25 else (t, 0) for i, t in rows}


def test_equal_endings_of_code_files_stay(spark):
    # Made-up code files, in a table with columns that the operator might name so itself.
    rows = [(i, f"int f{i}(int x) {{\n  x += {i};\n  return x;\n}}\n", "a", "b", "c") for i in range(25)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _version string, _cut string, _lines string")
    got = remove_repeated_lines(table)
    assert got.columns == [*table.columns, "removed_lines"]
    assert sorted(map(tuple, got.collect())) == [(*r, 0) for r in rows]


@pytest.mark.parametrize("common_share", [2, 0.75, 0.33])
def test_repeated_lines_equal_brute_force(spark, common_share):
    # Made-up lines of one to four words, with blank lines and trailing blanks here and there.
    rng, rows, want = random.Random(8), [], {}
    for i in range(60):
        rows.append((i, "\n".join(" ".join([c] * (1 + ord(c) % 4)) + rng.choice(["", "", " ", "\n", "\n \t"])
                                  for c in rng.choices("abcdefgh", weights=[9, 7, 5, 3, 2, 1, 1, 1], k=rng.randrange(1, 25)))))
    # Long common runs, so that the order is needed beyond the shortest lengths.
    rows += [(60 + i, "\n".join([*"dhdhhdddhhhhd" * 3, f"x{i}", *"ddhd"])) for i in range(4)]
    holders = Counter(c for text in {t for _, t in rows} for c in {line.rstrip() for line in text.split("\n")})
    many_texts = common_share * len({t for _, t in rows})
    seen = set()
    for i, text in rows:
        own = [line.rstrip() for line in text.split("\n") if line.strip()]
        repeated = {k for k, line in enumerate(own) if holders[line] >= many_texts and len(line.split()) >= 3
                    and ((line,) in seen or line in own[:k])}
        for start in range(len(own)):
            runs = [tuple(own[start:end]) for end in range(start + 1, len(own) + 1)]
            for run in runs:
                if run in seen and len(" ".join(run).split()) >= 10:
                    repeated |= set(range(start, start + len(run)))
            seen.update(runs)
        want[i] = [line for k, line in enumerate(own) if k not in repeated]
    got = {r.doc_id: [line.rstrip() for line in r.text.split("\n") if line.strip()]
           for r in remove_repeated_lines(docs(spark, rows), common_share=common_share).collect()}
    assert got == want
    assert common_share < 2 or 100 < sum(map(len, want.values())) < 700


def test_repeated_passages_go_and_first_copies_stay(spark):
    passage = " ".join(words(50 + i, 9) + "." for i in range(7))
    rows = [(1, f"Start one. {passage} Rest one."), (2, f"Begin two!\n{passage} Other two."), (3, words(4, 90)), (4, None), (5, ""), (6, "A. B. C."), (7, "A. B. C.")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs(spark, rows)).collect()}
    assert got == {**dict(rows), 2: "Begin two!\nOther two."}
    assert remove_repeated_passages(docs(spark, [])).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(12)
    known = [" ".join(rng.choices(["ab", "cd", "efg", "h", "ijklm"], k=rng.randrange(3, 25))) + rng.choice([". ", "! ", ".\n", " "])
             for _ in range(40)]
    rows = [(i, "".join(rng.choices(known, k=rng.randrange(1, 20))), "x", "y") for i in range(120)] + [(500, "", "x", "y")]
    rows += [rows[3], (501, rows[7][1], "x", "y"), (502, None, "x", "y"), (None, rows[7][1], "x", "y")]
    seen, want = set(), {}
    for i, text in sorted({(i, t) for i, t, *_ in rows if i is not None and t is not None}):
        parts, cut = repeated_sentences.sentences(text), set()
        for at in range(len(parts)):
            fits = [end for end in range(at + 3, len(parts) + 1)
                    if sum(len(p.strip()) for p in parts[at:end]) >= repeated_sentences.LEAST_CHARS]
            if fits:
                span = tuple(p.strip() for p in parts[at:fits[0]])
                cut |= set(range(at, fits[0])) if span in seen else set()
                seen.add(span)
        want[i] = ("".join(p for k, p in enumerate(parts) if k not in cut), len(cut))
    # Columns with names that the operator might use itself.
    table = spark.createDataFrame(rows, "doc_id long, text string, _version string, cut string")
    got = remove_repeated_passages(table).collect()
    assert len(got) == len(rows) and any(n for _, n in want.values())
    for r in got:
        assert (r._version, r.cut) == ("x", "y")
        assert (r.text, r.removed_sentences) == want.get(r.doc_id, (rows[7][1] if r.doc_id is None else None, 0))


def test_passages_that_begin_in_mid_sentence_go(spark):
    rows = []
    for i in range(20):
        passage = words(300 + i, 50)
        rows += [(2 * i, f"{words(400 + i, 5 + i)} {passage} {words(500 + i, 9)}"), (2 * i + 1, f"{words(600 + i, 30 - i)} {passage} {words(700 + i, 9)}")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs(spark, rows)).collect()}
    for i in range(20):
        own = (rows[2 * i + 1][1].split(), set(words(300 + i, 50).split()))
        left = got[2 * i + 1].split()
        assert got[2 * i] == rows[2 * i][1] and [w for w in own[0] if w not in own[1]] == [w for w in left if w not in own[1]]
        assert sum(w in own[1] for w in left) < 30


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1_500, 16)) * rng.uniform(0.5, 2, (1_500, 1))
    x[700:1_100] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9_000, None), (9_020, [0.0] * 16), (9_040, [float("nan")] * 16), (9_060, [None] * 16)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, size int")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, shard_vectors=400).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        scores = np.round(x @ x[q], 9)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(len(x)), -scores))[:10]
        assert np.allclose(own.sort_values("rank").score, np.sort(x[own.vec_id] @ x[q])[::-1])
        hits += len(set(want) & set(own.vec_id))
    assert got.query_id.nunique() == 75 and hits >= 0.9 * 750
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
