"""Spelling variants of a vocabulary, found by composing finite-state machines.

The vocabulary is turned into a minimal acceptor, which is composed with a
transducer that makes exactly one edit and with the acceptor again: the pairs
of words that the composition accepts are those one inserted, deleted or
replaced letter apart.

No task holds the whole vocabulary.  Of two words one edit apart either the
first or the last half is equal, so the words are dealt by their halves: each
part is what the acceptor accepts from the state that a half leads to, once
read forwards and once backwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, groupby
from math import ceil, log2, log10
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.session import cut_lineage

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A near word must be so many times as common to be the right form.
FORM_RATIO = 10

State = int | str


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(id_col, word)`` for every run of at least ``least_letters`` Latin letters, with A-Z in lower case."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def minimal_acceptor(words: list[str]) -> tuple[State, list[dict[str, State]]]:
    """First state of the minimal acceptor of sorted distinct words, and the moves of all numbered states.

    States with the same moves are one.  A state that accepts a single ending
    is written as that ending.  The move by an empty string accepts.
    """
    numbers: dict[tuple, int] = {}
    table: list[dict[str, State]] = []

    def numbered(moves: dict[str, State]) -> int:
        number = numbers.setdefault(tuple(moves.items()), len(table))
        if number == len(table):
            table.append(moves)
        return number

    def state(part: list[str], at: int) -> State:
        if len(part) == 1:
            return part[0][at:]
        fork = at + len(commonprefix([part[0][at:], part[-1][at:]]))
        to = numbered({letter: state(list(same), fork + 1) if letter else ""
                       for letter, same in groupby(part, lambda w: w[fork:fork + 1])})
        for letter in reversed(part[0][at:fork]):
            to = numbered({letter: to})
        return to

    return state(words, 0), table


def one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    """All pairs of the distinct words that are exactly one edit apart, each pair once."""
    start, table = minimal_acceptor(sorted(words))
    shared: dict[tuple[int, int], list[str]] = {}
    edits: dict[int, list[tuple[str, str]]] = {}

    def accepts(state: State, ending: str) -> bool:
        for at, letter in enumerate(ending):
            if isinstance(state, str):
                return state == ending[at:]
            if letter not in table[state]:
                return False
            state = table[state][letter]
        return state == "" or isinstance(state, int) and "" in table[state]

    def both(a: State, b: State) -> list[str]:
        """Endings accepted from both states: after its edit, the transducer only copies."""
        if isinstance(a, str):
            return [a] if accepts(b, a) else []
        if isinstance(b, str):
            return [b] if accepts(a, b) else []
        if (a, b) not in shared:
            path, x, y = [], a, b
            # Where only one letter leads on, it is followed without a call of its own.
            while isinstance(x, int) and isinstance(y, int):
                same = table[x].keys() & table[y].keys()
                if len(same) != 1 or "" in same:
                    break
                letter, = same
                path.append(letter)
                x, y = table[x][letter], table[y][letter]
            if isinstance(x, int) and isinstance(y, int):
                ends = [letter + end for letter in same
                        for end in (both(table[x][letter], table[y][letter]) if letter else [""])]
            else:
                ends = both(x, y)
            before = "".join(path)
            shared[a, b] = [before + end for end in ends] if path else ends
        return shared[a, b]

    def edited(state: State) -> list[tuple[str, str]]:
        """Pairs of endings accepted from this state, one edit apart."""
        path = []
        while isinstance(state, int) and len(table[state]) == 1:
            (letter, state), = table[state].items()
            path.append(letter)
        if isinstance(state, str):
            return []
        if state not in edits:
            moves = table[state]
            out = [letter for letter in moves if letter]
            found = [(a + end, b + end) for a, b in combinations(out, 2) for end in both(moves[a], moves[b])]
            for letter in out:
                to = moves[letter]
                # The inserted letter is never the next one of the other word, so each pair is found once.
                found += [(end, letter + end) for end in continued(moves, to, letter)]
                found += [(letter + a, letter + b) for a, b in edited(to)]
            edits[state] = found
        before = "".join(path)
        return [(before + a, before + b) for a, b in edits[state]] if path else edits[state]

    def continued(moves: dict[str, State], to: State, inserted: str) -> list[str]:
        """Endings by these moves, except the inserted letter, that are accepted after it as well."""
        onward = {to[:1]: to[1:]} if isinstance(to, str) else table[to]
        return [letter + end for letter in moves if letter in onward and letter != inserted
                for end in (both(moves[letter], onward[letter]) if letter else [""])]

    return edited(start)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for words with near ones; ``best`` is ``(-n, word)`` of the commonest near word.

    ``words`` has distinct ``word`` and their number ``n``.
    """
    # The longer word of a pair has `size` letters; a word takes part as the longer and as the shorter one.
    size = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    first = F.expr("cast(size / 2 as int)")
    dealt = words.select("word", "n", size).select(
        "word", "n", "size", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")
    ).withColumn("half", F.when(~F.col("backwards"), F.substring("word", F.lit(1), first))
                 .otherwise(F.expr("substring(word, size / 2 + 1 - (size - length(word)))")))
    key = ["size", "backwards", "half"]
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n_near", T.LongType()),
                           T.StructField("minus_n", T.LongType()), T.StructField("near", T.StringType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One call for each letter at which words part.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 10_000_000))
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in [*key, "word", "n"])))
        out: dict[str, list] = {}
        for (length, backwards, half), group in groupby(rows, lambda r: r[:3]):
            counts = {r[3]: r[4] for r in group}
            if len(counts) == 1:
                continue
            cut = len(half)
            rest = {w[:len(w) - cut][::-1] if backwards else w[cut:]: w for w in counts}
            for a, b in one_edit_pairs(list(rest)):
                a, b = rest[a], rest[b]
                # Shorter words meet in the part before, pairs with equal first halves in the one read forwards.
                if max(len(a), len(b)) < length or backwards and a[:length // 2] == b[:length // 2]:
                    continue
                for word, near in ((a, b), (b, a)):
                    best = (-counts[near], near)
                    if word in out:
                        out[word][0] += 1
                        out[word][1] = min(out[word][1], best)
                    else:
                        out[word] = [1, best]
            if len(out) > 50_000:
                yield as_batch(out)
                out = {}
        yield as_batch(out)

    def as_batch(out: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(out), pa.string()), pa.array([v[0] for v in out.values()], pa.int64()),
             pa.array([v[1][0] for v in out.values()], pa.int64()),
             pa.array([v[1][1] for v in out.values()], pa.string())], schema.names)

    found = dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, schema)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of a corpus by their right spelling.

    ``occurrences`` has a row for every word in the text.  Returns one row
    ``(word, form, root, n, n_near, form_n)`` for each distinct word of at
    least ``least_letters`` letters that occurs ``least_count`` times:
    ``n_near`` words are one edit away, and the commonest of them (the first
    in code-point order if several are) is its ``form`` where it occurs
    ``ratio`` times as often.  ``root`` is where forms lead in the end, the
    word itself if it has none.  Null words are ignored.
    """
    words = occurrences.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = cut_lineage(words.filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    known = cut_lineage(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "near-words")

    # Every step to a form multiplies the count, so chains are short, and each join doubles the steps followed.
    most = known.agg(F.max("n")).first()[0] or 1
    links = known.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(log10(most) / log10(ratio), 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("last"))
        links = cut_lineage(links.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root")),
                            "roots")
    return known.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
