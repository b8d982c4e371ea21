"""Formatting of conversations into training windows of bounded length.

Every turn's tokens are counted once, and their prefix sums place the turns:
the sums first cut a conversation into segments of many windows, so that a very
long conversation is formatted by many tasks, and inside a segment they choose
the turns of each window.  A window begins with the system turn, repeats a
limited part of the history, and then holds as many new turns as the budget
allows.  Only assistant turns that are new are targets, so every assistant text
is trained on once.

Turns are marked by control strings.  Where a text holds one itself, a
backslash is put behind its first character (one more, if there are some), so
no text can fake a turn and the original can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.byte_bpe import load_encoding, plain_ids

BEGIN, END = "<|im_start|>", "<|im_end|>"
# Control strings of this and other common templates.
CONTROL = (BEGIN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
BUDGET_TOKENS = 2_048
HISTORY_TOKENS = 512
SEGMENT_WINDOWS = 32
BLOCK_TURNS = 4_096

_ESCAPE = re.compile("|".join(rf"({re.escape(c[0])})(\\*{re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"({re.escape(c[0])})\\(\\*{re.escape(c[1:])})" for c in CONTROL))

WINDOWS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("segment", T.LongType()),
    T.StructField("window", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("repeated_turns", T.IntegerType()), T.StructField("n_tokens", T.LongType()),
    T.StructField("loss_start", T.ArrayType(T.LongType())), T.StructField("loss_end", T.ArrayType(T.LongType()))])


def escaped(text: str) -> str:
    """The text without any control string."""
    return _ESCAPE.sub(lambda m: "\\".join(g for g in m.groups() if g is not None), text)


def unescaped(text: str) -> str:
    """Undo ``escaped``."""
    return _UNESCAPE.sub(lambda m: "".join(g for g in m.groups() if g is not None), text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before, in and after a turn's text."""
    name = escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{BEGIN}{name}\n", escaped(text), f"{END}\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of the turns in a formatted window."""
    out = []
    for part in formatted.split(BEGIN)[1:]:
        role, _, text = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        out.append((role, unescaped(text[:-len(END) - 1])))
    return out


def turn_windows(sizes: list[int], known: int, system: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """``(first repeated, first new, end)`` turn of each window.

    The first ``known`` turns were new in an earlier segment.  History gives way
    when it leaves no room; a turn that exceeds the budget by itself is alone.
    """
    sums = np.concatenate([[0], np.cumsum(sizes)])
    start = known
    while start < len(sizes):
        back = int(np.searchsorted(sums, sums[start] - history))
        if system + sums[start + 1] - sums[back] > budget:
            back = start
        end = max(start + 1, int(np.searchsorted(sums, sums[back] + budget - system, "right")) - 1)
        yield back, start, end
        start = end


def format_conversations(turns: DataFrame, ranks_path: str, budget: int = BUDGET_TOKENS,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """Format rows ``(conv_id, turn, role, text)`` into windows of at most ``budget`` tokens.

    Returns ``conv_id, segment, window`` (the order of a conversation's
    windows), ``text``, ``repeated_turns`` (turns at its start that an earlier
    window held as new, the system turn included), ``n_tokens`` and the spans
    under the loss mask as ``loss_start`` and ``loss_end`` (code points).

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty, rows
    without a conversation id are left out, and other columns are not read.
    The system turn is the first turn if its role is ``system``.
    """
    @F.pandas_udf(T.LongType())
    def count(roles: pd.Series, texts: pd.Series) -> pd.Series:
        encoding = load_encoding(ranks_path)
        return pd.Series([len(plain_ids("".join(turn_parts(*x)), encoding)) for x in zip(roles, texts)], dtype="int64")

    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", count("role", "text")).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))

    # Prefix sums in two levels, so that no task orders a whole long conversation.
    order = ["turn", "role", "text"]
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("total"), F.min(F.struct(*order, "tokens")).alias("top"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.select(
        "conv_id", "block", (F.sum("total").over(by_block) - F.col("total")).alias("before"),
        F.first("top").over(by_block).alias("top"))
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    length = SEGMENT_WINDOWS * budget
    placed = rows.withColumn("upto", F.sum("tokens").over(inside)).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(*order)))
    placed = placed.join(blocks, ["conv_id", "block"]).withColumn("upto", F.col("upto") + F.col("before"))
    segment = F.floor((F.col("upto") - F.col("tokens")) / length)
    is_top = (F.col("place") == 1) & (F.col("before") == 0)
    system = F.when(F.col("top.role") == "system", F.col("top.text"))
    # Turns near the end of a segment are history for the next one as well.
    spread = F.when(F.col("upto") > (segment + 1) * length - history, F.array(segment, segment + 1)).otherwise(F.array(segment))
    dealt = placed.select(
        "conv_id", "block", "place", "role", "text", "tokens", segment.alias("own"), is_top.alias("is_top"),
        system.alias("system"), F.col("top.tokens").alias("system_tokens"), F.explode(spread).alias("segment"))

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flow = (row for frame in frames for row in frame.itertuples(index=False))
        held: list[tuple] = []
        for (conv, part), group in groupby(flow, key=lambda r: (r.conv_id, r.segment)):
            held += _segment_windows(conv, part, list(group), budget, history)
            if len(held) >= 256:
                yield pd.DataFrame(held, columns=WINDOWS.names)
                held = []
        yield pd.DataFrame(held, columns=WINDOWS.names)

    return dealt.repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", "block", "place").mapInPandas(build, WINDOWS)


def _segment_windows(conv: int, segment: int, rows: list, budget: int, history: int) -> list[tuple]:
    """The windows of one segment, as rows of ``WINDOWS``."""
    system = rows[0].system
    top = [] if system is None else ["".join(turn_parts("system", system))]
    top_tokens = int(rows[0].system_tokens) if top else 0
    first = bool(top) and bool(rows[0].is_top) and rows[0].own == segment
    body = [r for r in rows if not (top and r.is_top)]
    known = sum(r.own != segment for r in body)
    spans = list(turn_windows([r.tokens for r in body], known, top_tokens, budget, history))
    if first and not spans:
        spans = [(0, 0, 0)]
    out = []
    for number, (back, start, end) in enumerate(spans):
        text, at, begins, ends = list(top), sum(map(len, top)), [], []
        for i in range(back, end):
            before, own, after = turn_parts(body[i].role, body[i].text)
            if i >= start and body[i].role == "assistant":
                begins.append(at + len(before))
                ends.append(at + len(before) + len(own))
            text += [before, own, after]
            at += len(before) + len(own) + len(after)
        repeated = start - back + len(top) - (first and number == 0)
        tokens = top_tokens + sum(r.tokens for r in body[back:end])
        out.append((conv, segment, number, "".join(text), repeated, tokens, begins, ends))
    return out


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row per conversation.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break) cover
    every turn once; ``loss_chars`` and ``loss_sha256`` the unescaped text under
    the loss mask; ``formatted_chars`` all window texts.  Windows are read in
    order and only running digests are held, whatever a conversation's length.
    """
    schema = T.StructType([
        T.StructField("conv_id", T.LongType()), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flow = (row for frame in frames for row in frame.itertuples(index=False))
        done: list[tuple] = []
        for conv, group in groupby(flow, key=lambda r: r.conv_id):
            all_turns, targets, n_turns, loss, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in group:
                new = read_turns(row.text)[row.repeated_turns:]
                for role, text in new:
                    all_turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                for start, end in zip(row.loss_start, row.loss_end):
                    target = unescaped(row.text[start:end])
                    targets.update(target.encode("utf-8", "replace"))
                    loss += len(target)
                n_turns += len(new)
                chars += len(row.text)
            done.append((conv, n_turns, all_turns.hexdigest(), loss, targets.hexdigest(), chars))
            if len(done) >= 4_096:
                yield pd.DataFrame(done, columns=schema.names)
                done = []
        yield pd.DataFrame(done, columns=schema.names)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window").mapInPandas(digest, schema)
