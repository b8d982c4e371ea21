"""Removal of line runs that repeat earlier text of the corpus.

The corpus is one long sequence of line ids, and its suffixes are sorted by
distributed prefix doubling: once the runs of ``h`` lines have ranks, a run of
``2 * h`` lines is ranked by the ranks of its halves.  Suffixes of equal rank are
an interval of the suffix array with a common prefix of at least that length.
Suffixes that share their prefix with no other drop out at once, so only
repeated text is sorted any further.

Every copy but the first of an interval repeats earlier text; where it has enough
words, its lines are deleted.  Common prefixes of a length in between are
intervals of two overlapping ranks.  Once runs have more lines than a deletion needs
words, longer ones only cover the same lines again, so the order ends there.

Shorter runs are ordinary text where they are rare, but boilerplate (licence
lines, closings, menu entries) where a good share of all texts holds them.  Each line
of such a run is then held by as many texts, so counting texts by line finds
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.llm.batches import free_names
from eventpulse.session import cut_lineage

# Shorter repeated runs are ordinary text, unless a good share of texts holds them.
LEAST_WORDS = 10
# A hundredth finds what a site or licence adds to its pages.  Corpora of less than
# some thousand texts need more, as two texts may already be a hundredth of them.
COMMON_SHARE = 0.01
# Closing braces, ``return x;`` and other lines without three words in a row are never boilerplate.
PHRASE = r"\p{L}+\s+\p{L}+\s+\p{L}+"

# Blank lines belong to the line before them.
LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
BLANKS = " \t\n\r\f\x0b"
# An interval with more than this share of all suffixes is dealt to several tasks.
HOT_SHARE = 0.001


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          least_words: int = LEAST_WORDS, common_share: float = COMMON_SHARE) -> DataFrame:
    """Delete every line that is part of a run of ``least_words`` words or more that occurs earlier.

    A line with a phrase of three words that at least ``common_share`` of all
    different texts hold (two at least) is deleted after its first copy however short it is.  Earlier means
    in a document with a smaller id, or further up in the same
    one.  Blank lines and white space at line ends make no difference; blank
    lines go with the line before them.  Adds ``removed_lines``.  Null texts, empty texts and rows without an
    id are returned as they are.  Equal rows with one id count as one document,
    so neither is emptied by the other.  A document that only repeats earlier
    text ends up empty.  Other columns, whatever their names, are kept.
    """
    text, owner = F.col(text_col), F.xxhash64(F.col(text_col))
    known = docs.filter(F.col(id_col).isNotNull() & text.isNotNull())
    lines = known.select(
        F.col(id_col).alias("doc"), owner.alias("version"), F.posexplode(F.split(text, LINE_BREAK)).alias("line", "content"))
    content = F.rtrim("content", F.lit(BLANKS))
    lines = lines.select("doc", "version", "line", F.xxhash64(content).alias("name"),
                         F.regexp_count(content, F.lit(r"\S+")).alias("words"), content.rlike(PHRASE).alias("phrase"))

    own = Window.partitionBy("doc", "version").orderBy("line")
    # Words are counted up to each line, so a run's words are a difference.
    runs = _ranked(lines, ["name"], "words", "phrase").distinct().withColumn("end", F.sum("words").over(own)).select(
        "doc", "version", "line", "rank", "repeats", "phrase", (F.col("end") - F.col("words")).alias("begin"), "end")
    runs, length = cut_lineage(runs, "line-runs"), 1
    texts = known.select(owner.alias("version")).distinct().count()
    removed = _joined_runs(_common_lines(runs, max(2, common_share * texts)), length)
    while True:
        long_enough = F.col("end") - F.col("begin") >= least_words
        removed = removed.unionByName(_joined_runs(runs.filter(F.col("repeats") & long_enough), length))
        # The first line of a text may be blank, so a run can have a word less than lines.
        if length > least_words or runs.isEmpty():
            break
        if length > 1:
            removed = removed.unionByName(_runs_in_between(runs, length, least_words))
        # A run of twice the length takes in the run that starts where this one ends.
        ahead = own.rangeBetween(length, length)
        doubled = runs.select(
            "doc", "version", "line", F.col("rank").alias("head"), F.first("rank").over(ahead).alias("tail"),
            "begin", F.first("end").over(ahead).alias("end")).filter("tail is not null")
        runs = cut_lineage(_ranked(doubled, ["head", "tail"], "begin", "end"), "line-runs")
        length *= 2

    of_doc, of_version, cut_col, lines_col, kept_col = free_names(docs, "doc", "version", "cut", "lines", "kept")
    cuts = removed.groupBy(F.col("doc").alias(of_doc), F.col("version").alias(of_version)).agg(
        F.array_distinct(F.flatten(F.collect_list("cut"))).alias(cut_col))
    joined = docs.join(cuts, (F.col(id_col) == F.col(of_doc)) & (owner == F.col(of_version)), "left")
    cut = F.col(cut_col).isNotNull()
    # The lines are stored as a column first, since they are looked up by place.
    return (joined.withColumn(lines_col, F.when(cut, F.split(text, LINE_BREAK)))
            .withColumn(kept_col, F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), F.col(cut_col)))
            .withColumn(text_col, F.when(cut, F.array_join(
                F.transform(kept_col, lambda i: F.get(lines_col, i)), "\n")).otherwise(text))
            .withColumn("removed_lines", F.coalesce(F.size(cut_col), F.lit(0)))
            .drop(of_doc, of_version, cut_col, lines_col, kept_col))


def _ranked(runs: DataFrame, key: list[str], *carried: str) -> DataFrame:
    """Runs whose ``key`` occurs more than once, with its ``rank``; ``repeats`` marks all but the first copy.

    Ranks follow the order of the keys.
    """
    place = F.struct("doc", "version", "line")
    intervals = runs.groupBy(*key).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n")).filter("first < last")
    intervals = cut_lineage(intervals.drop("last").orderBy(*key).withColumn("rank", F.monotonically_increasing_id()),
                            "line-intervals")
    return _of_intervals(runs, intervals, key).select(
        "doc", "version", "line", "rank", *carried, (place > F.col("first")).alias("repeats"))


def _of_intervals(runs: DataFrame, intervals: DataFrame, key: list[str]) -> DataFrame:
    """Runs joined with their interval in the stored table ``intervals``, where ``n`` counts its runs.

    An interval of many runs, such as those that begin with a very common line, is joined in several parts.
    """
    suffixes = intervals.agg(F.sum("n")).first()[0] or 0
    parts = F.ceil(F.col("n") / F.lit(max(1.0, HOT_SHARE * suffixes)))
    # At most 1 / HOT_SHARE intervals can be that large, so this side is small at any size.
    hot = intervals.select(*key, parts.alias("parts")).filter("parts > 1")
    dealt = runs.join(F.broadcast(hot), key, "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc", "line"), "parts"), F.lit(0).cast("long")))
    spread = intervals.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.join(spread, [*key, "part"])


def _common_lines(lines: DataFrame, many_texts: float) -> DataFrame:
    """Later copies of the phrases that at least ``many_texts`` different texts hold."""
    common = lines.filter("phrase").groupBy("rank").agg(
        F.count_distinct("version").alias("texts"), F.count(F.lit(1)).alias("n")).filter(F.col("texts") >= many_texts)
    return _of_intervals(lines.filter("repeats"), cut_lineage(common, "common-lines"), ["rank"])


def _joined_runs(starts: DataFrame, length: int) -> DataFrame:
    """Lines of the runs of ``length`` lines that begin at ``starts``, overlapping ones joined."""
    own = Window.partitionBy("doc", "version").orderBy("line")
    return starts.withColumn("run", F.col("line") - F.row_number().over(own)).groupBy("doc", "version", "run").agg(
        F.min("line").alias("from"), F.max("line").alias("to"),
    ).select("doc", "version", F.sequence("from", F.col("to") + (length - 1)).alias("cut"))


def _runs_in_between(runs: DataFrame, length: int, least_words: int) -> DataFrame:
    """Lines of repeated runs of more than ``length`` and less than ``2 * length`` lines.

    A run with too few words is extended, forwards and backwards, by the fewest
    lines that give it enough.  How far depends on the words alone, so all
    copies of a run are extended alike.
    """
    own = Window.partitionBy("doc", "version").orderBy("line")
    run = F.struct("line", "rank", "begin", "end")
    after = F.filter(F.collect_list(run).over(own.rangeBetween(1, length - 1)),
                     lambda r: r["end"] - F.col("begin") >= least_words)
    before = F.filter(F.collect_list(run).over(own.rangeBetween(1 - length, -1)),
                      lambda r: F.col("end") - r["begin"] >= least_words)
    pairs = runs.select("doc", "version", "begin", "end", run.alias("run"), after.alias("after"), before.alias("before"))
    pairs = pairs.filter(F.col("end") - F.col("begin") < least_words).select("doc", "version", F.explode(F.array(
        F.struct(F.col("run").alias("head"), F.get("after", F.lit(0)).alias("tail")),
        F.struct(F.try_element_at("before", F.lit(-1)).alias("head"), F.col("run").alias("tail")),
    )).alias("pair")).select("doc", "version", "pair.*").filter("head is not null and tail is not null")
    extended = pairs.select(
        "doc", "version", F.col("head.line").alias("line"), (F.col("tail.line") + (length - 1)).alias("to"),
        F.col("head.rank").alias("head"), F.col("tail.rank").alias("tail"),
        (F.col("tail.line") - F.col("head.line")).alias("apart")).distinct()
    return _ranked(extended, ["head", "tail", "apart"], "to").filter("repeats").select(
        "doc", "version", F.sequence("line", "to").alias("cut"))
