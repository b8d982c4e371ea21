"""Document fingerprints by winnowing, as column expressions.

A text is read as units: words, with longer runs of letters cut into
``UNIT_CHARS`` characters.  Every ``GRAM`` consecutive units are hashed, and of
every ``WINDOW`` consecutive gram hashes the smallest is kept, the rightmost on
ties, with its position.  Any passage of ``GRAM + WINDOW - 1`` units that two
texts share therefore leaves at least one equal hash in both fingerprints.

Gram hashes and window minima are built by doubling: runs of 1, 2, 4, ... units
are combined from runs of half the length, so the work per unit grows with the
logarithm of the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_CHARS = 8
GRAM = 4
WINDOW = 8
# A kept value is ``hash << 30 - position``: ordered by hash, then rightmost
# first.  A text can't have more positions than that.
POSITION_BITS = 30


def _doubled(df: DataFrame, column: str, length: int, combine) -> DataFrame:
    """Replace each element by the combination of the ``length`` elements from there on."""
    step = 1
    while step < length:
        rest = F.slice(column, F.lit(step + 1), F.greatest(F.size(column) - step, F.lit(0)))
        df = df.withColumn(column, F.zip_with(column, rest, combine))
        step *= 2
    return df


def with_fingerprint(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text_col``: an array of packed hashes with positions.

    Null, empty and blank texts have an empty one.  A text shorter than a gram
    is hashed as it is, and one shorter than a window keeps its smallest hash.
    """
    units = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(rf"\S{{1,{UNIT_CHARS}}}"), F.lit(0))
    df = df.withColumn(out_col, F.transform(units, lambda unit: F.xxhash64(unit)))
    df = _doubled(df, out_col, GRAM, lambda a, b: F.xxhash64(a, b))
    grams = F.slice(out_col, F.lit(1), F.greatest(F.size(out_col) - (GRAM - 1), F.least(F.size(out_col), F.lit(1))))
    df = df.withColumn(out_col, F.transform(grams, lambda h, i: F.shiftleft(
        F.shiftright(h, POSITION_BITS + 1), POSITION_BITS) - i))
    df = _doubled(df, out_col, WINDOW, lambda a, b: F.least(a, b))
    full = F.greatest(F.size(out_col) - (WINDOW - 1), F.least(F.size(out_col), F.lit(1)))
    return df.withColumn(out_col, F.array_distinct(F.slice(out_col, F.lit(1), full)))


def gram_hash(value: Column) -> Column:
    """The hash in a packed fingerprint value."""
    return F.shiftright(value + ((1 << POSITION_BITS) - 1), POSITION_BITS)


def gram_position(value: Column) -> Column:
    """The position, in units from 0, in a packed fingerprint value."""
    return F.shiftleft(gram_hash(value), POSITION_BITS) - value


def likeness(a: str, b: str) -> Column:
    """Share of distinct hashes that two fingerprints have in common; 1 if both are empty.

    Null counts as empty.
    """
    nothing = F.array().cast("array<bigint>")
    one, two = (F.transform(F.coalesce(F.col(c), nothing), gram_hash) for c in (a, b))
    both = F.size(F.array_intersect(one, two))
    either = F.size(F.array_union(one, two))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint as ``hash:position`` pairs in order, joined by commas."""
    return F.array_join(F.transform(
        fingerprint, lambda v: F.concat_ws(":", F.hex(gram_hash(v)), gram_position(v).cast("string"))), ",")
