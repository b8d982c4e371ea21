"""Scalar column expressions: time slots, ratios, rounding, deviations, hashing, text.

Each function maps Columns to a Column so it composes with any select or
aggregate and stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_slot(time: ColumnOrName, minutes: int = 15) -> Column:
    """Start of the tumbling ``minutes`` slot holding ``time`` (type kept, NTZ stays NTZ)."""
    return F.window(col(time), f"{minutes} minutes").start


def action_flag(action: str) -> Column:
    """1 for rows whose ``action`` is exactly ``action`` (case and spaces matter), else 0.

    A null action counts as 0, never null, so sums over any group stay numbers.
    """
    return F.when(F.col("action") == action, F.lit(1)).otherwise(F.lit(0))


def epoch_micros(time: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the calendar day and the clock fields, so no value passes
    through the session time zone (a zone with daylight saving would
    otherwise shift some differences by an hour).
    """
    t = col(time)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return days * 86_400_000_000 + clock + micros


def epoch_seconds(time: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp (zone-independent)."""
    return F.floor(epoch_micros(time) / 1_000_000).cast("long")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Zone-less timestamp ``micros`` after 1970-01-01 00:00 (inverse of ``epoch_micros``)."""
    m = col(micros)
    days = F.floor(m / 86_400_000_000).cast("int")
    rest = (m - days.cast("long") * 86_400_000_000).cast("decimal(18,0)") / 1_000_000
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def slot_floor_expr(time: ColumnOrName, minutes: int = 15) -> Column:
    """Start of the slot holding ``time`` by arithmetic (null stays null, no row filter).

    Unlike ``window``, this keeps rows whose time is null, which matters for
    one-row aggregates; it works on epoch offsets, so the session time zone
    plays no part.
    """
    step = minutes * 60 * 1_000_000
    return from_epoch_micros(F.floor(epoch_micros(time) / step) * step)


def slot_label(slot: ColumnOrName) -> Column:
    """Clock label ``HH:mm`` of a slot start."""
    return F.date_format(col(slot), "HH:mm")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round2(x: ColumnOrName) -> Column:
    """Round to 2 decimals as ``rint(100 * x) / 100``: half to even on the binary value.

    This matches how pandas rounds a float64 (8.345 -> 8.35), unlike
    ``bround`` which works on the decimal text (8.345 -> 8.34).
    """
    return F.rint(col(x) * 100.0) / 100.0


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0) -> Column:
    """``scale * num / den`` rounded to 2 decimals; null when ``den`` is 0."""
    return round2(ratio(col(num) * scale, den))


def symmetric_deviation(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``1 - min/max`` of two non-negative values, in [0, 1].

    Null when either value is null or both are 0 (``least`` alone would
    ignore a null input, so the null test is explicit).
    """
    a, b = col(a), col(b)
    dev = 1.0 - F.try_divide(F.least(a, b).cast("double"), F.greatest(a, b).cast("double"))
    return F.when(a.isNotNull() & b.isNotNull(), dev)


def relative_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """``1 - value / previous``; positive means a fall, null when previous is 0 or null."""
    return 1.0 - ratio(value, previous)


def percent_deviation(older: ColumnOrName, latest: ColumnOrName) -> Column:
    """``100 * (older - latest) / older`` rounded to 2 decimals; positive means a fall."""
    return round2(ratio((col(older) - col(latest)) * 100.0, older))


def hash_bucket(key: ColumnOrName, buckets: int = 50, seed_text: str = "bucket") -> Column:
    """Stable bucket ``0..buckets-1`` of a key, the same in every job and run."""
    return F.pmod(F.xxhash64(F.lit(seed_text), col(key)), F.lit(buckets)).cast("int")


def decimal_text(x: ColumnOrName) -> Column:
    """Shortest round-trip decimal text of a double (``'77.03'``, ``'-25.0'``)."""
    return col(x).cast("double").cast("string")


def whole_or_decimal_text(x: ColumnOrName, whole: Column) -> Column:
    """Text of ``x`` without a fraction when ``whole`` is true, else as ``decimal_text``."""
    return F.when(whole, col(x).cast("double").cast("long").cast("string")).otherwise(decimal_text(x))


def percent_text(x: ColumnOrName) -> Column:
    """``'12.5%'``: shortest decimal with at least one fractional digit, and a percent sign."""
    return F.when(col(x).isNotNull(), F.concat(decimal_text(x), F.lit("%")))
