"""Equal-width histograms whose edges are shared by several series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.session import cut_lineage


def shared_edge_histogram(df: DataFrame, edge_keys: list[str], series_keys: list[str],
                          value: str, bins: int, spine: DataFrame | None = None,
                          count_name: str = "count") -> DataFrame:
    """Counts per ``edge_keys + series_keys + bin`` with every bin present.

    Edges ``lo``/``hi`` are the min and max of ``value`` over all series of one
    ``edge_keys`` group; ``bin = min(bins, 1 + floor(bins * (x - lo) / (hi - lo)))``
    so the maximum lands in the last bin, and every value is in bin 1 when
    ``hi == lo``.  ``spine`` lists the series (``edge_keys + series_keys``) that
    must appear even with no values; by default the series present in ``df``.
    """
    data = df.where(F.col(value).isNotNull())
    # Stored first, so their small size is known and the values aren't shuffled by the few edge keys.
    edges = cut_lineage(data.groupBy(*edge_keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")), "edges")
    width = F.col("_hi") - F.col("_lo")
    binned = data.join(edges, edge_keys).withColumn(
        "bin",
        F.when(width == 0, F.lit(1)).otherwise(
            F.least(F.lit(bins), 1 + F.floor(bins * (F.col(value) - F.col("_lo")) / width))
        ).cast("int"))
    counts = binned.groupBy(*edge_keys, *series_keys, "bin").agg(F.count(F.lit(1)).alias(count_name))
    series = spine if spine is not None else data.select(*edge_keys, *series_keys).distinct()
    grid = (series.join(edges, edge_keys)
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .withColumn("bin_start", F.col("_lo") + (F.col("bin") - 1) * width / bins))
    return (grid.join(counts, [*edge_keys, *series_keys, "bin"], "left")
            .select(*edge_keys, *series_keys, "bin", "bin_start",
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))
