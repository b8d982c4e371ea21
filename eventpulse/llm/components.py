"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, root)`` for every id in a link, ``root`` being the smallest id it reaches.

    Alternates two star operations: first every id hands its larger neighbours
    to its smallest neighbour, then every id hands its smaller ones.  Links
    turn into stars around the roots in a logarithmic number of steps.  Only
    minima are aggregated, so a hub with very many links is no large group, and
    each step is stored, so a lost executor costs one step at most.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct()
    links = cut_lineage(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(links.join(least, "u").select("u", F.col("m").alias("v"))).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        links = cut_lineage(
            small.select("u", F.col("m").alias("v"))
            .union(small.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
        roots.select("id", F.col("id").alias("root")))
