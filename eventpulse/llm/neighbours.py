"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards of bounded size.  In each shard a directed graph
is built: a greedy search for every vector proposes neighbours, and robust
pruning keeps a diverse few, dropping a candidate when a kept neighbour is
clearly nearer to it than the vector itself.  A query runs a beam search through every
shard's graph, and the best of all shards win.

Inner products become distances by one more coordinate that gives all vectors
the same norm, so the graph has the usual geometry.  Equal vectors are one node
that remembers its smallest ids, which makes thousands of copies harmless.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.session import cut_lineage

SHARD_VECTORS = 8_192
QUERY_BLOCK = 65_536
DEGREE = 24
BEAM = 80
RELAXATION = 1.2
BATCH = 256


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest nodes found for each query, nearest first, and their squared distances.

    All queries advance together; in each step every query expands the nearest
    node on its beam that it hasn't expanded.  Missing places hold node -1.
    """
    n, m = len(points), len(queries)
    rows = np.arange(m)
    norms = (points**2).sum(1)
    nodes = np.full((m, beam), -1)
    far = np.full((m, beam), np.inf, np.float32)
    done = np.ones((m, beam), bool)
    seen = np.zeros((m, n + 1), bool)
    nodes[:, 0], far[:, 0], done[:, 0] = entry, norms[entry] - 2 * queries @ points[entry], False
    seen[:, entry] = seen[:, n] = True
    active = rows
    while len(active):
        pick = np.where(done[active], np.inf, far[active]).argmin(1)
        done[active, pick] = True
        near = graph[nodes[active, pick]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        near = np.where(fresh, near, 0)
        d = norms[near] - 2 * np.einsum("ijk,ik->ij", points[near], queries[active], optimize=True)
        d[~fresh] = np.inf
        all_far = np.concatenate([far[active], d], 1)
        best = np.argpartition(all_far, beam - 1, 1)[:, :beam]
        held = (all_far, np.concatenate([nodes[active], near], 1), np.concatenate([done[active], ~fresh], 1))
        far[active], nodes[active], expanded = (np.take_along_axis(x, best, 1) for x in held)
        done[active] = expanded | ~np.isfinite(far[active])
        active = active[~done[active].all(1)]
    order = np.argsort(far, 1, kind="stable")
    far, nodes = np.take_along_axis(far, order, 1), np.take_along_axis(nodes, order, 1)
    return np.where(np.isfinite(far), nodes, -1), far + (queries**2).sum(1)[:, None]


def robust_prune(points: np.ndarray, node: int, candidates: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """At most ``degree`` of the candidates, near ones first, none much nearer to a kept one than to ``node``."""
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != node)])
    own = points[candidates]
    far = ((own - points[node])**2).sum(1)
    order = np.argsort(far, kind="stable")[:4 * degree]
    candidates, own, far = candidates[order], own[order], far[order]
    norms = (own**2).sum(1)
    between = relaxation**2 * (norms[:, None] + norms[None, :] - 2 * own @ own.T)
    alive, kept = np.ones(len(candidates), bool), []
    for i in range(len(candidates)):
        if alive[i]:
            kept.append(i)
            if len(kept) == degree:
                break
            alive &= between[i] > far
    return candidates[kept]


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM,
                relaxation: float = RELAXATION) -> tuple[np.ndarray, int]:
    """Neighbour lists (padded with the number of points) and the entry node.

    Points are inserted in random order, a growing batch at a time: searches
    run on the graph so far.  Back links may double a list before it is pruned
    to ``degree`` again, which keeps prunings rare.
    """
    n = len(points)
    graph = np.full((n, 2 * degree), n)
    entry = int(((points - points.mean(0))**2).sum(1).argmin())
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    at = 1
    while at < n:
        batch = order[at:at + min(BATCH, at)]
        found, _ = beam_search(points, graph, entry, points[batch], beam)
        back: dict[int, list[int]] = {}
        for node, near in zip(batch.tolist(), found):
            kept = robust_prune(points, node, near, degree, relaxation)
            graph[node, :len(kept)] = kept
            for k in kept.tolist():
                back.setdefault(k, []).append(node)
        for node, new in back.items():
            held = graph[node][graph[node] < n]
            if len(held) + len(new) > 2 * degree:
                kept = robust_prune(points, node, np.concatenate([held, new]), degree, relaxation)
            else:
                kept = np.concatenate([held, new])
            graph[node] = n
            graph[node, :len(kept)] = kept
        at += len(batch)
    return graph, entry


def usable(vector: Column) -> Column:
    """True for vectors with finite components that aren't all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS,
                       beam: int = BEAM) -> DataFrame:
    """For every row that ``queries`` selects, the ``k`` other rows with the largest inner product.

    One row ``(query_id, rank, vec_id, score)`` per neighbour, nearest first,
    ties to the smaller id; scores are computed in double precision from the
    original vectors.  Rows without an id and vectors that are null, zero or
    hold null or non-finite components take no part; vectors of different
    lengths are never compared.  Repeated ids count once per different vector.
    """
    rows = vectors.withColumn("_query", F.coalesce(queries, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
        "_query").filter(F.col("id").isNotNull() & usable(F.col("vector")))
    # A query leaves itself out, so k + 1 ids stand for any number of copies.
    least = F.slice(F.array_sort(F.collect_set("id")), 1, k + 1)
    copies = rows.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(64)).alias("_salt")).agg(least.alias("ids"))
    nodes = copies.groupBy("vector").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids"))
    nodes = cut_lineage(nodes.withColumn("size", F.size("vector")), "vector-nodes")
    asked = cut_lineage(rows.filter("_query").select(F.col("id").alias("query_id"), "vector").distinct(), "queries")

    counts = {r["size"]: r["count"] for r in nodes.groupBy("size").count().collect()}
    longest = nodes.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    per_size = F.create_map(*(F.lit(x) for size, n in counts.items() for x in (size, math.ceil(n / shard_vectors)))) \
        if counts else F.create_map(F.lit(0), F.lit(1))
    shards = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), per_size[F.col("size")]))

    graph_type = T.StructType([
        *shards.schema.fields, T.StructField("node", T.IntegerType()), T.StructField("entry", T.IntegerType()),
        T.StructField("near", T.ArrayType(T.IntegerType()))])

    def lifted(x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (x**2).sum(1), 0))
        return (np.column_stack([x, rest]) / math.sqrt(longest)).astype(np.float32)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ids", key=lambda s: s.str[0], ignore_index=True)
        graph, entry = build_graph(lifted(np.stack(pdf["vector"])), beam=beam)
        return pdf.assign(node=np.arange(len(pdf), dtype=np.int32), entry=np.int32(entry), near=list(graph.astype(np.int32)))

    graphs = cut_lineage(shards.groupBy("size", "shard").applyInPandas(build, graph_type), "graphs")

    found_type = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                               T.StructField("score", T.DoubleType())])

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("node", ignore_index=True)
        exact, graph = np.stack(shard["vector"]), np.stack(shard["near"])
        points, entry, ids = lifted(exact), int(shard["entry"][0]), shard["ids"].tolist()
        out: list[tuple[int, int, float]] = []
        for at in range(0, len(block), BATCH):
            part = block.iloc[at:at + BATCH]
            asked_for = np.stack(part["vector"])
            unit = asked_for / np.sqrt((asked_for**2).sum(1, keepdims=True))
            found, _ = beam_search(points, graph, entry, np.column_stack([unit, np.zeros(len(unit))]).astype(np.float32), beam)
            for query, vector, near in zip(part["query_id"], asked_for, found):
                near = near[near >= 0]
                scores = (exact[near] * vector).sum(1)
                own = [(-s, i) for s, j in zip(scores.tolist(), near.tolist()) for i in ids[j] if i != query]
                out += [(query, i, -s) for s, i in sorted(own)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # Every block of queries meets every shard of its vector length once.
    left = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("size", F.size("vector")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), per_size[F.col("size")].cast("long") - 1))).withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    keys = ["size", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, found_type)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
