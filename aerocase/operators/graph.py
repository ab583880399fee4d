"""Iterative graph operators over edge DataFrames.

Each iteration is one distributed join and aggregate; loops run until
nothing changes (no fixed iteration cap), and each iteration's state is
checkpointed to the shared checkpoint folder, so the plan's lineage stays
short and lost executors recompute from the last checkpoint, not from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.operators.joins import small_enough
from aerocase.session import checkpoint_root


def _star_round(edges: DataFrame) -> DataFrame:
    """Edges (a, b), b the smaller vertex, moved towards the smallest vertex of their component.

    First each edge hangs from the smallest neighbour of its smaller end, then the
    smaller neighbours of each vertex hang from the smallest of them.
    """
    least = lambda e: e.groupBy("a").agg(F.min("b").alias("least"))
    far = edges.join(least(edges).withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()
    near = far.join(least(far), "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
    return near.select("e.*").where("a != b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component): the smallest vertex reachable from each vertex along undirected edges.

    Edges are contracted to stars around the smallest vertex of each component,
    in rounds that grow with the logarithm of the longest chain, not with its length.
    Edges are de-duplicated first, so a busy pair of vertices costs one edge, not
    one per flight.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(src).alias("v"), F.col(dst).alias("w"))
    vertices = ends.select("v").unionByName(ends.select(F.col("w").alias("v"))).distinct()
    stars = ends.where("v != w").select(F.greatest("v", "w").alias("a"), F.least("v", "w").alias("b")).distinct().checkpoint(eager=True)
    # Two sums of hashes tell whether a round changed any edge.
    content = lambda e: e.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(i), "a", "b").cast("decimal(20,0)")) for i in range(2)]).first()
    before, now = None, content(stars)
    while now != before:
        stars = _star_round(stars).checkpoint(eager=True)
        before, now = now, content(stars)
    return vertices.join(stars.toDF("v", "component"), "v", "left").select("v", F.coalesce("component", "v").alias("component"))


def bfs_hops(edges: DataFrame, starts: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, hops): fewest directed edges from any start vertex; starts have 0.

    Frontier expansion: each round follows the edges leaving the newest
    vertices and keeps targets not reached before. Unreachable vertices are absent.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint(eager=True)
    reached = starts.select(F.col("v"), F.lit(0).alias("hops")).distinct().checkpoint(eager=True)
    frontier = reached
    hops = 0
    while frontier.limit(1).count() > 0:
        hops += 1
        nxt = (
            frontier.select(F.col("v").alias("a"))
            .join(e, "a")
            .select(F.col("b").alias("v"))
            .distinct()
            .join(reached.select("v"), "v", "left_anti")
            .select("v", F.lit(hops).alias("hops"))
            .checkpoint(eager=True)
        )
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return reached.select("v", F.col("hops").cast("int").alias("hops"))


def pagerank(
    weighted_edges: DataFrame,
    vertices: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
) -> DataFrame:
    """(vertex, score): weighted PageRank with dangling mass spread evenly; scores sum to 1.

    score(b) = (1-d)/N + d * (sum_a score(a) * w(a,b) / out(a) + dangling / N),
    iterated from the uniform vector until the L1 change falls below ``tolerance``.
    The edges are dealt by their target once; each iteration sends the scores to
    them, so what it shuffles grows with the vertices, not with the edges.
    """
    spark = weighted_edges.sparkSession
    checkpoint_root(spark)
    v = vertices.select(F.col("v")).distinct().checkpoint(eager=True)
    n = v.count()
    w = weighted_edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), F.col(weight).cast("double").alias("w"))
    w = w.groupBy("a", "b").agg(F.sum("w").alias("w"))
    out_w = w.groupBy("a").agg(F.sum("w").alias("out"))
    trans = w.join(out_w, "a").select("a", "b", (F.col("w") / F.col("out")).alias("p")).repartition("b").checkpoint(eager=True)
    has_out = out_w.select(F.col("a").alias("v"), F.lit(True).alias("has_out")).checkpoint(eager=True)
    scores = v.select("v", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    # Every iteration has one score for each vertex, so one check serves them all.
    sent = F.broadcast if small_enough(scores) else lambda s: s
    while True:
        dangling = (
            scores.join(has_out, "v", "left").where(F.col("has_out").isNull()).agg(F.sum("score")).first()[0] or 0.0
        )
        base = (1.0 - damping) / n + damping * dangling / n
        flow = trans.join(sent(scores.withColumnRenamed("v", "a")), "a").groupBy(F.col("b").alias("v")).agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow")
        )
        nxt = v.join(flow, "v", "left").select(
            "v", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score")
        )
        nxt = nxt.checkpoint(eager=True)
        delta = nxt.join(scores.withColumnRenamed("score", "old"), "v").agg(
            F.sum(F.abs(F.col("score") - F.col("old")))
        ).first()[0]
        scores = nxt
        if delta < tolerance:
            return scores
