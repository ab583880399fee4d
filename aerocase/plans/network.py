"""The route network: airports and states linked by flights.

Flights are first reduced to distinct links (or to flight counts per link),
which are bounded by the number of airport pairs however many flights there
are; the iterative graph operators then run over those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.functions.columns import match_key
from aerocase.operators import graph
from aerocase.operators.joins import sized_broadcast
from aerocase.plans.warehouse import Warehouse


def _airport_links(wh: Warehouse) -> DataFrame:
    """(src, dst, weight): flight counts per ordered pair of airport codes."""
    per = wh.flight.groupBy("origin_airport_id", "destination_airport_id").agg(F.count(F.lit(1)).alias("weight"))
    codes = wh.airport.select("airport_id", "code")
    per = per.join(sized_broadcast(codes.toDF("origin_airport_id", "src")), "origin_airport_id")
    per = per.join(sized_broadcast(codes.toDF("destination_airport_id", "dst")), "destination_airport_id")
    return per.select("src", "dst", "weight")


def airport_components(wh: Warehouse) -> DataFrame:
    """(code, component, size): connected components of airports linked by flights in either direction.

    A component is named by its smallest airport code in code-point order.
    """
    links = _airport_links(wh).checkpoint(eager=True)
    comp = graph.connected_components(links, "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").orderBy("v").select(F.col("v").alias("code"), "component", "size")


def busiest_origin_state_code(wh: Warehouse) -> str:
    """Code of the state with the most departures (lowest id on ties)."""
    per = wh.flight.groupBy("origin_state_id").agg(F.count(F.lit(1)).alias("n"))
    top = per.orderBy(F.desc("n"), "origin_state_id").limit(1)
    return top.join(wh.state, top.origin_state_id == wh.state.state_id).select("code").first()[0]


def state_hops_from_origin(wh: Warehouse, state_code: str) -> DataFrame:
    """(name, hops): fewest directed flight legs from the state(s) matching ``state_code``.

    The code matches ignoring case and accents; every matching state row is a start.
    """
    links = wh.flight.select(F.col("origin_state_id").alias("src"), F.col("destination_state_id").alias("dst")).distinct()
    starts = wh.state.where(match_key(F.col("code")) == match_key(F.lit(state_code))).select(F.col("state_id").alias("v"))
    hops = graph.bfs_hops(links.checkpoint(eager=True), starts, "src", "dst")
    out = hops.join(sized_broadcast(wh.state.select(F.col("state_id").alias("v"), "name")), "v")
    return out.orderBy("hops", "v").select("name", "hops")


def airport_rank_scores(wh: Warehouse, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """(code, score): PageRank of airports over links weighted by flight counts."""
    links = _airport_links(wh).checkpoint(eager=True)
    vertices = links.select(F.col("src").alias("v")).unionByName(links.select(F.col("dst").alias("v"))).distinct()
    scores = graph.pagerank(links, vertices, damping=damping, tolerance=tolerance)
    return scores.orderBy(F.desc("score"), "v").select(F.col("v").alias("code"), "score")
