"""Generic operators checked against brute-force versions on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from aerocase.operators import graph
from aerocase.operators.joins import keyed_dimension, resolve_key, spelled_dimension
from aerocase.operators.keys import number_rows
from aerocase.operators.series import daily_delta
from aerocase.plans import load


def test_number_rows_dense_in_order(spark):
    rng = random.Random(7)
    words = [f"w{rng.randrange(10**6):06d}" for _ in range(500)]
    df = spark.createDataFrame([(w,) for w in set(words)], "name string").repartition(5)
    got = {r.name: r.id for r in number_rows(df, [F.col("name")], "id", start=3).collect()}
    expected = {w: i + 3 for i, w in enumerate(sorted(set(words)))}
    assert got == expected


def test_daily_delta_calendar_guard(spark):
    d = dt.date
    rows = [("s", d(2020, 3, 1), 10), ("s", d(2020, 3, 2), 15), ("s", d(2020, 3, 4), 20), ("s", d(2020, 3, 5), 18), ("t", d(2020, 3, 2), 4)]
    df = spark.createDataFrame(rows, "k string, date date, v long")
    got = {(r.k, r.date): r.new for r in daily_delta(df, ["k"], "date", "v", "new").collect()}
    assert got == {("s", d(2020, 3, 1)): 10, ("s", d(2020, 3, 2)): 5, ("s", d(2020, 3, 4)): 20, ("s", d(2020, 3, 5)): -2, ("t", d(2020, 3, 2)): 4}


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)] + [("Z1", "Z1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.v: r.component for r in graph.connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds, one_round = [], graph._star_round
    monkeypatch.setattr(graph, "_star_round", lambda e: rounds.append(1) or one_round(e))
    chain = spark.range(1, 10_000).selectExpr("id AS src", "id + 1 AS dst")
    apart = spark.createDataFrame([(20_000, 20_000), (20_002, 20_001)], "src long, dst long")
    found = graph.connected_components(chain.unionByName(apart)).groupBy("component").count().collect()
    assert {r["component"]: r["count"] for r in found} == {1: 10_000, 20_000: 1, 20_001: 2}
    assert len(rounds) < 25


def test_bfs_hops_match_brute_force(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (4, 4)]
    df = spark.createDataFrame(edges, "src int, dst int")
    starts = spark.createDataFrame([(1,)], "v int")
    got = {r.v: r.hops for r in graph.bfs_hops(df, starts).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 1), ("a", "a", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    verts = spark.createDataFrame([(v,) for v in "abcd"], "v string")
    got = {r.v: r.score for r in graph.pagerank(df, verts, tolerance=1e-13).collect()}
    nodes = "abcd"
    out = {a: sum(w for s, _, w in edges if s == a) for a in nodes}
    score = {v: 0.25 for v in nodes}
    for _ in range(500):
        dangling = sum(score[v] for v in nodes if out[v] == 0)
        score = {
            b: 0.15 / 4 + 0.85 * (sum(score[a] * w / out[a] for a, bb, w in edges if bb == b) + dangling / 4) for b in nodes
        }
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - score[v]) < 1e-9


def test_pagerank_sends_scores_to_the_edges(spark, monkeypatch):
    df = spark.createDataFrame([("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2)], "src string, dst string, weight long")
    plans, store = [], type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda d, eager=True: plans.append(d._jdf.queryExecution().optimizedPlan().toString()) or store(d, eager))
    scores = graph.pagerank(df, spark.createDataFrame([(v,) for v in "abc"], "v string"), tolerance=0.1)
    assert abs(scores.agg({"score": "sum"}).first()[0] - 1) < 1e-9
    rounds = [p for p in plans if "inflow" in p]
    assert rounds and all("strategy=broadcast" in p for p in rounds)


def test_known_spellings_need_no_collation(spark):
    codes = spark.createDataFrame([(1, "JFK"), (2, "jfk"), (3, "LAX"), (4, "LAX"), (5, "ÉZE")], "id int, code string")
    facts = spark.createDataFrame([("JFK",), ("Jfk",), ("LAX",), ("lax",), ("EZE",), ("LAX ",), (None,)], "text string")
    keyed = keyed_dimension(codes, "code", "id", "code_id")
    spelled = spelled_dimension(keyed, "code_id")
    for how in ("inner", "left"):
        plain = resolve_key(facts, "text", keyed, "code_id", how=how).collect()
        assert sorted(resolve_key(facts, "text", keyed, "code_id", how=how, spelled=spelled).collect(), key=str) == sorted(plain, key=str)
    # Without any keys to compare under the collation, only the dimension's own spellings are found.
    found = resolve_key(facts, "text", keyed.limit(0), "code_id", spelled=spelled).collect()
    assert sorted(map(tuple, found)) == [("JFK", 1), ("JFK", 2), ("LAX", 3), ("LAX", 4)]


def test_extend_county_dim_get_or_create(spark):
    existing = spark.createDataFrame([(1, "Lake"), (2, "Hill")], "county_id int, name string")
    # Made-up county names for the test.
    reports = spark.createDataFrame([("LAKE",), ("Reef",), ("reef",), ("Bay",), (None,), ("Hill",)], "county string")
    got = sorted(tuple(r) for r in load.extend_county_dim(existing, reports).collect())
    assert got == [(1, "Lake"), (2, "Hill"), (3, ""), (4, "Bay"), (5, "Reef")]


def test_county_dim_groups_spellings(spark):
    # Made-up county names with case and accent variants.
    reports = spark.createDataFrame([("Bay",), ("bay",), ("Bäy",), ("Cove",), ("",), (None,)], "county string")
    got = sorted(tuple(r) for r in load.build_county_dim(reports).collect())
    assert got == [(1, ""), (2, "Bay"), (3, "Cove")]


def _airport_warehouse(spark, departures):
    """A warehouse holding only airports and their departing flights; other tables are unused."""
    from aerocase.plans.warehouse import Warehouse

    airports = spark.createDataFrame([(i, f"A{i:02d}", f"Airport {i}") for i in departures], "airport_id int, code string, name string")
    flights = spark.createDataFrame([(i,) for i, n in departures.items() for _ in range(n)], "origin_airport_id int")
    empty = spark.createDataFrame([], "id int")
    return Warehouse(airline=empty, airport=airports, state=empty, county=empty, flight=flights, case_record=empty)


def test_top_airports_keep_boundary_ties(spark):
    from aerocase.plans import analyses

    # Counts: 9, then three airports tied at 5, then 3 and 1.
    wh = _airport_warehouse(spark, {1: 5, 2: 9, 3: 5, 4: 3, 5: 5, 6: 1})
    rows = [(r.rank, r.code, r.number_of_flights_departing) for r in analyses.top_airports(wh, 2).collect()]
    assert rows == [(1, "A02", 9), (2, "A01", 5), (2, "A03", 5), (2, "A05", 5)]
    assert [r.rank for r in analyses.top_airports(wh, 5).collect()] == [1, 2, 2, 2, 5]
    assert len(analyses.top_airports(wh, 100).collect()) == 6
    shares = [(r.code, r.share) for r in analyses.approx_heavy_airports(wh, min_share=0.15).collect()]
    assert shares == [("A02", 9 / 28), ("A01", 5 / 28), ("A03", 5 / 28), ("A05", 5 / 28)]


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from aerocase.functions.columns import match_key
    from aerocase.operators.joins import small_enough

    df = spark.createDataFrame([("x" * 100, 1), ("y" * 100, 2), (None, 3)], "name string, id int")
    # Two 100-byte names, one NULL, and three 4-byte ints: 212 bytes.
    assert small_enough(df, limit=3, max_bytes=212)
    assert not small_enough(df, limit=3, max_bytes=211)
    assert not small_enough(df, limit=2, max_bytes=10_000)
    keyed = df.select(match_key(F.col("name")).alias("_k"), "id")
    assert small_enough(keyed, limit=3, max_bytes=212)
