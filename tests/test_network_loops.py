"""Shortest distances and spanning forests against textbook algorithms on random graphs."""

from __future__ import annotations

import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import shortest_distances, spanning_forest
from quarry.plans.routes import route_shortest_distance
from table_checks import data_dir


def nearest_first(edges: list[tuple], source: str) -> dict[str, float]:
    """Dijkstra's algorithm."""
    ways: dict[str, list] = {}
    for a, b, length in edges:
        if length is not None and 0 <= length < math.inf:
            ways.setdefault(a, []).append((b, length))
            ways.setdefault(b, []).append((a, length))
    found, queue = {}, [(0.0, source)] if source in ways else []
    while queue:
        far, node = heapq.heappop(queue)
        if node not in found:
            found[node] = far
            for other, length in ways[node]:
                heapq.heappush(queue, (far + length, other))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_detours_may_be_shorter(spark, seed):
    random.seed(seed)
    chain = [(f"n{i}", f"n{i + 1}", 0.25) for i in range(12)]  # many short edges beside few long ones
    edges = chain + [(f"n{random.randrange(40)}", f"n{random.randrange(40)}", random.choice([1.5, 4.0, 9.25])) for _ in range(60)]
    edges += [("n0", "n1", 7.0), ("n0", "x", None), ("n0", "x", -1.0), ("n0", "x", math.nan), ("n0", "x", math.inf), ("y", "z", 1.0), ("u", "u", 1.0)]
    table = spark.createDataFrame(edges, "src string, dst string, km double")
    for source in ("n0", "u", "x"):
        got = {r["node"]: r["distance"] for r in shortest_distances(table, source, "km").collect()}
        assert got == nearest_first(edges, source)


def test_route_distances_match_nearest_first_search(spark):
    edges = [tuple(r) for r in spark.read.parquet(data_dir("odd") + "/routes.parquet").select("src", "dst", "distance_km").collect()]
    got = {r["node"]: r["distance_km"] for r in route_shortest_distance(spark, data_dir("odd")).collect()}
    assert got == pytest.approx(nearest_first(edges, "QRX"), abs=1e-6)


def strongest_first(links: list[tuple]) -> set[tuple]:
    """Kruskal's algorithm."""
    part, taken = {n: n for link in links for n in link[:2]}, set()
    for a, b, weight in sorted(links, key=lambda x: (-x[2], x[0], x[1])):
        if part[a] != part[b]:
            taken.add((a, b, weight))
            part = {n: part[a] if p == part[b] else p for n, p in part.items()}
    return taken


@pytest.mark.parametrize("seed", [3, 4])
def test_forest_holds_the_strongest_links(spark, seed):
    random.seed(seed)
    pairs = {tuple(sorted(random.sample(range(60), 2))) for _ in range(150)} | {(100, 101)}
    links = [(f"t{a:03}", f"t{b:03}", random.choice([0.1, 0.2, 0.3, random.random()])) for a, b in pairs]  # many ties
    table = spark.createDataFrame(links, "a string, b string, weight double")
    order = [-F.col("weight"), F.col("a"), F.col("b")]
    assert {tuple(r) for r in spanning_forest(table, order).collect()} == strongest_first(links)
    assert spanning_forest(table.limit(0), order).count() == 0
