"""Route-network jobs against DuckDB queries and a plain Python traversal."""

from __future__ import annotations

from collections import defaultdict

import pytest

from table_checks import assert_matches_sql, data_dir, duck
from quarry.operators import graph, hierarchy
from quarry.plans import routes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (routes.route_adjacency, routes.ROUTE_ADJACENCY_SQL),
    (routes.route_reachability, routes.ROUTE_REACHABILITY_SQL),
    (routes.route_neighbourhood, routes.ROUTE_NEIGHBOURHOOD_SQL),
    (routes.routes_by_kind, routes.ROUTES_BY_KIND_SQL),
    (routes.route_components, routes.ROUTE_COMPONENTS_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


def python_bfs(edge_rows, source):
    """Level-by-level breadth-first search written out by hand."""
    adj = defaultdict(list)
    for rid, a, b in edge_rows:
        adj[a].append((rid, b))
        adj[b].append((rid, a))
    if source not in adj:
        return {}
    rank = {source: 1}
    depth = {source: 0}
    level = [source]
    while level:
        best = {}
        for parent in level:
            for rid, nbr in adj[parent]:
                if nbr in depth:
                    continue
                key = (rank[parent], rid, nbr)
                if nbr not in best or key < best[nbr]:
                    best[nbr] = key
        nxt = sorted(best, key=lambda n: best[n])
        for n in nxt:
            depth[n] = depth[level[0]] + 1
            rank[n] = len(rank) + 1
        level = nxt
    return {n: (depth[n], rank[n]) for n in depth}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bfs_matches_python(spark, scale):
    rows = duck(scale).execute("SELECT route_id, src, dst FROM routes").fetchall()
    expected = python_bfs(rows, "QRX")
    got = {r["node"]: (r["depth"], r["visit_rank"])
           for r in routes.route_bfs_levels(spark, data_dir(scale)).collect()}
    assert got == expected


def test_bfs_small_graph(spark):
    # Made up: a square with a tail, a parallel edge and an island.
    edges = [(1, "root", "left"), (2, "root", "right"), (3, "right", "far"), (4, "left", "far"),
             (5, "right", "side"), (6, "far", "tail"), (7, "root", "left"), (8, "isle", "reef")]
    df = spark.createDataFrame(edges, "route_id long, src string, dst string")
    got = sorted((r["visit_rank"], r["node"], r["depth"]) for r in graph.bfs_levels(df, "root").collect())
    assert got == [(1, "root", 0), (2, "left", 1), (3, "right", 1), (4, "far", 2), (5, "side", 2), (6, "tail", 3)]


def test_components_of_a_long_chain(spark):
    df = spark.range(300).selectExpr("id AS src", "id + 1 AS dst").unionByName(
        spark.createDataFrame([(900, 901), (950, 950)], "src long, dst long"))
    got = dict(map(tuple, graph.connected_components(df).collect()))
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 950: 950}

def test_components_and_islands(spark):
    edges = [(1, "a", "b"), (2, "b", "c"), (3, "c", "a"), (4, "x", "y"), (5, "z", "z")]
    df = spark.createDataFrame(edges, "route_id long, src string, dst string")
    got = {(r["source"], r["node"]) for r in graph.reachable_from(df, ["a", "z", "nope"]).collect()}
    assert got == {("a", "a"), ("a", "b"), ("a", "c"), ("z", "z")}


def test_adjacency_self_loop_twice(spark):
    df = spark.createDataFrame([(2, "a", "a"), (1, "a", "b")], "route_id long, src string, dst string")
    got = {r["node"]: (r["neighbours"], r["degree"]) for r in graph.adjacency_lists(df).collect()}
    assert got == {"a": (["b", "a", "a"], 3), "b": (["a"], 1)}


def tree_df(spark, rows):
    return spark.createDataFrame(rows, "node long, parent long, side string")


def test_small_binary_tree_orders(spark):
    # root 3, left 1, right 7, and 6 left of 7
    df = tree_df(spark, [(3, None, None), (1, 3, "L"), (7, 3, "R"), (6, 7, "L")])
    level = {r["node"]: r["level_rank"] for r in hierarchy.level_order(df).collect()}
    assert sorted(level, key=level.get) == [3, 1, 7, 6]
    ino = {r["node"]: r["in_rank"] for r in hierarchy.in_order(df).collect()}
    assert sorted(ino, key=ino.get) == [1, 3, 6, 7]


def test_children_sets(spark):
    df = tree_df(spark, [(0, None, None), (1, 0, "L"), (2, 0, "R"), (3, 1, "L"), (4, 2, "L"),
                         (5, 2, "R"), (5, 2, "R")])
    got = {r["node"]: r["children"] for r in hierarchy.children_sets(df).collect()}
    assert got == {0: [1, 2], 1: [3], 2: [4, 5], 3: [], 4: [], 5: []}


def test_two_trees_rank_separately(spark):
    df = tree_df(spark, [(1, 0, "L"), (2, 0, "R"), (3, 1, "L"), (4, 1, "R"), (5, 2, "L")])
    got = {r["node"]: (r["root"], r["depth"], r["level_rank"]) for r in hierarchy.level_order(df).collect()}
    assert got == {1: (1, 0, 1), 3: (1, 1, 2), 4: (1, 1, 3), 2: (2, 0, 1), 5: (2, 1, 2)}


def test_hierarchy_cycles_terminate(spark):
    df = tree_df(spark, [(1, None, None), (2, 1, "L"), (3, 4, "L"), (4, 3, "R"), (5, 4, "L")])
    got = {r["node"]: (r["root"], r["depth"]) for r in hierarchy.level_order(df).collect()}
    assert got == {1: (1, 0), 2: (1, 1)}


def test_deep_chain_depths(spark):
    rows = [(0, None, None)] + [(i, i - 1, "L" if i % 2 else "R") for i in range(1, 40)]
    got = {r["node"]: r["depth"] for r in hierarchy.level_order(tree_df(spark, rows)).collect()}
    assert got == {i: i for i in range(40)}
