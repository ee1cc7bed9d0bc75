"""Jobs over the undirected route network ``routes(route_id, src, dst, kind, distance_km)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.joins import join_summary
from quarry.sources.tables import read_table
from quarry.stored import stored

# The twelve hub codes of the network, the default sources and seeds.
HUBS = ("QRX", "ZEL", "MOV", "TAK", "BIR", "FEN", "HUV", "JOP", "KAZ", "LUD", "WEX", "YOQ")


def routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "routes")


def route_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour list and degree of every node, in route order."""
    return graph.adjacency_lists(routes(spark, root), order="route_id")


ROUTE_ADJACENCY_SQL = r"""
WITH e AS (SELECT src AS node, dst AS nbr, route_id FROM routes
           UNION ALL SELECT dst, src, route_id FROM routes)
SELECT node, list(nbr ORDER BY route_id) AS neighbours, count(*) AS degree FROM e GROUP BY node
"""


def route_bfs_levels(spark: SparkSession, root: str, source: str = "QRX") -> DataFrame:
    """Breadth-first depth and visit rank of the nodes reachable from ``source``."""
    return graph.bfs_levels(routes(spark, root), source, order="route_id").select(
        "node", F.col("depth").cast("int"), "visit_rank")


def route_reachability(spark: SparkSession, root: str, sources: Sequence[str] = HUBS) -> DataFrame:
    """Every node reachable from each of ``sources``."""
    return graph.reachable_from(routes(spark, root), sources)


def _in_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


ROUTE_REACHABILITY_SQL = r"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM routes UNION SELECT dst, src FROM routes),
r(source, node) AS (
  SELECT DISTINCT a, a FROM e WHERE a IN (""" + _in_list(HUBS) + r""")
  UNION
  SELECT r.source, e.b FROM r JOIN e ON e.a = r.node)
SELECT source, node FROM r
"""


def route_neighbourhood(spark: SparkSession, root: str, seeds: Sequence[str] = ("QRX",),
                        hops: int = 2) -> DataFrame:
    """Nodes within ``hops`` edges of any seed, with their least distance."""
    return graph.within_hops(routes(spark, root), seeds, hops).select("node", F.col("distance").cast("int"))


ROUTE_NEIGHBOURHOOD_SQL = r"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM routes UNION SELECT dst, src FROM routes),
r(node, distance) AS (
  SELECT DISTINCT a, 0 FROM e WHERE a IN ('QRX')
  UNION
  SELECT e.b, r.distance + 1 FROM r JOIN e ON e.a = r.node WHERE r.distance < 2)
SELECT node, CAST(min(distance) AS INTEGER) AS distance FROM r GROUP BY node
"""


def routes_by_kind(spark: SparkSession, root: str, kinds: Sequence[str] = ("direct",)) -> DataFrame:
    """Distinct end nodes of routes whose kind is listed (exact match)."""
    return graph.nodes_of_matching_edges(routes(spark, root), "kind", kinds)


ROUTES_BY_KIND_SQL = r"""
SELECT src AS node FROM routes WHERE kind IN ('direct')
UNION SELECT dst FROM routes WHERE kind IN ('direct')
"""


def route_shortest_distance(spark: SparkSession, root: str, source: str = "QRX") -> DataFrame:
    """Least total distance from ``source`` to every node that routes join it to."""
    return graph.shortest_distances(routes(spark, root), source, "distance_km").withColumnRenamed("distance", "distance_km")


def route_components(spark: SparkSession, root: str) -> DataFrame:
    """The island of every node, named after its smallest node, and the island's size."""
    islands = stored(graph.connected_components(routes(spark, root)).withColumnRenamed("component", "island"))
    return join_summary(islands, islands.groupBy("island").agg(F.count(F.lit(1)).alias("island_size")), "island").select(
        "node", "island", "island_size")


ROUTE_COMPONENTS_SQL = r"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM routes UNION SELECT dst, src FROM routes),
r(node, other) AS (SELECT DISTINCT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.other)
SELECT node, min(other) AS island, count(*) AS island_size FROM r GROUP BY node
"""
