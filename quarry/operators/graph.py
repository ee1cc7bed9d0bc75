"""Graph traversal as loops of joins.

Each loop step joins the current frontier with the edge table, removes nodes
already placed, and checkpoints the new level to the shared checkpoint folder
so lineage stays short and a lost executor only recomputes one step.  The only
values brought to the driver are row counts ("is the frontier empty").

A breadth-first frontier at depth ``d`` can only reach nodes at depth
``d - 1``, ``d`` or ``d + 1``, so the anti-join needs only the last two levels,
keeping each step proportional to the frontier instead of the visited set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_rank
from quarry.session import checkpointed as _checkpoint
from quarry.stored import discard, stored


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                     order: str | None = None) -> DataFrame:
    """Both directions of every edge as ``(node, nbr[, edge_order])``."""
    extra = [F.col(order).alias("edge_order")] if order else []
    forward = edges.select(F.col(src).alias("node"), F.col(dst).alias("nbr"), *extra)
    backward = edges.select(F.col(dst).alias("node"), F.col(src).alias("nbr"), *extra)
    return forward.unionByName(backward)


def _nodes_among(edges_both: DataFrame, values: Sequence[str]) -> DataFrame:
    """The given node codes that appear in some edge."""
    return edges_both.where(F.col("node").isin(list(values))).select("node").distinct()


def bfs_levels(edges: DataFrame, source: str, src: str = "src", dst: str = "dst",
               order: str = "route_id") -> DataFrame:
    """Breadth-first depth and visit rank of every node reachable from ``source``.

    Within a level, nodes follow the visit rank of their earliest-ranked
    parent, then the smallest ``order`` among edges to that parent, then code.
    That order is the order of each node's path from the source - the list of
    (edge order, node) steps through its earliest parents - so the loop only
    carries paths (a new node keeps the smallest parent path plus its own
    step) and the ranks come from one distributed sort at the end.
    """
    both = undirected_edges(edges, src, dst, order)
    step_type = "array<struct<edge_order:bigint,node:string>>"
    start = _nodes_among(both, [source])
    level = _checkpoint(start.select("node", F.lit(0).alias("depth"), F.array().cast(step_type).alias("path")))
    levels = [level]
    previous = None
    depth = 0
    size = level.count()
    while size:
        frontier = level.select(F.col("node").alias("parent"), F.col("path").alias("parent_path"))
        cand = (both.join(frontier, both["node"] == F.col("parent"))
                .select(F.col("nbr").alias("node"), "parent_path", F.col("edge_order").cast("long").alias("edge_order")))
        seen = level.select("node") if previous is None else level.select("node").unionByName(previous.select("node"))
        cand = cand.join(seen, "node", "left_anti")
        best = cand.groupBy("node").agg(F.min(F.struct("parent_path", "edge_order")).alias("_q_key"))
        step = F.struct(F.col("_q_key.edge_order").alias("edge_order"), F.col("node").alias("node"))
        nxt = _checkpoint(best.select("node", F.lit(depth + 1).alias("depth"),
                                      F.concat(F.col("_q_key.parent_path"), F.array(step)).alias("path")))
        new_size = nxt.count()
        if new_size == 0:
            break
        previous, level = level, nxt
        size = new_size
        levels.append(nxt)
        depth += 1
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    ranked = global_rank(out, [F.col("depth"), F.col("path")], "visit_rank")
    return ranked.select("node", "depth", "visit_rank")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node of its component.

    Alternates two steps on edges that point from a larger to a smaller node.
    The large star links every larger neighbour of a node to the smallest node
    it knows; the small star does so with the smaller ones.  Paths shorten by
    about half each time, so a long chain takes a logarithmic number of rounds.
    A hub's minimum is aggregated in every task before its shuffle, and its edges
    meet it in a plain join that adaptive execution can split.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = _checkpoint(ends.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("nbr")).distinct())
    before = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("node", "nbr").cast("decimal(20,0)"))).first()
        if summary == before:
            break
        before = summary
        both = links.unionByName(links.select(F.col("nbr").alias("node"), F.col("node").alias("nbr")))
        least = both.groupBy("node").agg(F.min("nbr").alias("low"))
        large = (both.where("nbr > node").join(least, "node")
                 .select(F.col("nbr").alias("node"), F.least("low", "node").alias("nbr")).distinct())
        least = large.groupBy("node").agg(F.min("nbr").alias("low"))
        small = (large.join(least, "node").where("nbr <> low")
                 .select(F.col("nbr").alias("node"), F.col("low").alias("nbr")))
        links = _checkpoint(small.unionByName(least.withColumnRenamed("low", "nbr")).distinct())
    return (nodes.join(links, "node", "left")
            .select("node", F.coalesce("nbr", "node").alias("component")))


def reachable_from(edges: DataFrame, sources: Sequence[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """``(source, node)`` for every node reachable from each listed source.

    The sources (a parameter list, so small) are broadcast against the
    component labels; the large side is never shuffled by component, so a
    giant component does not become one task.
    """
    labels = connected_components(edges, src, dst)
    chosen = (labels.where(F.col("node").isin(list(sources)))
              .select(F.col("node").alias("source"), "component"))
    return labels.join(F.broadcast(chosen), "component").select("source", "node")


def within_hops(edges: DataFrame, seeds: Sequence[str], hops: int = 2,
                src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, distance)`` for every node at most ``hops`` edges from a seed."""
    both = undirected_edges(edges, src, dst).select("node", "nbr")
    level = _checkpoint(_nodes_among(both, seeds).withColumn("distance", F.lit(0)))
    levels = [level]
    previous = None
    size = level.count()
    for d in range(1, hops + 1):
        if size == 0:
            break
        cand = both.join(level.select("node"), "node").select(F.col("nbr").alias("node")).distinct()
        seen = level.select("node") if previous is None else level.select("node").unionByName(previous.select("node"))
        nxt = _checkpoint(cand.join(seen, "node", "left_anti")
                          .withColumn("distance", F.lit(d)))
        new_size = nxt.count()
        if new_size == 0:
            break
        previous, level = level, nxt
        size = new_size
        levels.append(nxt)
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out


def adjacency_lists(edges: DataFrame, src: str = "src", dst: str = "dst", order: str = "route_id") -> DataFrame:
    """Neighbour list of each node in edge order, with its degree.

    A self-loop contributes two adjacent entries.  The list of a node is as
    long as its degree; it is built by one aggregation per node.
    """
    both = undirected_edges(edges, src, dst, order)
    lists = both.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("edge_order", "nbr"))).alias("_q_l"))
    return lists.select("node", F.transform("_q_l", lambda e: e["nbr"]).alias("neighbours"),
                        F.size("_q_l").cast("long").alias("degree"))


def nodes_of_matching_edges(edges: DataFrame, prop: str, values: Sequence[str],
                            src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct nodes at either end of edges whose ``prop`` is one of ``values``."""
    matched = edges.where(F.col(prop).isin(list(values)))
    return matched.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node")).distinct()


def shortest_distances(edges: DataFrame, source: str, length: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, distance)``: the least total ``length`` from ``source`` to every node it is joined to.

    Each round only the nodes that the last one improved offer their neighbours a
    way; the loop ends when no offer is shorter.  A way of many short edges may
    replace one of few long ones at any time.  Edges whose length is NULL, not
    finite or negative are left out.  Parallel edges count as the shortest one.
    """
    usable = edges.where((F.col(length) >= 0) & (F.col(length) < float("inf"))).select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(length).cast("double").alias("length"))
    both = undirected_edges(usable.groupBy("src", "dst").agg(F.min("length").alias("edge_order")), order="edge_order")
    ways = stored(both.groupBy("node", "nbr").agg(F.min("edge_order").alias("length")))
    best = stored(ways.where(F.col("node") == source).select("node").distinct()
                  .select("node", F.lit(0.0).alias("distance"), F.lit(True).alias("improved")))
    while not best.where("improved").isEmpty():
        offers = (best.where("improved").join(ways, "node").groupBy(F.col("nbr").alias("node"))
                  .agg(F.min(F.col("distance") + F.col("length")).alias("offer")))
        last, best = best, stored(best.join(offers, "node", "full_outer").select(
            "node", F.least("distance", "offer").alias("distance"),
            F.coalesce(F.col("offer") < F.coalesce("distance", F.lit(float("inf"))), F.lit(False)).alias("improved")))
        discard(last)
    discard(ways)
    return best.select("node", "distance")


def spanning_forest(links: DataFrame, order: Sequence[Column], a: str = "a", b: str = "b") -> DataFrame:
    """The links that join everything the network joins, without a cycle, the first ones in ``order``.

    ``order`` must rank all links, without ties.  Every part of the network, at
    first every node, picks its first link to another part; parts joined by a
    pick merge.  Each round at least halves the parts that still have links, and
    of the links between two parts only the first lives on.
    """
    rank = F.struct(*order)
    left = stored(links.where(F.col(a) != F.col(b)).select(
        F.col(a).alias("part_a"), F.col(b).alias("part_b"), rank.alias("rank"), F.struct(*links.columns).alias("link")))
    forest = []
    while not left.isEmpty():
        first = F.min(F.struct("rank", "part_a", "part_b", "link")).alias("pick")
        picks = stored(left.withColumn("part", F.explode(F.array("part_a", "part_b")))
                       .groupBy("part").agg(first).select("pick.*").distinct())
        forest.append(picks.select("link.*"))
        parts = connected_components(picks, "part_a", "part_b")
        apart = left
        for end in ("part_a", "part_b"):
            apart = apart.join(parts.select(F.col("node").alias(end), F.col("component").alias(f"new_{end}")), end)
        apart = apart.where("new_part_a <> new_part_b").select(
            F.least("new_part_a", "new_part_b").alias("part_a"), F.greatest("new_part_a", "new_part_b").alias("part_b"), "rank", "link")
        last, left = left, stored(apart.groupBy("part_a", "part_b").agg(F.min(F.struct("rank", "link")).alias("best"))
                                  .select("part_a", "part_b", "best.rank", "best.link"))
        discard(last)
    return reduce(DataFrame.unionByName, forest, links.limit(0))
