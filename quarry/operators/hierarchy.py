"""Parent/child hierarchies ``(node, parent, side)`` and their traversal orders.

A node whose parent is not itself a node is a root.  Paths from the root are
built by pointer jumping (about log2(depth) rounds of self-joins, each round
checkpointed).  A path is an
array of longs, one element per step, ``side_code * 2**61 + node``: left steps
(side ``L``) carry code 0 and every other side code 2, so comparing arrays
element-wise orders left before right and then by node.  For in-order ranks a
marker with code 1 is appended - it sorts after every left descendant and
before every right one.  Node ids must lie in ``[0, 2**61)``.

Ranks within a tree use the distributed ranking, so one giant tree is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_within_groups
from quarry.session import checkpointed as _checkpoint

_STEP = 1 << 61


def children_sets(nodes: DataFrame) -> DataFrame:
    """Sorted distinct children of every node; leaves get an empty list."""
    kids = (nodes.where(F.col("parent").isNotNull())
            .groupBy(F.col("parent").alias("node"))
            .agg(F.sort_array(F.collect_set("node")).alias("children")))
    ids = nodes.select("node").distinct()
    return (ids.join(kids, "node", "left")
            .select("node", F.coalesce("children", F.array().cast("array<bigint>")).alias("children")))


def paths(nodes: DataFrame) -> DataFrame:
    """``(node, root, depth, path)`` for every node that descends from a root.

    Pointer jumping: every node holds a pointer to an ancestor and the path
    segment below it.  Each round replaces the pointer by the ancestor's own
    pointer and prepends the ancestor's segment, doubling the covered distance,
    so a hierarchy of depth D needs about log2(D) rounds.  Nodes on a cycle
    never reach a root; they are dropped once a round makes no progress.
    """
    base = nodes.select("node", "parent", "side").dropDuplicates(["node"])
    ids = base.select(F.col("node").alias("parent"), F.lit(True).alias("_q_known"))
    step = (F.when(F.col("side") == "L", F.lit(0)).otherwise(F.lit(2)).cast("long") * F.lit(_STEP)
            + F.col("node"))
    empty = F.array().cast("array<bigint>")
    start = base.join(ids, "parent", "left")
    is_root = F.col("_q_known").isNull()
    state = _checkpoint(start.select(
        "node",
        F.when(is_root, None).otherwise(F.col("parent")).alias("anc"),
        F.when(is_root, F.col("node")).alias("root"),
        F.when(is_root, empty).otherwise(F.array(step)).alias("seg")))
    pending = state.where(F.col("root").isNull()).count()
    while pending:
        up = state.select(F.col("node").alias("anc"), F.col("anc").alias("_q_anc"),
                          F.col("root").alias("_q_root"), F.col("seg").alias("_q_seg"))
        done = state.where(F.col("root").isNotNull())
        moving = (state.where(F.col("root").isNull()).join(up, "anc", "left")
                  .select("node", F.col("_q_anc").alias("anc"), F.col("_q_root").alias("root"),
                          F.concat(F.coalesce("_q_seg", empty), "seg").alias("seg"),
                          F.col("_q_seg").isNull().alias("_q_lost")))
        # A pointer to a node that is gone (a dropped cycle) can never finish.
        moving = moving.where(~F.col("_q_lost")).drop("_q_lost")
        state = _checkpoint(done.unionByName(moving))
        left = state.where(F.col("root").isNull()).count()
        if left == pending:
            state = _checkpoint(state.where(F.col("root").isNotNull()))
            break
        pending = left
    return state.select("node", "root", F.size("seg").alias("depth"), F.col("seg").alias("path"))


def level_order(nodes: DataFrame) -> DataFrame:
    """Root, depth and level-order rank (by depth, then path) within each tree."""
    ranked = rank_within_groups(paths(nodes), ["root"], [F.col("depth"), F.col("path"), F.col("node")],
                                "level_rank")
    return ranked.select("node", "root", F.col("depth").cast("int"), "level_rank")


def in_order(nodes: DataFrame) -> DataFrame:
    """Root and in-order rank (left subtree, node, right subtree) within each tree."""
    keyed = paths(nodes).withColumn("_q_key", F.concat("path", F.array(F.lit(_STEP).cast("long"))))
    ranked = rank_within_groups(keyed, ["root"], [F.col("_q_key")], "in_rank")
    return ranked.select("node", "root", "in_rank")
