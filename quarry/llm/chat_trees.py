"""Format reply trees as conversations: one text per chosen root-to-leaf branch.

Messages point to the message they answer.  Iterative self-joins double the
distance each message sees towards its root, so a branch of n turns takes about
log2(n) rounds; on the way they add up scores.  Leaves are ranked by the mean
score of their branch, and the chosen branches are then read off the same jumps.

A turn reads ``### role: text</turn>`` and a line feed.  Inside roles and texts a
backslash keeps the control strings apart, so the format can be read back
without loss whatever a text contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.stored import stored

END = "</turn>\n"


def escape(text: Column) -> Column:
    """Double every backslash, then break up ``</turn>`` and ``##``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit("##"), F.lit("#\\#"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(messages: DataFrame, most: int = 1) -> DataFrame:
    """The best ``most`` root-to-leaf branches of every tree, a row for each of their messages.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``.  Returns
    ``tree``, ``leaf``, ``branch`` (rank from 1: highest mean score, then
    smallest leaf), ``branch_score``, ``node`` and ``back`` (steps from the leaf).
    A message whose parent is missing starts a tree; messages on a cycle have no
    root and are in no branch; null scores count as 0.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    jump = stored(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth")))
    steps, most_rounds = [jump], jump.count().bit_length()
    while len(steps) <= most_rounds and not jump.where("up IS NOT NULL").isEmpty():
        above = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                            F.col("total").alias("more"), F.col("depth").alias("further"))
        jump = stored(jump.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")))
        steps.append(jump)
    answered = steps[0].where("up IS NOT NULL").select("tree", F.col("up").alias("node")).distinct()
    leaves = jump.where("up IS NULL").join(answered, ["tree", "node"], "left_anti")
    mean = F.col("total") / F.col("depth")
    order = Window.partitionBy("tree").orderBy(mean.desc(), "node")
    path = (leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= most)
            .select("tree", F.col("node").alias("leaf"), "branch", mean.alias("branch_score"), "node",
                    F.lit(0).cast("long").alias("back")))
    for k, step in reversed(list(enumerate(steps[:-1]))):
        above = step.select("tree", "node", "up")
        here, there = F.struct("node", "back"), F.struct(F.col("up").alias("node"), (F.col("back") + 2**k).alias("back"))
        path = (path.join(above, ["tree", "node"], "left")
                .select("tree", "leaf", "branch", "branch_score", F.explode(F.array(here, there)).alias("at"))
                .select("tree", "leaf", "branch", "branch_score", "at.*").where("node IS NOT NULL"))
    return path


def format_trees(messages: DataFrame, most: int = 1, learn: str = "assistant") -> DataFrame:
    """Format the best branches of reply trees.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``; rows that repeat a node of a tree count once.  Returns ``tree``,
    ``branch``, ``branch_score``, ``n_turns``, ``formatted`` and ``loss``: the
    ranges (code points, half open) that hold the texts of the role ``learn``.
    Null roles and texts are empty.  A null tree id is a tree of its own.
    """
    one = F.min(F.struct("parent", "role", "text", "score")).alias("m")
    messages = (messages.select(F.struct("tree").alias("tree"), "node", "parent", "role", "text", "score")
                .where("node IS NOT NULL").groupBy("tree", "node").agg(one).select("tree", "node", "m.*"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("### "), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turns = messages.select("tree", "node", head.alias("head"), escape(text).alias("body"),
                            (role == learn).alias("learn"))
    branch = Window.partitionBy("tree", "branch").orderBy(F.desc("back"))
    piece = F.concat("head", "body", F.lit(END))
    before = F.coalesce(F.sum(F.char_length(piece)).over(branch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = before + F.char_length("head")
    laid = branches(messages, most).join(turns, ["tree", "node"]).select(
        "tree", "branch", "branch_score", F.struct(
            (-F.col("back")).alias("place"), piece.alias("piece"), "learn", start.alias("start"),
            (start + F.char_length("body")).alias("end")).alias("turn"))
    whole = laid.groupBy("tree", "branch", "branch_score").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "tree.tree", "branch", "branch_score", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["end"])).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    parts = F.split(formatted, END)
    head = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescape(F.regexp_extract(t, head, 1)).alias("role"), unescape(F.regexp_extract(t, head, 2)).alias("text")))


def replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees: each turn answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result."""
    formatted = format_trees(replies(conversations))
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return formatted.select("tree", "formatted", F.size(said).cast("long").alias("n_turns"),
                            F.array_join(said, "").alias("said"), learned.alias("learned")).select(
        F.col("tree").alias("conv_id"), "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
