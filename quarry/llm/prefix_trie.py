"""The prefix tree of conversations: which of them begin alike, and how much text that repeats.

Conversations are sorted by their turns, so those that begin alike stand
together, and cut into shards.  A shard keeps vertical bitmaps: for every turn at
every position, the set of its conversations that have it there.  Intersecting a
node's set with these, depth first, gives its children; the number of bits is
their number of conversations.

Only nodes on the first or last path of a shard can go on in its neighbours.
Each shard knows how many turns it shares with them, and so counts a node where
it begins and a leaf where it ends.  Partial counts then simply add up, and a
conversation that fills a third of the table spreads over many shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.operators.joins import join_summary
from quarry.operators.ranking import global_rank
from quarry.stored import stored

SHARD = 1024  # conversations in a shard, and bits in its sets
NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
        "key binary, parent_key binary, parent_conv_id long, ends binary, shard long")


def named_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: a fingerprint ``name`` and the ``size`` of the text in bytes.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null
    roles and texts are empty, a null turn comes first, and rows with the same
    turn number go by role, then by fingerprint.  Rows without an id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), name.alias("name"), F.octet_length(text).alias("size")).alias("at"))
    turns = F.transform(F.sort_array(F.collect_list("at")), lambda t: F.struct(t["name"].alias("name"), t["size"].alias("size")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations share from the start; -1 if one is missing."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x["name"] == y["name"], F.lit(False)))
    unlike = F.array_position(same, False)
    return F.coalesce(F.when(unlike == 0, F.size(same)).otherwise(unlike - 1), F.lit(-1)).cast("int")


def ids_text(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _path_keys(path: list[bytes], depth: int) -> list[bytes]:
    """A key for each of a conversation's prefixes of up to ``depth`` turns."""
    known = hashlib.blake2b(digest_size=16)
    keys = [known.digest()]
    for name in path[:depth]:
        known.update(name)
        keys.append(known.digest())
    return keys


def shard_nodes(ids: list[int], paths: list[list[bytes]], sizes: list[list[int]], before: int, after: int) -> Iterator[dict]:
    """All nodes of one shard's conversations, which are sorted by their turns, then by id.

    ``before`` and ``after`` tell how many turns the first and the last
    conversation share with the neighbouring shard, -1 if there is none.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, path in enumerate(paths):
        ending[len(path)] = ending.get(len(path), 0) | 1 << i
        for place in enumerate(path):
            postings[place] = postings.get(place, 0) | 1 << i
    last = len(ids) - 1
    begun, goes_on = _path_keys(paths[0], before), _path_keys(paths[last], after)

    nodes: list[dict] = []
    stack = [((1 << len(ids)) - 1, 0, -1)]
    while stack:
        members, depth, above = stack.pop()
        ends = members & ending.get(depth, 0)
        first = (members & -members).bit_length() - 1
        from_before, into_next = members & 1 and depth <= before, members >> last & 1 and depth <= after
        size, count = sizes[first][depth - 1] if depth else 0, members.bit_count()
        start = (ends & -ends).bit_length() - 1
        own = ids[start:start + ends.bit_count()] if ends else []
        nodes.append({
            "above": above, "depth": depth, "n_convs": count, "n_children": 0, "n_leaves": int(ends == members and not into_next),
            "saved_tokens": (count - (not from_before)) * size, "conv_id": own[0] if own else None, "new": not from_before, "own": own,
            "key": begun[depth] if from_before else goes_on[depth] if into_next else None})
        rest = members & ~ends
        while rest:
            child = members & postings[depth, paths[(rest & -rest).bit_length() - 1][depth]]
            stack.append((child, depth + 1, len(nodes) - 1))
            rest &= ~child

    for node in reversed(nodes):  # children stand behind their parents
        if node["above"] >= 0:
            parent = nodes[node["above"]]
            parent["n_children"] += node["new"]
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            parent["conv_id"] = node["conv_id"] if parent["conv_id"] is None else min(parent["conv_id"], node["conv_id"])
    for node in nodes:
        parent = nodes[node["above"]] if node["above"] >= 0 else {"key": None, "conv_id": None}
        yield node | {"parent_key": parent["key"], "parent_conv_id": None if parent["key"] else parent["conv_id"]}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the id lists of each key, whose parts follow each other in order."""
    key, known = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch({"key": pa.array([key], pa.binary()), "digest": pa.array([known.hexdigest()])})

    for batch in batches:
        for name, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if name != key:
                if known is not None:
                    yield done()
                key, known = name, hashlib.sha256(ends)
            else:
                known.update(b"," + ends)
    if known is not None:
        yield done()


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The prefix tree of conversations given as :func:`named_turns` returns them; ids are unique.

    A node is a distinct sequence of first turns, from the empty one at depth 0.
    Returns for each: ``conv_id``, the smallest conversation that begins with it;
    ``depth``; ``parent_conv_id`` (null for the root); ``n_convs``, how many begin
    with it; ``n_children``; ``n_leaves`` below it, itself included;
    ``saved_tokens``, the bytes of text that storing each node of its subtree once
    would save; and ``ends_sha256``, a digest of the ids that end there.

    A conversation without turns ends at the root.  An empty table has no nodes.
    """
    placed = global_rank(turns.select("conv_id", "turns"), [F.col("turns"), F.col("conv_id")], "place").select(
        "conv_id", "turns", "place", F.floor((F.col("place") - 1) / SHARD).alias("shard"))
    edges = stored(placed.groupBy("shard").agg(F.min_by("turns", "place").alias("first"), F.max_by("turns", "place").alias("last")))
    before = edges.select((F.col("shard") + 1).alias("shard"), F.col("last").alias("before"))
    after = edges.select((F.col("shard") - 1).alias("shard"), F.col("first").alias("after"))
    shared = edges.join(before, "shard", "left").join(after, "shard", "left").select(
        "shard", shared_turns(F.col("first"), F.col("before")).alias("before"), shared_turns(F.col("last"), F.col("after")).alias("after"))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        names, sizes = table.column("names").to_pylist(), table.column("sizes").to_pylist()
        nodes = list(shard_nodes(table.column("conv_id").to_pylist(), names, sizes,
                                 table.column("before")[0].as_py(), table.column("after")[0].as_py()))
        columns = {c: [n[c] for n in nodes] for c in (
            "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")}
        digests = [None if n["key"] else hashlib.sha256(ids_text(n["own"])).hexdigest() for n in nodes]
        return pa.table({c: pa.array(v, pa.int64()) for c, v in columns.items()} | {
            "ends_sha256": pa.array(digests, pa.string()),
            "key": pa.array([n["key"] for n in nodes], pa.binary()), "parent_key": pa.array([n["parent_key"] for n in nodes], pa.binary()),
            "parent_conv_id": pa.array([n["parent_conv_id"] for n in nodes], pa.int64()),
            "ends": pa.array([ids_text(n["own"]) if n["key"] and n["own"] else None for n in nodes], pa.binary()),
            "shard": pa.array([key[0].as_py()] * len(nodes), pa.int64())})

    rows = placed.join(shared, "shard").select(
        "shard", "conv_id", "place", "before", "after", F.col("turns.name").alias("names"), F.col("turns.size").alias("sizes"))
    nodes = stored(rows.groupBy("shard").applyInArrow(build, NODE))

    parts = nodes.where("key IS NOT NULL")
    ends = (parts.where("ends IS NOT NULL").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
            .select("key", "ends").mapInArrow(_digests, "key binary, digest string"))
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    split = stored(parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *total,
                                            F.min("parent_key").alias("parent_key"))
                   .join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))))
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent_key"]
    every = (nodes.where("key IS NULL").select(*columns, "parent_conv_id")
             .unionByName(split.select(*columns, F.lit(None).cast("long").alias("parent_conv_id"))))
    above = split.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    return join_summary(every, above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
