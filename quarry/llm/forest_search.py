"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample: every node splits its vectors at the
median of their projection on the line between two of them.  All vectors are
then dropped into their leaf in each tree.  A query walks all trees through one
shared priority queue, which always follows the branch whose split planes lie
nearest to the query (by the sum of their squared distances), until it has
visited enough leaves.  The vectors of those
leaves are ranked exactly.

Copies of one vector are stored once with the ids that can still be among the k
nearest, so a vector that fills a third of the table takes one place in a leaf.
Leaves grow with the table; a large one is dealt into blocks, each of which is
ranked in a task of its own for all queries that visit the leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.textarrays import mix, pieces
from quarry.stored import stored

BLOCK_MEMBERS, SLICE_QUERIES = 4096, 512  # about how many vectors of a leaf are multiplied with how many queries at once


class Tree:
    """Split planes of one tree; a negative child ``-1 - n`` is leaf ``n``."""

    def __init__(self, sample: np.ndarray, leaf_size: int, random: np.random.Generator):
        self.normal: list[np.ndarray] = []
        self.offset: list[float] = []
        self.child: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(sample, leaf_size, random)
        self.planes = np.array(self.normal, np.float32).reshape(len(self.normal), sample.shape[1])
        self.offset_ = np.array(self.offset, np.float32)
        self.children = np.array(self.child, np.int64).reshape(-1, 2)

    def _grow(self, vectors: np.ndarray, leaf_size: int, random: np.random.Generator) -> int:
        if len(vectors) > leaf_size:
            for _ in range(5):
                a, b = vectors[random.choice(len(vectors), 2, replace=False)]
                normal = a / np.linalg.norm(a) - b / np.linalg.norm(b)
                side = vectors @ normal
                middle = float(np.median(side))
                right = side > middle
                if right.any() and not right.all():
                    node = len(self.normal)
                    self.normal.append(normal / np.linalg.norm(normal))
                    self.offset.append(middle / float(np.linalg.norm(normal)))
                    self.child.append([0, 0])
                    self.child[node] = [self._grow(vectors[~right], leaf_size, random),
                                        self._grow(vectors[right], leaf_size, random)]
                    return node
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector, all of them going down together."""
        node = np.full(len(vectors), self.root)
        while (live := np.flatnonzero(node >= 0)).size:
            at = node[live]
            right = np.einsum("ij,ij->i", vectors[live], self.planes[at]) > self.offset_[at]
            node[live] = self.children[at, right.astype(int)]
        return -1 - node


def nearest_leaves(trees: list[Tree], query: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """``(tree, leaf)`` of the first ``visits`` leaves, nearest split planes first over all trees."""
    sides = [tree.planes @ query - tree.offset_ for tree in trees]
    queue = [(0.0, t, tree.root) for t, tree in enumerate(trees)]
    found = []
    while queue and len(found) < visits:
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            side = float(sides[t][node])
            children = trees[t].child[node]
            heapq.heappush(queue, (far + side * side, t, children[side <= 0]))
            node = children[side > 0]
        found.append((t, -1 - node))
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
           trees: int = 8, visits: int = 48, sample: int = 20_000, leaf_size: int = 400, seed: int = 7) -> DataFrame:
    """The ``k`` nearest other vectors, by inner product, of every vector that ``is_query`` picks.

    Every usable vector is indexed; the trees' planes are fitted on at most
    ``sample`` of them.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product in double precision; ties go to smaller ids.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without an id or of another length than most.  Of rows
    that share an id, the one with the smallest vector counts.
    """
    rows = (vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull())
            .groupBy(F.col(vec_id).cast("long").alias("id")).agg(F.min(F.col(vector).cast("array<float>")).alias("vector")))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == size["n"])

    # Among equal vectors only the k + 1 smallest ids can be anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    picked = distinct.orderBy(F.xxhash64(F.lit(seed), F.col("ids")[0])).limit(sample).select("vector").toArrow()
    fitted = _matrix(picked.column("vector").combine_chunks())
    random = np.random.default_rng(seed)
    forest = vectors.sparkSession.sparkContext.broadcast([Tree(fitted, leaf_size, random) for _ in range(trees)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(tree.leaves, np.int64) for tree in forest.value]
        for batch in batches:
            matrix = _matrix(batch.column("vector"))
            for tree, sizes in zip(forest.value, held):
                sizes += np.bincount(tree.leaf_of(matrix), minlength=tree.leaves)
        yield pa.record_batch({
            "tree": pa.array(np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for h in held])),
            "leaf": pa.array(np.concatenate([np.arange(len(h)) for h in held])), "held": pa.array(np.concatenate(held))})

    sizes = distinct.select("vector").mapInArrow(count, "tree int, leaf long, held long").groupBy("tree", "leaf").agg(F.sum("held").alias("held"))
    blocks = [np.ones(tree.leaves, np.int64) for tree in forest.value]
    for leaf in sizes.where(F.col("held") > BLOCK_MEMBERS).collect():
        blocks[leaf["tree"]][leaf["leaf"]] = -(-leaf["held"] // BLOCK_MEMBERS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector"))
            spread = mix(np.array([i[0].as_py() for i in batch.column("ids")], np.int64).view(np.uint64)) >> np.uint64(1)
            for t, tree in enumerate(forest.value):
                leaf = tree.leaf_of(matrix)
                yield pa.record_batch({
                    "tree": pa.array(np.full(len(batch), t, np.int32)), "leaf": pa.array(leaf),
                    "block": pa.array(spread.astype(np.int64) % blocks[t][leaf]),
                    "vector": batch.column("vector"), "ids": batch.column("ids")})

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector"))
            found = [nearest_leaves(forest.value, q, visits) for q in matrix]
            row = np.repeat(np.arange(len(batch)), [len(f) for f in found])
            tree, leaf = np.array([x for f in found for x in f], np.int64).reshape(-1, 2).T
            times = np.array([blocks[t][n] for t, n in zip(tree, leaf)], np.int64)  # once for each block of the leaf
            row, tree, leaf = np.repeat(row, times), np.repeat(tree, times), np.repeat(leaf, times)
            yield pa.record_batch({
                "tree": pa.array(tree.astype(np.int32)), "leaf": pa.array(leaf),
                "block": pa.array(pieces(np.zeros(len(times), np.int64), times)),
                "id": batch.column("id").take(pa.array(row)), "vector": batch.column("vector").take(pa.array(row))})

    def rank(queries: pa.Table, members: pa.Table) -> pa.Table:
        """The k nearest members of one block of a leaf for each query that visits the leaf."""
        query, near, score = [], [], []
        if len(queries) and len(members):
            asked = _matrix(queries.column("vector").combine_chunks()).astype(np.float64)
            held = _matrix(members.column("vector").combine_chunks()).astype(np.float64)
            ids = members.column("ids").combine_chunks()
            first, count = ids.offsets.to_numpy()[:-1], np.diff(ids.offsets.to_numpy())
            flat = ids.values.to_numpy()
            most = min(k + 1, len(held))
            best = []
            for at in range(0, len(asked), SLICE_QUERIES):
                products = asked[at:at + SLICE_QUERIES] @ held.T
                least = np.partition(products, -most, axis=1)[:, -most, None]
                q, m = np.nonzero(products >= least - 1e-9)  # ties included
                best.append((q + at, m))
            q, m = (np.concatenate(part) for part in zip(*best))
            exact = (asked[q] * held[m]).sum(axis=1)
            at, pair = pieces(first[m], count[m]), np.repeat(np.arange(len(m)), count[m])
            query, near, score = queries.column("id").to_numpy()[q[pair]], flat[at], exact[pair]
            other = query != near
            query, near, score = query[other], near[other], score[other]
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    members = distinct.mapInArrow(place, "tree int, leaf long, block long, vector array<float>, ids array<bigint>")
    asked = (rows.withColumnRenamed("id", vec_id).where(is_query).withColumnRenamed(vec_id, "id")
             .mapInArrow(visit, "tree int, leaf long, block long, id long, vector array<float>"))
    near = (asked.groupBy("tree", "leaf", "block").cogroup(members.groupBy("tree", "leaf", "block"))
            .applyInArrow(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth stored embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(vectors, F.col("vec_id") % 20 == 0)
