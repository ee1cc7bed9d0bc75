"""Mine hard negatives: rows of another label that are almost as near to an anchor as its own kind.

Vectors are turned into integers, so every score is exact.  Anchors and
candidates are dealt into tiles; each pair of tiles is multiplied by Strassen's
recursion, which needs seven products of half the size where the plain way needs
eight.  A tile hands on only its few best rows for each anchor.  These short
lists merge in any order, first into each anchor's positives, then, in a second
pass over the tiles, into the negatives inside every positive's score window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.stored import stored

TILE = 1024  # about how many anchors or candidates one task multiplies at once
DIRECT = 16  # matrices with a side of this length or less are multiplied directly
LARGEST = 2**23  # larger integers count as this one: sums over 1,024 components, times 100, then fit 64 bits
NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in 64-bit integers by Strassen's recursion; odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    m, k, n = -(-rows // 2), -(-inner // 2), -(-columns // 2)
    a = np.pad(a, ((0, 2 * m - rows), (0, 2 * k - inner)))
    b = np.pad(b, ((0, 2 * k - inner), (0, 2 * n - columns)))
    (a11, a12), (a21, a22) = (a[:m, :k], a[:m, k:]), (a[m:, :k], a[m:, k:])
    (b11, b12), (b21, b22) = (b[:k, :n], b[:k, n:]), (b[k:, :n], b[k:, n:])
    both = multiply(a11 + a22, b11 + b22)
    low_left = multiply(a21 + a22, b11)
    top_right = multiply(a11, b12 - b22)
    low_right = multiply(a22, b21 - b11)
    top_left = multiply(a11 + a12, b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n] = both + low_right - top_left + multiply(a12 - a22, b21 + b22)
    out[:m, n:] = top_right + top_left
    out[m:, :n] = low_left + low_right
    out[m:, n:] = both - low_left + top_right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``most`` highest allowed scores of every row as ``(rows, columns)``; equal ones from left to right."""
    left = np.where(allowed, scores, NONE)
    every = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        column = left.argmax(axis=1)
        found = left[every, column] != NONE
        if not found.any():
            return
        yield every[found], column[found]
        left[every, column] = NONE


def integers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    vectors = column.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def _tile(anchors: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, pa.Table, np.ndarray, np.ndarray]:
    """Scores of all anchors with all candidates (in the order of their ids), those candidates, and who is alike or the same."""
    candidates = candidates.sort_by("id")
    width = max(max(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()), default=0) for t in (anchors, candidates))
    scores = multiply(_matrix(anchors.column("vector"), width), _matrix(candidates.column("vector"), width).T)
    alike = anchors.column("label").to_numpy()[:, None] == candidates.column("label").to_numpy()
    same = anchors.column("id").to_numpy()[:, None] == candidates.column("id").to_numpy()
    return scores, candidates, alike, same


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
         highest: int = 95, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its nearest rows of the same label.

    A score is the inner product of two vectors in whole numbers (components
    times ``scale``, rounded down).  An anchor's positives are the ``positives``
    other rows of its label with the highest scores.  A positive's negatives are
    the ``negatives`` best rows of other labels that score between ``lowest``
    and ``highest`` percent of it.  Ties go to smaller ids.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component take
    no part.  Of rows that share an id, the one with the smallest label and
    vector counts.  Shorter vectors are filled up with zeros.  Integers beyond
    2**23 in size count as 2**23.  Anchors without positives, and positives
    without negatives, have no rows; neither has an empty table.
    """
    held = (vectors.where(usable(F.col(vector)) & F.col(label).isNotNull() & F.col(vec_id).isNotNull())
            .select(F.col(vec_id).cast("long").alias("id"), F.struct(
                F.col(label).cast("long").alias("label"), integers(F.col(vector), scale).alias("vector"),
                F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")))
    rows = stored(held.select("id", "row.*"))
    size = rows.agg(F.count("*").alias("all"), F.count_if("anchor").alias("anchors")).first()
    across, down = (max(1, -(-n // TILE)) for n in (size["all"], size["anchors"]))

    def tiles(frame: DataFrame, own: str, blocks: int, other: str, times: int) -> DataFrame:
        """Deal rows into ``blocks`` and send each block to all ``times`` blocks of the other side."""
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))  # both sides need keys of one type
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)))).groupBy("down", "across"))

    candidates = tiles(rows.select("id", "label", "vector"), "across", across, "down", down)

    def near(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(others):
            scores, others, alike, same = _tile(anchors, others)
            found = [(anchors.column("id").to_numpy()[a], others.column("id").to_numpy()[c], scores[a, c])
                     for a, c in best(scores, alike & ~same, positives)]
        return _columns(found, ["anchor_id", "positive_id", "positive_score"])

    anchors = rows.where("anchor").select("id", "label", "vector")
    kind = "anchor_id long, positive_id long, positive_score long"
    merged = top_k_per_group(tiles(anchors, "down", down, "across", across).cogroup(candidates).applyInArrow(near, kind),
                             ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
    chosen = merged.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("limits"))

    def inside(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(others):
            scores, others, alike, _ = _tile(anchors, others)
            lists = anchors.column("positives").combine_chunks()
            first, count = lists.offsets.to_numpy()[:-1], np.diff(lists.offsets.to_numpy())
            names = lists.values.to_numpy()
            limits = anchors.column("limits").combine_chunks().values.to_numpy()
            for k in range(positives):
                have = np.flatnonzero(count > k)
                at = first[have] + k
                limit, some = limits[at, None], scores[have]
                window = (lowest * limit <= 100 * some) & (100 * some <= highest * limit) & ~alike[have]
                found += [(anchors.column("id").to_numpy()[have[a]], names[at[a]], others.column("id").to_numpy()[c],
                           limits[at[a]], some[a, c]) for a, c in best(some, window, negatives)]
        return _columns(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    asked = tiles(stored(anchors.join(chosen, "id")), "down", down, "across", across)
    found = asked.cogroup(candidates).applyInArrow(
        inside, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _columns(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))
