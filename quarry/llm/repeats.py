"""Shared steps of the two exact-repeat operators: who else has this passage?

Documents are dealt into batches of a few megabytes.  Inside a batch every
window of 50 tokens gets an *anchor*, a fingerprint that depends on the
window's own tokens only, so equal windows have equal anchors wherever they
stand.  Neighbouring windows mostly share their anchor, which makes anchors some
twenty times fewer than windows.  Batches send each distinct anchor once to the
bucket that owns it and hear back which ones other documents hold as well; only
windows with such an anchor are then compared in full.

Messages are packed arrays, one row per (sender, bucket).  Each batch sends an
anchor once however often it holds it, so a passage that stands in a third of
all documents costs its bucket one entry per batch and no more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LAST_ID = 2**63 - 1
MAIL = "bucket int, batch int, keys binary, docs binary, more binary"


def batch_count(docs: DataFrame, batches: int | None) -> int:
    """Batches to deal documents into: by default four for each shuffle partition."""
    return batches or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(docs: DataFrame, text: str, doc_id: str, batches: int) -> DataFrame:
    """``doc`` (rows without an id come last), ``text``, ``batch`` and the other columns as ``row``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.struct(*others).alias("row"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(batches)).cast("int").alias("batch"))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The owner of each key; sorted keys have sorted owners."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def first_of(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal sorted keys begins."""
    new = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    return np.flatnonzero(new)


def smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with the smallest and the largest document that holds it."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    at = first_of(keys)
    if not len(at):
        return keys, docs, docs
    return keys[at], np.minimum.reduceat(docs, at), np.maximum.reduceat(docs, at)


def pack(docs: np.ndarray) -> bytes:
    """Document ids byte plane by byte plane: the many zero bytes then compress to nothing."""
    return docs.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def mail(batch: int, buckets: np.ndarray, fields: Callable[[slice], tuple[bytes, bytes, bytes]]) -> pa.Table:
    """One row for each bucket that occurs in the sorted ``buckets``."""
    at = first_of(buckets)
    ends = np.append(at[1:], len(buckets))
    rows = [fields(slice(a, b)) for a, b in zip(at, ends)]
    keys, docs, more = zip(*rows) if rows else ((), (), ())
    return pa.table({
        "bucket": pa.array(buckets[at].astype(np.int32)), "batch": pa.array([batch] * len(at), pa.int32()),
        "keys": pa.array(keys, pa.binary()), "docs": pa.array(docs, pa.binary()), "more": pa.array(more, pa.binary())})


def shared_anchors(docs: DataFrame, anchors: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
                   buckets: int) -> DataFrame:
    """Tell each batch which of its anchors more than one document holds.

    ``anchors`` returns a batch's anchors and the document of each.  The answer
    has one row per batch and bucket, with the low halves of the shared anchors
    in ``keys``; ``is_shared`` reads it.  Two different anchors with equal low
    halves in one bucket are rare and only cause a needless comparison.
    """
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        names, low, high = smallest(*anchors(table))
        many = low < high
        halves = names.astype(np.uint32)

        def fields(s: slice) -> tuple[bytes, bytes, bytes]:
            return halves[s][~many[s]].tobytes(), b"", halves[s][many[s]].tobytes()

        return mail(key[0].as_py(), bucket_of(names, buckets), fields)

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint32) for c in ("keys", "more") for k in table.column(c).to_pylist()]
        ends = np.cumsum([len(p) for p in parts])
        n = len(parts) // 2
        held = np.concatenate(parts)
        order = np.argsort(held)
        at = first_of(held[order])
        size = np.diff(np.append(at, len(order)))
        several = np.maximum.reduceat(order >= ends[n - 1], at) if len(at) else at  # in one batch already
        shared = np.empty(len(held), dtype=bool)
        shared[order] = np.repeat((size > 1) | several, size)
        told = [p[t] for p, t in zip(parts, np.split(shared, ends[:-1]))]
        replies = [np.concatenate([a, b]).tobytes() for a, b in zip(told[:n], told[n:])]
        return pa.table({
            "bucket": table.column("bucket"), "batch": table.column("batch"), "keys": pa.array(replies, pa.binary()),
            "docs": pa.array([b""] * n, pa.binary()), "more": pa.array([b""] * n, pa.binary())})

    return docs.groupBy("batch").applyInArrow(ask, MAIL).groupBy("bucket").applyInArrow(answer, MAIL)


def is_shared(names: np.ndarray, replies: pa.Table, buckets: int) -> np.ndarray:
    """Which anchors the replies to this batch list."""
    known = [np.frombuffer(k, np.uint32).astype(np.uint64) | (np.uint64(b) << np.uint64(32))
             for b, k in zip(replies.column("bucket").to_pylist(), replies.column("keys").to_pylist())]
    asked = names & np.uint64(0xFFFFFFFF) | (bucket_of(names, buckets) << np.uint64(32))
    return np.isin(asked, np.concatenate(known)) if known else np.zeros(len(names), bool)
