"""Score text quality by a vote of the nearest labelled documents.

A text becomes counts of adjacent character pairs over 64 character classes,
which hold letters, case, punctuation and layout of any language, and of words
that repeat the word before or do not.  Latent
semantic analysis of a bounded sample of labelled texts turns the counts into
short vectors.  The labelled vectors are broadcast; every document is compared
with all of them by exact cosine products in blocks, and its nearest ones vote
with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.textarrays import WHITE_SPACE, Words, slices, text_buffer

CLASSES = 64
PAIRS = CLASSES * CLASSES
WORD_WEIGHT = 16  # a word counts as much as this many character pairs


def _character_classes() -> np.ndarray:
    """Lower-case letters and ASCII symbols stand for themselves; other characters share a class by kind."""
    table = np.zeros(256, np.int32)
    symbols = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    table[symbols] = 32 + np.arange(len(symbols))
    table[97:123] = np.arange(26)
    table[65:91], table[48:58], table[128:] = 26, 27, 28
    table[0x20], table[[9, 10, 11, 12, 13]] = 29, 30
    table[[*range(9), *range(14, 32), 127]] = 31
    return table


CHARACTER_CLASS = _character_classes()


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of each text's character pairs, a line break before and after it included,
    and of its words that do and do not repeat the one before."""
    data, bounds = text_buffer(column)
    rows = len(bounds) - 1
    size = np.diff(bounds)
    code = np.full(len(data) + 2 * rows, CHARACTER_CLASS[10], np.int32)
    place = np.ones(len(code), dtype=bool)
    first = bounds[:-1] + 2 * np.arange(rows)
    place[first] = place[first + size + 1] = False
    code[place] = CHARACTER_CLASS[data]
    pair = code[:-1] * CLASSES + code[1:]
    row = np.repeat(np.arange(rows) * PAIRS, size + 2)[:-1]
    inside = np.ones(len(pair), dtype=bool)
    inside[(first + size + 1)[:-1]] = False  # from one text's end to the next one's start
    pairs = np.bincount((row + pair)[inside], minlength=rows * PAIRS).reshape(rows, PAIRS)
    words = Words(column, WHITE_SPACE, lower=True)
    row = words.row_of_word()
    same = np.append(False, (words.name[1:] == words.name[:-1]) & (row[1:] == row[:-1]))[:len(row)]
    repeated = np.bincount(row[same], minlength=rows)
    other = np.bincount(row[~same], minlength=rows)
    return np.column_stack([pairs, WORD_WEIGHT * repeated, WORD_WEIGHT * other])


def leading_vectors(matrix: np.ndarray, many: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their vectors, by subspace iteration.

    Needs room for a few more than ``many`` vectors where a full decomposition takes several such matrices.
    """
    start = np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), many + 16))).astype(matrix.dtype)
    basis = np.linalg.qr(start)[0]
    for _ in range(rounds):
        basis = np.linalg.qr(matrix @ basis)[0]
    values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ vectors


class NearestVote:
    """Labelled vectors and the projection that made them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 25):
        self.neighbours, self.labels = neighbours, labels.astype(np.float32)
        held = (counts > 0).sum(axis=0)
        self.weight = np.log((1 + len(counts)) / (1 + held)).astype(np.float32) + 1
        scaled = self._scaled(counts)
        values, vectors = leading_vectors(scaled @ scaled.T, dimensions)
        top = np.argsort(values)[::-1][:dimensions]
        top = top[values[top] > 1e-6 * values.max()]
        self.terms = (scaled.T @ vectors[:, top]) / np.sqrt(values[top]).astype(np.float32)
        self.vectors = self._vectors(scaled)

    def _scaled(self, counts: np.ndarray) -> np.ndarray:
        scaled = np.sqrt(counts, dtype=np.float32)
        scaled *= self.weight
        scaled /= np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
        return scaled

    def _vectors(self, scaled: np.ndarray) -> np.ndarray:
        vectors = scaled @ self.terms
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        cosine = self._vectors(self._scaled(counts)) @ self.vectors.T
        k = min(self.neighbours, cosine.shape[1])
        near = np.argpartition(cosine, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-3) ** 8
        return (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)


def fit_votes(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
              label: str = "quality", most_each: int = 1000) -> NearestVote | None:
    """Fit on at most ``most_each`` documents of either label, picked by a hash of the id.

    Contradicting labels of one document count by their majority; null labels
    and ids do not count.  Returns None if no labelled text is found.
    """
    voted = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg((F.avg(label) >= 0.5).cast("int").alias("label")))
    order = F.xxhash64(F.lit("vote"), "id")
    chosen = voted.where("label = 1").orderBy(order).limit(most_each).unionByName(
        voted.where("label = 0").orderBy(order).limit(most_each))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (p for at in range(0, len(batch), 256) for p in slices(batch.slice(at, 256), "text")):
                rows = term_counts(part.column("text")).astype(np.float32)
                yield pa.record_batch({"label": part.column("label"),
                                       "counts": pa.array([r.tobytes() for r in rows], pa.binary())})

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id").select("label", "text")
            .mapInArrow(count, "label int, counts binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], r["counts"]))
    chosen_labels = np.array([r["label"] for r in rows])
    counts = np.empty((len(rows), PAIRS + 2), np.float32)
    for i in reversed(range(len(rows))):
        counts[i] = np.frombuffer(rows.pop()["counts"], np.float32)
    return NearestVote(counts, chosen_labels)


def score_quality(docs: DataFrame, votes: NearestVote | None, text: str = "text") -> DataFrame:
    """One row per input row: its other columns as struct ``row`` and ``score``, 0 to 1.

    Null texts are scored as empty ones.  Without any labelled text every score is 0.5.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    if votes is None:
        return docs.select(others, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (p for at in range(0, len(batch), 256) for p in slices(batch.slice(at, 256), "text")):
                scores = shared.value.scores(term_counts(part.column("text"))).astype(np.float64)
                yield pa.record_batch({"row": part.column("row"), "score": pa.array(np.clip(scores, 0, 1))})

    frame = docs.select(others, F.col(text).cast("string").alias("text"))
    return frame.mapInArrow(score, f"row {frame.schema['row'].dataType.simpleString()}, score double")


def drop_low_quality(docs: DataFrame, votes: NearestVote | None, least: float = 0.7, text: str = "text") -> DataFrame:
    """The rows whose text scores ``least`` or more, unchanged; all rows if nothing is labelled."""
    if votes is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (p for at in range(0, len(batch), 256) for p in slices(batch.slice(at, 256), text)):
                yield part.filter(pa.array(shared.value.scores(term_counts(part.column(text))) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark, folder: str) -> DataFrame:
    """Score every stored document; a quarter of the labels stays out of training to measure by."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_votes(docs, labels))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
