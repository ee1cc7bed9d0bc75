"""Score texts for toxicity with a bidirectional recurrent network over all their windows.

A word enters the network as three numbers: what labelled texts say about the
word, about its first characters and about the most telling run of characters
inside it.  Two gated recurrent layers read a window of words in both
directions, attention picks the telling places, and the highest of a text's
overlapping windows is its score.

The network is small and is trained in NumPy on the most telling window of a
bounded sample of labelled texts.  The numbers that it learns from come from the
other half of the sample, so a word that only one text has proves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.textarrays import LOWER, NOT_ALPHANUMERIC, Words, pieces, slices
from quarry.stored import stored

BITS = 18
CELLS = 1 << BITS  # of each of the three tables: words, first characters, runs of characters
RUN = 4  # bytes in a run
WINDOW, STEP = 32, 16  # words in a window, and from one window to the next
HIDDEN = 12
CHUNK = 2048  # windows that go through the network together


class Cells:
    """The table cells of every word and of its character runs."""

    def __init__(self, column: pa.Array):
        self.words = words = Words(column, NOT_ALPHANUMERIC, lower=True)
        self.word = (words.name >> np.uint64(64 - BITS)).astype(np.int64)
        data = LOWER[words.data].astype(np.uint32)
        value = np.zeros(max(len(data) - RUN + 1, 0), np.uint32)
        for i in range(RUN):
            value |= data[i:i + len(value)] << np.uint32(8 * i)
        self.run = ((value * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64)
        self.long = np.flatnonzero(words.end - words.start >= RUN)  # shorter words have no runs
        self.first, self.last = words.start[self.long], words.end[self.long] - RUN + 1

    def of_texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct cells, of all three tables, as ``(text, cell)``."""
        row = self.words.row_of_word()
        times = self.last - self.first
        text = np.concatenate([row, row[self.long], np.repeat(row[self.long], times)])
        cell = np.concatenate([self.word, CELLS + self.run[self.first], 2 * CELLS + self.run[pieces(self.first, times)]])
        both = np.unique(text * (4 * CELLS) + cell)
        return both // (4 * CELLS), both % (4 * CELLS)

    def inputs(self, evidence: np.ndarray) -> np.ndarray:
        """Three numbers and a constant for each word, and a last row for places without a word."""
        out = np.zeros((len(self.word) + 1, 4), np.float32)
        out[:-1, 0] = evidence[self.word]
        if len(self.long):
            runs = np.append(evidence[2 * CELLS + self.run], np.float32(0))
            out[self.long, 1] = evidence[CELLS + self.run[self.first]]
            out[self.long, 2] = np.maximum.reduceat(runs, np.column_stack([self.first, self.last]).ravel())[::2]
        out[:, 3] = 1
        return out

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The text of every window and the words at its places (the last row of ``inputs`` beyond the end)."""
        size = np.diff(self.words.rows)
        count = np.where(size > 0, -(-np.maximum(size - WINDOW, 0) // STEP) + 1, 0)
        text = np.repeat(np.arange(len(size)), count)
        places = (self.words.rows[text] + STEP * pieces(np.zeros(len(size), np.int64), count))[:, None] + np.arange(WINDOW)
        return text, np.where(places < self.words.rows[text + 1, None], places, len(self.word))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers, one for each direction, and attention over their states."""

    def __init__(self, inputs: int = 4, hidden: int = HIDDEN, seed: int = 1):
        random = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {f"{kind}{way}": small(size, 3 * hidden) for way in (0, 1) for kind, size in (("in", inputs), ("state", hidden))}
        self.weights |= {"attention": small(2 * hidden), "out": small(2 * hidden), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, there: np.ndarray, way: int, steps: list | None) -> np.ndarray:
        """States after every place; ``x`` has places, windows and inputs."""
        inner, outer = self.weights[f"state{way}"], self.weights[f"in{way}"]
        hidden = len(inner)
        states = np.zeros((*x.shape[:2], hidden), np.float32)
        state = np.zeros((x.shape[1], hidden), np.float32)
        for t in range(len(x))[::1 - 2 * way]:
            entered, kept = x[t] @ outer, state @ inner
            gates = _sigmoid(entered[:, :2 * hidden] + kept[:, :2 * hidden])
            keep, reset = gates[:, :hidden], gates[:, hidden:]
            new = np.tanh(entered[:, 2 * hidden:] + reset * kept[:, 2 * hidden:])
            if steps is not None:
                steps.append((t, state, keep, reset, new, kept[:, 2 * hidden:]))
            state = (new + keep * (state - new)) * there[t][:, None]
            states[t] = state
        return states

    def scores(self, x: np.ndarray, there: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """The probability of every window; ``there`` marks places that hold a word."""
        steps: list[list | None] = [None, None] if trace is None else [[], []]
        states = np.concatenate([self._read(x, there, way, steps[way]) for way in (0, 1)], axis=2)
        pull = np.where(there, states @ self.weights["attention"], -1e9)
        share = np.exp(pull - pull.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if trace is not None:
            trace |= {"steps": steps, "states": states, "share": share, "pooled": pooled}
        return _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the weighted cross-entropy for all weights."""
        trace: dict = {}
        wrong = (self.scores(x, there, trace) - labels) * weight
        states, share, pooled = trace["states"], trace["share"], trace["pooled"]
        slopes = {"out": wrong @ pooled, "bias": wrong.sum(keepdims=True)}
        to_pooled = wrong[:, None] * self.weights["out"]
        to_pull = share * (np.einsum("tbh,bh->tb", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
        slopes["attention"] = np.einsum("tb,tbh->h", to_pull, states)
        to_states = share[:, :, None] * to_pooled + to_pull[:, :, None] * self.weights["attention"]
        hidden = states.shape[2] // 2
        for way in (0, 1):
            inner = self.weights[f"state{way}"]
            into, within = np.zeros_like(self.weights[f"in{way}"]), np.zeros_like(inner)
            back = np.zeros((x.shape[1], hidden), np.float32)
            for t, state, keep, reset, new, kept in reversed(trace["steps"][way]):
                back = (back + to_states[t, :, way * hidden:(way + 1) * hidden]) * there[t][:, None]
                to_new = back * (1 - keep) * (1 - new**2)
                gates = [back * (state - new) * keep * (1 - keep), to_new * kept * reset * (1 - reset)]
                into += x[t].T @ np.concatenate([*gates, to_new], axis=1)
                through = np.concatenate([*gates, to_new * reset], axis=1)
                within += state.T @ through
                back = back * keep + through @ inner.T
            slopes |= {f"in{way}": into, f"state{way}": within}
        return slopes

    def train(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray, weight: np.ndarray, epochs: int = 30,
              batch: int = 128, rate: float = 0.01, seed: int = 2) -> None:
        """Adam with a falling rate; ``x`` has places, windows and inputs."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total, done = epochs * -(-len(labels) // batch), 0
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                done += 1
                for k, slope in self.gradients(x[:, some], there[:, some], labels[some], weight[some] / len(some)).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.001 * (slope**2 - square[k])
                    step = mean[k] / (1 - 0.9**done) / (np.sqrt(square[k] / (1 - 0.999**done)) + 1e-7)
                    self.weights[k] -= (rate * (1 - done / (total + 1)) * step).astype(np.float32)


class ToxicityModel:
    """What labelled texts say about words and characters, and the network that reads it."""

    def __init__(self, evidence: np.ndarray, network: Network):
        self.evidence, self.network = evidence, network

    def scores(self, column: pa.Array) -> np.ndarray:
        """The highest window of every text; 0 without words."""
        cells = Cells(column)
        text, places = cells.windows()
        out = np.zeros(len(column))
        if len(text):
            inputs = cells.inputs(self.evidence)
            found = np.concatenate([self.network.scores(inputs[p.T], p.T < len(cells.word))
                                    for p in np.array_split(places, -(-len(places) // CHUNK))])
            np.maximum.at(out, text, found)
        return out


def _evidence(held: np.ndarray, texts: np.ndarray, doubt: float = 4.0) -> np.ndarray:
    """How much oftener toxic texts have each cell, as a logarithm; 0 where nothing is known.

    ``held`` counts clean and toxic texts with each cell, ``texts`` all of them.
    """
    share = texts / texts.sum()
    clean, toxic = (held[i] / (doubt * share[i]) + 1 for i in (0, 1))
    return np.log(toxic / clean).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
                 most_each: int = 2000) -> ToxicityModel | None:
    """Fit on at most ``most_each`` documents of either label, picked by a hash of the id.

    Contradicting labels of one document count by their majority; null labels
    and ids do not count.  Returns None unless both labels have texts.
    """
    voted = stored(labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
                   .groupBy(F.col(doc_id).alias("id")).agg((F.avg(label) >= 0.5).cast("int").alias("label")))
    order = F.xxhash64(F.lit("toxicity"), "id")
    chosen = voted.where("label = 1").orderBy(order).limit(most_each).unionByName(
        voted.where("label = 0").orderBy(order).limit(most_each))
    half = F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2)).cast("int").alias("half")
    sample = stored(docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
                    .join(F.broadcast(chosen), "id").select("text", "label", half))
    texts = np.zeros((2, 2))
    for r in sample.groupBy("half", "label").count().collect():
        texts[r["half"], r["label"]] = r["count"]
    if not texts.sum(axis=0).all():
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, cell = Cells(part.column("text")).of_texts()
                yield pa.record_batch({"half": part.column("half").take(pa.array(row)), "label": part.column("label").take(pa.array(row)),
                                       "cell": pa.array(cell.astype(np.int32))})

    held = np.zeros((2, 2, 3 * CELLS))
    counted = (sample.mapInArrow(count, "half int, label int, cell int").groupBy("half", "label", "cell").count().toArrow())
    held[tuple(counted.column(c).to_numpy() for c in ("half", "label", "cell"))] = counted.column("count").to_numpy()
    # Texts of one half are read with what the other half says; a half without one of the labels says nothing.
    other = [_evidence(held[1 - h], texts[1 - h]) if texts[1 - h].all() else np.zeros(3 * CELLS, np.float32) for h in (0, 1)]
    shared = docs.sparkSession.sparkContext.broadcast(other)

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The window of each text whose words say most for toxicity."""
        for batch in batches:
            for part in slices(batch, "text"):
                cells = Cells(part.column("text"))
                row, places = cells.windows()
                inputs = np.stack([cells.inputs(e) for e in shared.value])[part.column("half").to_numpy()[row, None], places]
                inputs[..., 3] = places < len(cells.word)
                weight = np.maximum(inputs[..., :3], 0).sum(axis=(1, 2))
                best = np.lexsort((-weight, row))
                best = best[np.unique(row[best], return_index=True)[1]]
                yield pa.record_batch({"label": part.column("label").take(pa.array(row[best])),
                                       "inputs": pa.array([i.tobytes() for i in inputs[best]], pa.binary())})

    windows = sorted(sample.mapInArrow(telling, "label int, inputs binary").collect())
    shared.destroy()
    if not windows:
        return None
    x = np.stack([np.frombuffer(w["inputs"], np.float32).reshape(WINDOW, 4) for w in windows], axis=1)
    there, target = x[..., 3] > 0, np.array([w["label"] for w in windows], np.float32)
    x = np.where(np.arange(4) == 3, np.float32(1), x)
    known = {r["label"]: r["count"] for r in voted.groupBy("label").count().collect()}
    # Each label weighs as much as it has documents, so that a score is a probability among all of them.
    weight = np.where(target == 1, known[1] / target.sum(), known[0] / max((1 - target).sum(), 1)) * len(target) / sum(known.values())
    network = Network()
    network.train(x, there, target, weight.astype(np.float32))
    return ToxicityModel(_evidence(held.sum(axis=0), texts.sum(axis=0)), network)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """One row per input row: its other columns as struct ``row`` and ``score``, 0 to 1.

    Every window of the whole text is scored, whatever its length.  Null and
    empty texts score 0, and so does everything without a model.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    if model is None:
        return docs.select(others, F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"row": part.column("row"), "score": pa.array(shared.value.scores(part.column("text")))})

    frame = docs.select(others, F.col(text).cast("string").alias("text"))
    return frame.mapInArrow(score, f"row {frame.schema['row'].dataType.simpleString()}, score double")


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score every stored document; a quarter of the labels stays out of training to measure by."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
