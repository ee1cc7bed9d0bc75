"""Find and remove benchmark passages in training texts with a suffix automaton.

The items of a benchmark go into one generalised suffix automaton over words:
its states stand for all passages of all items.  Training words are streamed
through it, which gives at every word the length of the longest item passage
that ends there.  Once that length reaches the window, a passage has leaked.

Words outside the benchmark's vocabulary end every match, so only stretches of
known words long enough for a window enter the automaton.  A large benchmark is
split over several automata of bounded size, one pass over the texts for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.stored import stored
from quarry.llm.textarrays import NOT_ALPHANUMERIC, Words, cover, slices

MOST_WORDS = 200_000  # item words in one automaton; bounds what is broadcast


class Automaton:
    """A generalised suffix automaton with the items of every window in it."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window = window
        words = Words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.vocabulary, ids = np.unique(words.name, return_inverse=True)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [ids[a:b].tolist() for a, b in zip(words.rows[:-1], words.rows[1:])]
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(t) for t in texts if t)])
        self.items: dict[int, set[str]] = {}  # by the state that holds a window
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for (item, _), text in zip(items, texts):
            state = 0
            for n, word in enumerate(text, 1):
                state = self.next[state][word]
                if n >= window:
                    self.items.setdefault(self._holding(state, window), set()).add(item)
            if 0 < len(text) < window:
                self.short.setdefault(state, []).append((len(text), item))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else self._split(at, word, to)
        return new

    def _state(self, follow: dict[int, int], link: int, length: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """Give the shorter passages of state ``to`` a state of their own."""
        part = self._state(dict(self.next[to]), self.link[to], self.length[at] + 1)
        self.link[to] = part
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _holding(self, state: int, length: int) -> int:
        """The state that stands for the last ``length`` words of a longer match."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def known(self, names: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of word names, -1 for other words."""
        if not len(self.vocabulary):
            return np.full(len(names), -1)
        sieve = np.zeros(1 << 20, dtype=bool)
        sieve[self.vocabulary >> np.uint64(44)] = True
        maybe = np.flatnonzero(sieve[names >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, names[maybe]), len(self.vocabulary) - 1)
        ids = np.full(len(names), -1)
        ids[maybe] = np.where(self.vocabulary[at] == names[maybe], at, -1)
        return ids

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """``(end, length, items)`` of every window that ends at a word of the stretch."""
        follow, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            if matched >= window:
                yield end, window, self.items[self._holding(state, window)]
            if self.short:
                at, most = state, matched
                while at > 0:
                    for size, item in self.short.get(at, ()):
                        if size <= most:
                            yield end, size, {item}
                    at = link[at]


def _automata(items: DataFrame, text: str, item_id: str, window: int) -> Iterator[Automaton]:
    """Automata over all items, each of a bounded number of words."""
    group, size = [], 0
    rows = items.select(F.col(item_id).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator()
    for item, words in rows:
        group.append((item, words))
        size += len(words) // 4 + 1
        if size > MOST_WORDS:
            yield Automaton(group, window)
            group, size = [], 0
    yield Automaton(group, window)


def mark_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                   item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Mark every word of ``docs`` inside a passage of ``window`` consecutive words of an item.

    Words are ASCII-lower-cased letters, digits and all non-ASCII characters; an
    item of fewer words counts as one passage.  Returns one row per input row:
    the other columns as struct ``row``, ``n_words``, ``n_hit``, ``items``
    (sorted ids of the items found) and ``clean``, the text without the marked
    passages.  Null texts and items have no words; passages of an item without
    an id are marked but not listed.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    marked = docs.select(
        F.struct(*others).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("hits"),
        F.array().cast("array<string>").alias("items"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in marked.schema)
    context = docs.sparkSession.sparkContext
    automata = _automata(items, item_text, item_id, window)
    automaton = next(automata)
    for following in automata:
        marked = stored(marked.mapInArrow(_marker(context.broadcast(automaton)), schema))
        automaton = following
    mark = _marker(context.broadcast(automaton))
    final = ", ".join(["row " + marked.schema["row"].dataType.simpleString(),
                       "clean string, n_words bigint, n_hit bigint, items array<string>"])
    return marked.mapInArrow(lambda batches: _cleaner(mark(batches)), final)  # one Python worker a task does both


def _marker(shared):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                ids = automaton.known(words.name)
                hit = np.concatenate([np.zeros(0, bool), *(
                    np.unpackbits(np.frombuffer(h, np.uint8), count=n) if h else np.zeros(n, np.uint8)
                    for h, n in zip(part.column("hits").to_pylist(), np.diff(words.rows).tolist()))]).astype(bool)
                found = [set(i) for i in part.column("items").to_pylist()]
                edge = np.zeros(len(ids) + 1, dtype=bool)  # a stretch ends with its row or at an unknown word
                edge[words.rows] = True
                edge[1:-1] |= (ids[1:] < 0) != (ids[:-1] < 0)
                cuts = np.flatnonzero(edge)
                long_ = np.flatnonzero((np.diff(cuts) >= automaton.shortest) & (ids[cuts[:-1]] >= 0)) if len(ids) else []
                rows = np.searchsorted(words.rows, cuts[long_], side="right") - 1
                for a, b, row in zip(cuts[long_], cuts[np.asarray(long_, int) + 1], rows):
                    for end, size, items in automaton.stream(ids[a:b].tolist()):
                        hit[a + end - size:a + end] = True
                        found[row] |= items
                yield pa.record_batch({
                    "row": part.column("row"), "text": part.column("text"), "n_words": pa.array(np.diff(words.rows)),
                    "hits": pa.array([np.packbits(hit[a:b]).tobytes() if hit[a:b].any() else b""
                                      for a, b in zip(words.rows[:-1], words.rows[1:])], pa.binary()),
                    "items": pa.array([sorted(f - {None}) for f in found], pa.list_(pa.string()))})
    return mark


def _cleaner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked passages out of the texts."""
    for batch in batches:
        texts, counts = [], []
        for text, n, hits in zip(*(batch.column(c) for c in ("text", "n_words", "hits"))):
            hits = hits.as_py()
            counts.append(0)
            if hits:
                words = Words(pa.array([text.as_py()]), NOT_ALPHANUMERIC, lower=True)
                hit = np.unpackbits(np.frombuffer(hits, np.uint8), count=n.as_py()).astype(bool)
                counts[-1] = int(hit.sum())
                joined = np.flatnonzero(hit[1:] & hit[:-1])  # what stands between two marked words goes too
                gone = cover(np.append(words.start[hit], words.end[joined]),
                             np.append(words.end[hit], words.start[joined + 1]), len(words.data))
                texts.append(words.data[~gone].tobytes().decode())
            else:
                texts.append(text)
        yield pa.record_batch({
            "row": batch.column("row"), "clean": pa.array([t if isinstance(t, str) else t.as_py() for t in texts], pa.string()),
            "n_words": batch.column("n_words"), "n_hit": pa.array(counts, pa.int64()), "items": batch.column("items")})


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Per stored document: its words, how many stand in benchmark passages, and which items those are from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return mark_benchmark(docs, items).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
