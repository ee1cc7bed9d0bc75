"""Remove word passages that an earlier document already has, by recompression.

Each text becomes a string of word names and is compressed in rounds.  A round
first renames every run of one repeated symbol, then every pair whose first
symbol falls in the left half of the alphabet and whose second in the right.
Names are fingerprints of what they replace, so all tasks give the same name to
the same piece without talking to each other, and equal passages are compressed
alike except near their ends.

Every symbol keeps the range of words its making depended on.  At the edge of a
text this range reaches one place beyond it, since other words could follow
there.  A window that holds the range entirely yields the same symbol wherever
the window stands;
the smallest such name is the window's anchor.  Anchors that several documents
share point to possible long repeats, and those windows are verified by
fingerprints of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm import repeats
from quarry.llm.textarrays import (
    WHITE_SPACE, Words, binary_column, cover, mix, pieces, whole_in_row, window_names)

ROUNDS = 4


class Symbols:
    """A batch of word strings under compression; ``low`` and ``high`` bound what a symbol depends on."""

    def __init__(self, names: np.ndarray, row: np.ndarray):
        self.name, self.row = names, row
        self.low = np.arange(len(names))
        self.high = self.low.copy()
        rows = np.arange(row[-1] + 1 if len(row) else 0)
        self.before, self.after = np.searchsorted(row, rows) - 1, np.searchsorted(row, rows, side="right")

    def _join(self, first: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Merge each stretch that begins at ``first`` into one symbol."""
        self.name, self.row = name, self.row[first]
        self.low, self.high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)

    def name_runs(self) -> None:
        n = len(self.name)
        if not n:
            return
        together = (self.row[1:] == self.row[:-1])
        same = together & (self.name[1:] == self.name[:-1])
        low, high = self.before[self.row], self.after[self.row]
        low[1:] = np.where(together, self.low[:-1], low[1:])  # a run ends where a neighbour differs
        high[:-1] = np.where(together, self.high[1:], high[:-1])
        first = np.flatnonzero(np.append(True, ~same))
        length = np.diff(np.append(first, n)).astype(np.uint64)
        name = self.name[first]
        runs = length > 1
        name[runs] = mix(name[runs] + length[runs] * np.uint64(0xD1B54A32D192ED03))
        self._join(first, name, low, high)

    def name_pairs(self, level: int) -> None:
        n = len(self.name)
        if n < 2:
            return
        left = (self.name >> np.uint64(level)) & np.uint64(1) == 0
        together = self.row[1:] == self.row[:-1]
        pair = together & left[:-1] & ~left[1:]
        low, high = self.low.copy(), self.high.copy()
        # A left symbol looks at its right neighbour, a right symbol at its left one.
        high[:-1] = np.where(together & left[:-1], self.high[1:], self.high[:-1])
        low[1:] = np.where(together & ~left[1:], self.low[:-1], self.low[1:])
        first = np.flatnonzero(np.append(True, ~pair))
        name = self.name[first]
        two = np.flatnonzero(np.diff(np.append(first, n)) == 2)
        name[two] = mix(name[two] * np.uint64(0xA24BAED4963EE407) + self.name[first[two] + 1])
        self._join(first, name, low, high)


def window_anchors(names: np.ndarray, row: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each window: the smallest name among the symbols that depend on its words only.

    A window without such a symbol (one long run, say) is its own anchor.
    """
    symbols = Symbols(names, row)
    for level in range(ROUNDS):
        symbols.name_runs()
        symbols.name_pairs(level)
    a = np.searchsorted(symbols.low, starts, side="left")
    b = np.searchsorted(symbols.high, starts + size, side="left")
    count = b - a
    anchor = np.zeros(len(starts), np.uint64)
    table, span = symbols.name, 1
    while len(table) and (count >= span).any():  # smallest of any stretch from stretches of 2**k symbols
        now = np.flatnonzero((count >= span) & (count < 2 * span))
        anchor[now] = np.minimum(table[a[now]], table[b[now] - span])
        table = np.minimum(table[:-span], table[span:]) if len(table) > span else table[:0]
        span *= 2
    alone = np.flatnonzero(count < 1)
    if len(alone):
        anchor[alone] = window_names(names, size)[starts[alone]]
    return mix(anchor)  # smallest names are small numbers; buckets need even ones


def _windows(words: Words, size: int) -> np.ndarray:
    return np.flatnonzero(whole_in_row(words.rows, size))


def drop_repeated_passages(docs: DataFrame, size: int = 50, text: str = "text", doc_id: str = "doc_id",
                           batches: int | None = None) -> DataFrame:
    """Remove every word covered by a ``size``-word window that also starts in a document of a smaller id.

    Words are separated by ASCII white space.  Windows are judged on the input.
    Returns one row per input row: the other columns as struct ``row``,
    ``n_words``, ``n_removed``, ``kept`` (the other words, one space between)
    and ``removed`` (word ranges ``start`` and ``end``, half open).

    Null or empty texts have no words; rows without an id come after all others;
    rows that share an id never remove each other's words.
    """
    batches = repeats.batch_count(docs, batches)
    buckets = max(1, batches // 4)
    dealt = repeats.dealt(docs, text, doc_id, batches)

    def anchored(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(table.column("text"), WHITE_SPACE)
        starts, row = _windows(words, size), words.row_of_word()
        doc = table.column("doc").to_numpy()[row[starts]]
        return words, starts, doc, window_anchors(words.name, row, starts, size)

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, _, doc, anchor = anchored(table)
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))[:len(anchor)]
        return anchor[new], doc[new]

    def send(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return repeats.mail(0, np.zeros(0, np.uint64), lambda s: (b"", b"", b""))
        words, starts, doc, anchor = anchored(table)
        told = repeats.is_shared(anchor, replies, buckets)
        names, low, _ = repeats.smallest(window_names(words.name, size)[starts[told]], doc[told])
        return repeats.mail(key[0].as_py(), repeats.bucket_of(names, buckets),
                            lambda s: (names[s].tobytes(), repeats.pack(low[s]), b""))

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        """Answer each batch with the windows that a smaller document elsewhere has."""
        names = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        docs_ = [repeats.unpack(d) for d in table.column("docs").to_pylist()]
        known, low, _ = repeats.smallest(np.concatenate(names), np.concatenate(docs_))
        keys, smaller = [], []
        for name, doc in zip(names, docs_):
            best = low[np.searchsorted(known, name)]
            keys.append(name[best < doc].tobytes())
            smaller.append(repeats.pack(best[best < doc]))
        return pa.table({
            "bucket": table.column("bucket"), "batch": table.column("batch"), "keys": pa.array(keys, pa.binary()),
            "docs": pa.array(smaller, pa.binary()), "more": table.column("more")})

    result = dealt.select("row").schema["row"].dataType.simpleString()
    schema = (f"row {result}, n_words bigint, n_removed bigint, kept string, "
              "removed array<struct<start: bigint, end: bigint>>")

    def cut(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words(table.column("text"), WHITE_SPACE)
        starts, row = _windows(words, size), words.row_of_word()
        name = window_names(words.name, size)[starts]
        doc = table.column("doc").to_numpy()[row[starts]]
        told = [np.frombuffer(k, np.uint64) for k in replies.column("keys").to_pylist()]
        by = [repeats.unpack(d) for d in replies.column("docs").to_pylist()]
        known, low, _ = repeats.smallest(np.concatenate([name, *told]), np.concatenate([doc, *by]))
        gone = starts[low[np.searchsorted(known, name)] < doc] if len(name) else starts
        removed = cover(gone, gone + size, len(words.name))
        return _result(table, words, row, removed)

    asked = repeats.shared_anchors(dealt, anchors, buckets)
    sent = dealt.groupBy("batch").cogroup(asked.groupBy("batch")).applyInArrow(send, repeats.MAIL)
    settled = sent.groupBy("bucket").applyInArrow(settle, repeats.MAIL)
    return dealt.groupBy("batch").cogroup(settled.groupBy("batch")).applyInArrow(cut, schema)


def ranges(removed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The removed stretches of every row, counted from the row's start."""
    edge = np.zeros(len(removed) + 1, dtype=bool)
    edge[1:-1] = removed[1:] != removed[:-1]
    edge[0], edge[-1] = True, True
    edge[bounds] = True  # a stretch ends with its row
    cuts = np.flatnonzero(edge)
    start, end = cuts[:-1], cuts[1:]
    keep = removed[start] if len(removed) else np.zeros(len(start), bool)
    start, end = start[keep], end[keep]
    row = np.searchsorted(bounds, start, side="right") - 1
    lists = np.searchsorted(start, bounds).astype(np.int32)
    items = pa.StructArray.from_arrays(
        [pa.array(start - bounds[row]), pa.array(end - bounds[row])], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(lists), items)


def _result(table: pa.Table, words: Words, row: np.ndarray, removed: np.ndarray) -> pa.Table:
    kept = np.flatnonzero(~removed)
    rows = len(table)
    length = words.end[kept] - words.start[kept] + 1  # with the space that follows
    data = np.append(words.data, np.uint8(0x20))[pieces(words.start[kept], length)]
    ends = np.cumsum(length)
    last = np.append(row[kept][1:] != row[kept][:-1], True)[:len(kept)]
    solid = np.ones(len(data), dtype=bool)
    if len(kept):
        data[ends - 1] = 0x20
        solid[ends[last] - 1] = False  # no space after a row's last word
    size = np.bincount(row[kept], weights=length - last, minlength=rows).astype(np.int64)
    return pa.table({
        "row": table.column("row"), "n_words": pa.array(np.diff(words.rows)),
        "n_removed": pa.array(np.bincount(row[removed], minlength=rows).astype(np.int64)),
        "kept": binary_column(data[solid], np.append(0, np.cumsum(size)), pa.string()),
        "removed": ranges(removed, words.rows)})


def repeated_passages(spark, folder: str) -> DataFrame:
    """Per stored document: its words, how many of them earlier documents repeat, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
        F.size("removed").cast("long").alias("n_spans"))
