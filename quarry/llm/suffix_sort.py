"""Remove byte passages that an earlier document already has, by deep-shallow suffix sorting.

Sorting every suffix of a large corpus would move each text many times over.
Here only the suffixes that can matter are sorted.  A window's anchor is the
smallest fingerprint among its 20-byte grams; batches first learn which anchors
other documents share and send only the short runs of windows around those.
Equal runs are folded.  The suffixes of the runs that differ but share an anchor
are then sorted in two steps: a multikey sort by eight bytes at a time down to a
shallow depth, and blind tries for the groups still tied there, which mostly
have long common prefixes.  Suffixes that agree on a whole window end up side by
side, and the smallest document among them keeps it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm import repeats
from quarry.llm.recompression import ranges
from quarry.llm.textarrays import binary_column, cover, mix, pieces, text_buffer, whole_in_row

GRAM = 20
SHALLOW = 24
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F)


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number (zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(32, np.uint8)])
    return np.ndarray((len(data) + 24,), "<u8", padded, strides=(1,))


def _grams(words: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Fingerprints of the 20 bytes from the given places on."""
    if isinstance(at, slice):
        one, two, three = (words[at.start + k:at.stop + k] for k in (0, 8, 12))
    else:
        one, two, three = words[at], words[at + 8], words[at + 12]
    return mix((one * _A ^ (two * _B)) * _B + three)


def _window_names(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of whole windows, from grams that cover them."""
    name = np.zeros(len(at), np.uint64)
    for step in [*range(0, size - GRAM, GRAM), size - GRAM]:
        name = mix(name * _A + _grams(words, at + step))
    return name


class Runs:
    """The windows of a batch in runs of neighbours that share an anchor.

    ``start`` is a run's first window, ``count`` its number of windows (at most
    ``size``, so that its first and last window cover it) and ``name`` the
    fingerprint of all its bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, size: int):
        words = _words_at(data)
        valid = np.flatnonzero(whole_in_row(bounds, size))
        low = _grams(words, slice(0, max(len(data) - GRAM + 1, 0)))
        span, grams = 1, size - GRAM + 1
        while 2 * span <= grams:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < grams:
            low = np.minimum(low[:span - grams], low[grams - span:])
        anchor = low[valid]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1] + 1))[:len(valid)]
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(valid)))
        parts = -(-count // size)  # long runs (of one repeated byte, say) are cut
        first, count = pieces(np.zeros(len(first), np.int64), parts) * size + np.repeat(first, parts), np.repeat(count, parts)
        count = np.minimum(np.diff(np.append(first, len(valid))), size)
        self.start, self.count = valid[first], count
        self.anchor = mix(anchor[first])  # smallest names are small numbers; buckets need even ones
        self.name = run_names(words, self.start, count, size)
        self.row = np.searchsorted(bounds, self.start, side="right") - 1


def run_names(words: np.ndarray, start: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    both = _window_names(words, start, size) * _B + _window_names(words, start + count - 1, size)
    return mix(both + count.astype(np.uint64))


def blind_trie_groups(strings: list[bytes]) -> list[int]:
    """Sort strings through a blind trie and return each one's rank; equal strings share a rank.

    Inner nodes hold only a depth and one branch per byte found there.  A string
    is first led down blindly, then compared once with the leaf it reached, and
    the place of the first difference tells where it branches off.
    """
    root: list = [strings[0], None]  # leaf: [string, None]; inner node: [depth, {byte: node}]
    for s in strings:
        node = root
        while node[1] is not None:
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        leaf = node[0]
        if leaf == s:
            continue
        depth = len(os.path.commonprefix((leaf, s)))
        node = root
        while node[1] is not None and node[0] < depth:
            node = node[1][s[node[0]]]
        if node[1] is not None and node[0] == depth:
            node[1][s[depth]] = [s, None]
        else:
            node[:] = [depth, {leaf[depth]: node[:], s[depth]: [s, None]}]
    rank: dict[bytes, int] = {}
    stack = [root]
    while stack:
        node = stack.pop()
        if node[1] is None:
            rank[node[0]] = len(rank)
        else:
            stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
    return [rank[s] for s in strings]


def _portions(group: np.ndarray, size: np.ndarray, most: int = 250_000) -> list[slice]:
    """Cut sorted groups into portions of about ``most`` in size without dividing a group."""
    ends = np.append(repeats.first_of(group)[1:], len(group))
    total = np.cumsum(size)[ends - 1] if len(group) else ends[:0]
    last = ends[np.append(total[1:] // most != total[:-1] // most, True)[:len(total)]]
    return [slice(a, b) for a, b in zip([0, *last[:-1].tolist()], last.tolist())]


def sort_suffixes(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at the given places by their first ``size`` bytes.

    Returns the order and, along it, where a suffix differs from the one before.
    """
    words = _words_at(data)
    order = np.arange(len(at))
    new = np.zeros(len(at), dtype=bool)
    new[:1] = True
    for depth in range(0, SHALLOW, 8):  # multikey sort: only groups still tied are looked at again
        group = np.cumsum(new)
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            return order, new
        key = words[at[order[tied]] + depth].byteswap()
        by = np.lexsort((key, group[tied]))
        order[tied] = order[tied][by]
        key = key[by]
        new[tied[1:]] |= (key[1:] != key[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(at))
    tied = np.flatnonzero(ends - starts > 1)
    # Groups of one string throughout, the most common kind, are in order already.
    name = _window_names(words, at[order], size)
    differs = np.append(0, np.cumsum(np.append(False, name[1:] != name[:-1])))
    tied = tied[differs[ends[tied]] > differs[starts[tied] + 1]]
    text = data.tobytes()
    for a, b in zip(starts[tied].tolist(), ends[tied].tolist()):
        places = at[order[a:b]].tolist()
        rank = np.array(blind_trie_groups([text[p + SHALLOW:p + size] for p in places]))
        if rank.any():
            by = np.argsort(rank, kind="stable")
            order[a:b] = order[a:b][by]
            new[a + 1:b] = np.diff(rank[by]) > 0
    return order, new


def drop_repeated_bytes(docs: DataFrame, size: int = 50, text: str = "text", doc_id: str = "doc_id",
                        whole_characters: bool = False, batches: int | None = None) -> DataFrame:
    """Remove every byte covered by a ``size``-byte string that also starts in a document of a smaller id.

    Texts are taken as UTF-8; matches never cross documents and are judged on
    the input.  Returns one row per input row: the other columns as struct
    ``row``, ``n_bytes``, ``n_removed``, ``kept`` (the remaining bytes) and
    ``removed`` (byte ranges ``start`` and ``end``, half open).  With
    ``whole_characters`` a character that would lose some of its bytes goes
    entirely, so that the rest is valid UTF-8.

    Null texts are empty; rows without an id come after all others; rows that
    share an id never remove each other's bytes.
    """
    if not 2 * GRAM <= size <= 128:
        raise ValueError("size must be between 40 and 128 bytes")
    batches = repeats.batch_count(docs, batches)
    buckets = max(1, batches // 4)
    dealt = repeats.dealt(docs, text, doc_id, batches)

    def runs_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, Runs, np.ndarray]:
        data, bounds = text_buffer(table.column("text"))
        runs = Runs(data, bounds, size)
        return data, bounds, runs, table.column("doc").to_numpy()[runs.row]

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, _, runs, doc = runs_of(table)
        return runs.anchor, doc

    def send(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return repeats.mail(0, np.zeros(0, np.uint64), lambda s: (b"", b"", b""))
        data, _, runs, doc = runs_of(table)
        told = np.flatnonzero(repeats.is_shared(runs.anchor, replies, buckets))
        order = told[np.argsort(runs.name[told])]
        at = repeats.first_of(runs.name[order])
        low = np.minimum.reduceat(doc[order], at) if len(at) else doc[:0]
        by = np.argsort(runs.anchor[order[at]])
        one, low = order[at][by], low[by]  # each distinct run once, with its smallest document
        length = runs.count[one] + size - 1
        strings = data[pieces(runs.start[one], length)]
        ends = np.append(0, np.cumsum(length))
        anchor, count = runs.anchor[one], runs.count[one].astype(np.uint8)
        return repeats.mail(
            key[0].as_py(), repeats.bucket_of(anchor, buckets),
            lambda s: (anchor[s].astype(np.uint32).tobytes(), repeats.pack(low[s]),
                       count[s].tobytes() + strings[ends[s.start]:ends[s.stop]].tobytes()))

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        """Find for each run which of its windows a smaller document has, and tell its sender."""
        anchor = [np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()]
        more = [np.frombuffer(m, np.uint8) for m in table.column("more").to_pylist()]
        share = np.append(0, np.cumsum([len(a) for a in anchor]))
        doc = np.concatenate([repeats.unpack(d) for d in table.column("docs").to_pylist()])
        count = np.concatenate([m[:len(a)] for m, a in zip(more, anchor)]).astype(np.int64)
        data = np.concatenate([m[len(a):] for m, a in zip(more, anchor)])
        anchor = np.concatenate(anchor)
        start = np.cumsum(count + size - 1) - (count + size - 1)
        name = run_names(_words_at(data), start, count, size)
        order = np.argsort(name)
        at = repeats.first_of(name[order])
        run = np.empty(len(name), np.int64)  # the distinct run of each message
        run[order] = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(order))))
        low = np.minimum.reduceat(doc[order], at) if len(at) else doc[:0]
        one = order[at]
        _, back, sharing = np.unique(anchor[one], return_inverse=True, return_counts=True)
        open_ = np.flatnonzero(sharing[back] > 1)  # runs that differ around the same anchor
        windows = np.where(sharing[back] > 1, count[one], 1)
        best = np.repeat(low, windows)
        first = np.cumsum(windows) - windows
        open_ = open_[np.argsort(back[open_], kind="stable")]
        for some in _portions(back[open_], count[one[open_]]):
            some = open_[some]
            by, new = sort_suffixes(data, pieces(start[one[some]], count[one[some]]), size)
            slots = pieces(first[some], count[one[some]])[by]
            least = np.minimum.reduceat(best[slots], np.flatnonzero(new))
            best[slots] = least[np.cumsum(new) - 1]
        # Neighbouring windows with the same owner make one piece.
        owner = np.repeat(np.arange(len(one)), windows)
        cut = np.flatnonzero(np.append(True, (best[1:] != best[:-1]) | (owner[1:] != owner[:-1]))[:len(best)])
        piece_first = cut - first[owner[cut]]
        piece_last = np.append(cut[1:], len(best)) - 1 - first[owner[cut]]
        whole = sharing[back][owner[cut]] == 1
        piece_last[whole] = count[one[owner[cut[whole]]]] - 1
        of = np.searchsorted(owner[cut], np.arange(len(one) + 1))
        keys, docs_, spans = [], [], []
        for a, b in zip(share[:-1], share[1:]):
            length = of[run[a:b] + 1] - of[run[a:b]]
            p, message = pieces(of[run[a:b]], length), np.repeat(np.arange(a, b), length)
            told = best[cut[p]] < doc[message]
            p, message = p[told], message[told]
            keys.append(name[message].tobytes())
            docs_.append(repeats.pack(best[cut[p]]))
            spans.append(piece_first[p].astype(np.uint8).tobytes() + piece_last[p].astype(np.uint8).tobytes())
        return pa.table({
            "bucket": table.column("bucket"), "batch": table.column("batch"), "keys": pa.array(keys, pa.binary()),
            "docs": pa.array(docs_, pa.binary()), "more": pa.array(spans, pa.binary())})

    result = dealt.select("row").schema["row"].dataType.simpleString()
    schema = (f"row {result}, n_bytes bigint, n_removed bigint, kept binary, "
              "removed array<struct<start: bigint, end: bigint>>")

    def cut_out(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        data, bounds, runs, doc = runs_of(table)
        known, low, _ = repeats.smallest(runs.name, doc)
        here = low[np.searchsorted(known, runs.name)] < doc if len(known) else np.zeros(0, bool)
        starts, ends = [runs.start[here]], [runs.start[here] + runs.count[here]]
        names = [np.frombuffer(k, np.uint64) for k in replies.column("keys").to_pylist()]
        if sum(map(len, names)):
            spans = [np.frombuffer(m, np.uint8).reshape(2, -1) for m in replies.column("more").to_pylist()]
            name, span = np.concatenate(names), np.concatenate(spans, axis=1).astype(np.int64)
            by = np.concatenate([repeats.unpack(d) for d in replies.column("docs").to_pylist()])
            order = np.argsort(name)
            name, span, by = name[order], span[:, order], by[order]
            a, b = np.searchsorted(name, runs.name, "left"), np.searchsorted(name, runs.name, "right")
            p, run = pieces(a, b - a), np.repeat(np.arange(len(a)), b - a)
            gone = by[p] < doc[run]
            p, run = p[gone], run[gone]
            starts.append(runs.start[run] + span[0][p])
            ends.append(runs.start[run] + span[1][p] + 1)
        removed = cover(np.concatenate(starts), np.concatenate(ends) + size - 1, len(data))
        if whole_characters and len(data):
            first = np.flatnonzero((data & 0xC0) != 0x80)
            removed = np.repeat(np.logical_or.reduceat(removed, first), np.diff(np.append(first, len(data))))
        lost = np.append(0, np.cumsum(removed))[bounds]
        return pa.table({
            "row": table.column("row"), "n_bytes": pa.array(np.diff(bounds)), "n_removed": pa.array(np.diff(lost)),
            "kept": binary_column(data[~removed], bounds - lost), "removed": ranges(removed, bounds)})

    asked = repeats.shared_anchors(dealt, anchors, buckets)
    sent = dealt.groupBy("batch").cogroup(asked.groupBy("batch")).applyInArrow(send, repeats.MAIL)
    settled = sent.groupBy("bucket").applyInArrow(settle, repeats.MAIL)
    return dealt.groupBy("batch").cogroup(settled.groupBy("batch")).applyInArrow(cut_out, schema)


def repeated_bytes(spark, folder: str) -> DataFrame:
    """Per stored document: its bytes, how many of them earlier documents repeat, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_bytes(docs).select(
        "row.doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
