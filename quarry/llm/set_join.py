"""Link documents whose word shingles overlap, by prefixes of token combinations.

A document is the set of its distinct word shingles, the tokens.  All tokens
share one order, rare before frequent.  Two sets that overlap enough must share
tokens among the first few of each, so only these prefixes are indexed.

A frequent token alone would bring together many unrelated documents.  Tokens
are therefore split into classes: rare tokens are indexed singly, frequent ones
only in pairs within their class.  A class of n frequent tokens still shares a
pair unless n - 1 of them are missing from the other set, so a prefix is
extended until rare tokens, plus n - 1 for every frequent class, exceed the
number of tokens that a linked set may lack.  No link is missed.

Sets that share an index entry are then compared as a whole, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm import repeats
from quarry.stored import discard, drop_shuffles, stored
from quarry.llm.textarrays import WHITE_SPACE, Words, mix, pieces, slices, whole_in_row, window_names
from quarry.operators.graph import connected_components

CELLS = 2**20  # counters of the frequency table; its size does not grow with the corpus
BLOCKS = 64
ROW_BITS, LEVEL_BITS, NAME_BITS = 12, 4, 48
CLASS_SIZE = 4  # frequent tokens that one class should find in a prefix


def token_sets(table: pa.Table | pa.RecordBatch, column: str, words_each: int,
               levels: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows' distinct tokens in the common order, for slices of a batch.

    Yields the slice's first row, its row bounds and the tokens.  A token is its
    frequency level above 48 bits of fingerprint.  A text of fewer words than a
    shingle is one token of all its words.
    """
    first = 0
    for part in slices(table, column):
        for at in range(0, len(part), 1 << ROW_BITS):
            piece = part.slice(at, 1 << ROW_BITS)
            words = Words(piece.column(column), WHITE_SPACE, lower=True)
            keep = np.flatnonzero(whole_in_row(words.rows, words_each))
            name, row = window_names(words.name, words_each)[keep], words.row_of_word()[keep]
            length = np.diff(words.rows)
            for few in range(1, words_each):
                short = np.flatnonzero(length == few)
                if len(short):
                    whole = window_names(words.name, few)[words.rows[short]]
                    name = np.append(name, mix(whole + np.uint64(few)))
                    row = np.append(row, short)
            token = name >> np.uint64(64 - NAME_BITS)
            if levels is not None:
                token |= levels[token >> np.uint64(NAME_BITS - 20)] << np.uint64(NAME_BITS)
            token |= row.astype(np.uint64) << np.uint64(64 - ROW_BITS)
            token.sort()
            token = token[repeats.first_of(token)]
            bounds = np.searchsorted(token, np.arange(len(piece), dtype=np.uint64) << np.uint64(64 - ROW_BITS))
            yield first, np.append(bounds, len(token)), token & np.uint64(2**(64 - ROW_BITS) - 1)
            first += len(piece)


def frequency_levels(docs: DataFrame, text: str, words_each: int) -> np.ndarray:
    """Count all tokens of all documents in a table of fixed size and grade its cells.

    Level 0 holds the cells that look like many single tokens; each further
    level holds tokens about twice as frequent.  Cells are shared, so a level is
    an estimate, but the same for every task, which is all that the order needs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, _, tokens in token_sets(batch, "text", words_each, None):
                total += np.bincount((tokens >> np.uint64(NAME_BITS - 20)).astype(np.int64), minlength=CELLS)
        if total.any():
            yield pa.record_batch({
                "block": pa.array(range(BLOCKS), pa.int32()),
                "counts": pa.array([p.astype(np.int64).tobytes() for p in np.split(total, BLOCKS)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "block int, counts binary"
    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, kind).groupBy("block").applyInArrow(add, kind).collect()
    if not rows:
        return np.zeros(CELLS, np.uint64)
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["block"])])
    usual = float(np.median(total))
    excess = np.maximum(total - usual - 5 * np.sqrt(usual) - 8, 0) / 8
    return np.minimum(np.ceil(np.log2(1 + excess)), 2**LEVEL_BITS - 1).astype(np.uint64)


def _entries(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set whose plain prefix holds frequent tokens."""
    n = len(tokens)
    lacking = n - -(-percent * n // 100)
    entries = []
    frequent = tokens >> np.uint64(NAME_BITS) > 0
    rare = int(np.count_nonzero(~frequent))
    # Sets of linked documents may lie on both sides of a size step; near a step use both class counts.
    steps = {int(n * percent / 100).bit_length(), n.bit_length(), int(n * 100 / percent + 1).bit_length()}
    for step in steps:
        classes = max(1, ((100 - percent) * 2**step) // (100 * CLASS_SIZE))
        kind = (mix(tokens) % np.uint64(classes)).astype(np.int64)
        taken: dict[int, list[int]] = {}
        covered, end = min(rare, lacking + 1), min(rare, lacking + 1)
        while covered <= lacking and end < n:
            group = taken.setdefault(int(kind[end]), [])
            covered += bool(group)
            group.append(end)
            end += 1
        entries.append(mix(tokens[:min(rare, end)]))
        for group in taken.values():
            if len(group) > 1:
                a, b = np.triu_indices(len(group), 1)
                t = tokens[group]
                entries.append(mix(mix(t[a] + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15) + t[b]))
    return np.unique(np.concatenate(entries))


def _lengths(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of a set of each size are its prefix, and how many are probes."""
    prefix = np.minimum(size - -(-percent * size // 100) + 1, size)
    return prefix, np.minimum(2 * prefix, size)


@lru_cache(maxsize=2**16)
def least_shared(size: int, percent: int) -> int:
    """How many probes a set of this size shares at least with the probes of any set linked with it.

    Of two sets with ``common`` tokens, the first ones in both are found among
    the probes of each, less the tokens that the other set lacks.
    """
    other = np.arange(-(-percent * size // 100), 100 * size // percent + 1)
    common = -(-percent * (size + other) // (100 + percent))
    possible = common <= np.minimum(size, other)
    other, common = other[possible], common[possible]
    own = _lengths(np.array([size]), percent)[1] - (size - common)
    return max(1, int(np.minimum(own, _lengths(other, percent)[1] - (other - common)).min()))


class Index:
    """What a batch of sets asks the index: ``name`` and the ``row`` that asks.

    ``entry`` marks index entries proper.  ``probe`` marks the tokens of a prefix
    of twice the length; a linked set asks for at least ``needed`` of them too,
    which rules most sets out at once.
    """

    def __init__(self, bounds: np.ndarray, tokens: np.ndarray, percent: int):
        size = np.diff(bounds)
        prefix, probes = _lengths(size, percent)
        self.needed = np.array([least_shared(n, percent) for n in size.tolist()], np.int64)
        last = tokens[np.maximum(bounds[:-1] + prefix - 1, 0)] if len(tokens) else np.zeros(len(size), np.uint64)
        plain = last >> np.uint64(NAME_BITS) == 0  # rare tokens only: no need for pairs
        names, rows = [mix(tokens[pieces(bounds[:-1], probes)])], [np.repeat(np.arange(len(size)), probes)]
        place = pieces(np.zeros(len(size), np.int64), probes)
        entry, probe = [plain[rows[0]] & (place < prefix[rows[0]])], [np.ones(len(place), bool)]
        for row in np.flatnonzero(~plain & (size > 1)):  # two sets of one token each are linked only if equal
            more = _entries(tokens[bounds[row]:bounds[row + 1]], percent)
            names.append(more)
            rows.append(np.full(len(more), row))
            entry.append(np.ones(len(more), bool))
            probe.append(np.zeros(len(more), bool))
        self.name, self.row = np.concatenate(names), np.concatenate(rows)
        self.entry, self.probe = np.concatenate(entry), np.concatenate(probe)

    def shared_entries(self, told: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries that other sets have too, and their rows, of the sets that may have a link."""
        shared = np.bincount(self.row[told & self.probe], minlength=len(self.needed))
        keep = told & self.entry & (shared >= self.needed)[self.row]
        return self.name[keep], self.row[keep]


def set_names(bounds: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole set; equal sets have equal names."""
    total = np.append(np.uint64(0), np.cumsum(mix(tokens + np.uint64(1))))
    return mix((total[bounds[1:]] - total[bounds[:-1]]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


BLOCK_SETS, BLOCK_TOKENS = 128, 2**16  # about what one block holds; a longer set is a block of its own
COLUMNS = 4096


def connections(names: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all the sets exactly and return pairs of names that connect the linked ones, at most one a set."""
    size = np.array([len(s) for s in sets], np.int64)
    row = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(np.count_nonzero(shared)), COLUMNS):
        some = slice(*np.searchsorted(column, [at, at + COLUMNS]))
        holds = np.zeros((len(sets), int(column[some][-1]) - at + 1), np.float32)
        holds[row[some], column[some] - at] = 1
        common += holds @ holds.T
    linked = 100 * common >= percent * (size[:, None] + size - common)
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(linked, label, len(sets)).min(axis=1))
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(sets)))
    return names[moved], names[label[moved]]


def _compared(jobs: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each ``job`` (``set`` and ``tokens``) with each other; returns connecting pairs ``(a, b)``."""
    def compare(table: pa.Table) -> pa.Table:
        tokens = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
        a, b = connections(table.column("set").to_numpy(), tokens, percent)
        return pa.table({"a": a, "b": b})

    return jobs.select("job", "set", "tokens").groupBy("job").applyInArrow(compare, "a bigint, b bigint")


def _distinct_lists(postings: DataFrame, member: str) -> DataFrame:
    """Postings of entries with several members, one entry for each list of members.

    Two copies share most of their entries, and one of those says it all.
    """
    lists = (postings.groupBy("entry")
             .agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64(member, F.lit(i))).alias(f"list{i}") for i in (1, 2)])
             .where("n > 1").groupBy("n", "list1", "list2").agg(F.min("entry").alias("entry")))
    return postings.join(lists.select("entry", "n"), "entry")


def _blocks(sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Deal sets into blocks ``(home, no)``: a set's home is the entry that it shares with most others."""
    home = (postings.groupBy("set").agg(F.max(F.struct("n", "entry")).alias("top"))
            .select("set", F.col("top.entry").alias("home")).join(sets.select("set", "size"), "set"))
    held = home.groupBy("home").agg(F.count("*").alias("held"), F.sum("size").alias("tokens")).select(
        "home", "held", F.ceil(F.greatest(F.col("held") / BLOCK_SETS, F.col("tokens") / BLOCK_TOKENS)).alias("blocks"))
    return home.join(held, "home").select("set", "size", "home", "held", "blocks", F.expr("pmod(xxhash64(set), blocks)").alias("no"))


def _components(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` for every set that is linked with another one; ``sets`` and ``postings`` are used up.

    First every block is compared with itself and with the first block of its
    home, which connects most copies at a cost that grows with their number.
    An entry whose sets are connected by then is settled.  In the others, the
    sets outside the largest part are loose; their blocks are compared with all
    blocks that share such an entry, as far as sizes fit.
    """
    members = stored(_blocks(sets, postings).join(sets.select("set", "tokens"), "set"))
    discard(sets)
    drop_shuffles(sets.sparkSession)
    with_ = F.expr("if(no = 0, sequence(0L, blocks - 1), array(no))")  # the first block goes to all others of its home
    near = stored(_compared(members.where("held > 1").withColumn("with", F.explode(with_)).withColumn(
        "job", F.xxhash64("home", "with")), percent))
    drop_shuffles(sets.sparkSession)

    parts = connected_components(near, "a", "b").withColumnRenamed("node", "set")
    asked = _open_comparisons(members.drop("tokens"), postings, parts, percent)
    discard(postings)
    drop_shuffles(sets.sparkSession)
    far = stored(_compared(asked.join(members.select("set", "tokens"), "set"), percent))
    discard(members, asked)
    parts = stored(connected_components(near.unionByName(far), "a", "b"))
    discard(near, far)
    return parts


def _open_comparisons(members: DataFrame, postings: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Which sets to compare in which ``job``, so that every entry's loose sets meet all others that may be linked.

    A job stands for two blocks.  Blocks are cut into units by size, each so
    wide that linked sets lie in the same unit or in neighbours; a job takes
    from its blocks only the units that have such a partner on the other side.
    """
    placed = stored(postings.join(parts, "set", "left").select("entry", "set", F.coalesce("component", "set").alias("part")))
    main = (placed.groupBy("entry", "part").agg(F.count("*").alias("held"))
            .groupBy("entry").agg(F.max(F.struct("held", "part")).alias("top"), F.count("*").alias("parts")).where("parts > 1"))
    open_ = stored(placed.join(main, "entry").select("entry", "set", (F.col("part") != F.col("top.part")).alias("loose")))
    step = F.floor(F.log("size") / (math.log(100 / percent) + 0.001)).alias("step")
    units = stored(open_.groupBy("set").agg(F.max("loose").alias("loose")).join(members, "set").select(
        "set", F.struct(F.struct("home", "no").alias("block"), "loose", step).alias("unit")))
    shared = stored(open_.join(units, "set").select("entry", "unit").distinct())
    held = _distinct_lists(shared, "unit").select("entry", F.col("unit").alias("a"))
    pairs = held.join(held.withColumnRenamed("a", "b"), "entry").where(
        """a.block < b.block AND (a.loose OR b.loose) AND abs(a.step - b.step) <= 1
           AND NOT (a.block.home = b.block.home AND (a.block.no = 0 OR b.block.no = 0))""")
    sides = pairs.select(F.xxhash64("a.block", "b.block").alias("job"), F.explode(F.array("a", "b")).alias("unit")).distinct()
    asked = stored(sides.join(units, "unit").select("job", "set"))
    discard(placed, open_, units, shared)
    return asked


def link_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, percent: int = 80,
                 batches: int | None = None) -> DataFrame:
    """Group documents that are connected by links of Jaccard similarity ``percent`` / 100 or more.

    A document's set holds its distinct ``shingle``-word runs, lower-cased in
    ASCII; a shorter text is one run.  Returns one row per input row: the other
    columns as struct ``row``, ``n_shingles`` and ``component_id``, the smallest
    document id among all that links lead to, itself included.

    Null or empty texts have no shingles and are linked with nothing; a row
    without an id gets the smallest id of its group, or null if there is none.
    """
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, text, shingle))
    batches = repeats.batch_count(docs, batches)
    buckets = max(1, batches // 4)
    dealt = repeats.dealt(docs, text, doc_id, batches)

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        names, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, bounds, tokens in token_sets(table, "text", shingle, levels.value):
            asked = Index(bounds, tokens, percent)
            names.append(asked.name)
            sets.append(set_names(bounds, tokens)[asked.row])
        return np.concatenate(names), np.concatenate(sets)

    def index(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        """All rows with their set names; sets with a shared entry also with tokens and entries, once a batch."""
        name, size, tokens_, entries = [], [], [], []
        seen: set[int] = set()
        for _, bounds, tokens in token_sets(table, "text", shingle, levels.value):
            asked = Index(bounds, tokens, percent)
            entry, row = asked.shared_entries(repeats.is_shared(asked.name, replies, buckets))
            order = np.argsort(row, kind="stable")
            entry, at = entry[order].view(np.int64), np.searchsorted(row[order], np.arange(len(bounds)))
            names = set_names(bounds, tokens)
            for i, one in enumerate(names.tolist()):
                wanted = at[i + 1] > at[i] and one not in seen
                if wanted:
                    seen.add(one)
                tokens_.append(tokens[bounds[i]:bounds[i + 1]].tobytes() if wanted else None)
                entries.append(entry[at[i]:at[i + 1]] if wanted else None)
            name.append(names)
            size.append(np.diff(bounds))
        return pa.table({
            "row": table.column("row"), "doc": table.column("doc"),
            "set": pa.array(np.concatenate(name) if name else [], pa.int64()),
            "size": pa.array(np.concatenate(size) if size else [], pa.int64()),
            "tokens": pa.array(tokens_, pa.binary()), "entries": pa.array(entries, pa.list_(pa.int64()))})

    kind = dealt.select("row").schema["row"].dataType.simpleString()
    schema = f"row {kind}, doc bigint, set bigint, size bigint, tokens binary, entries array<bigint>"
    asked = repeats.shared_anchors(dealt, anchors, buckets)
    rows = stored(dealt.groupBy("batch").cogroup(asked.groupBy("batch")).applyInArrow(index, schema))
    levels.destroy()
    drop_shuffles(docs.sparkSession)
    indexed = rows.where("tokens IS NOT NULL")
    sets = stored(indexed.select("set", "size", "tokens").dropDuplicates(["set"]))
    listed = stored(indexed.select("set", F.explode("entries").alias("entry")).distinct())
    large, rows = rows, stored(rows.select("row", "doc", "set", "size"))
    discard(large)
    postings = stored(_distinct_lists(listed, "set"))
    discard(listed)
    drop_shuffles(docs.sparkSession)
    parts = _components(sets, postings, percent)

    same = rows.where("size > 0").groupBy("set").agg(F.min("doc").alias("first"))
    group = same.join(parts.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "first", F.coalesce("component", "set").alias("part"))
    lowest = group.groupBy("part").agg(F.min("first").alias("lowest"))
    lowest = stored(group.join(lowest, "part").select("set", "lowest"))
    discard(parts)
    drop_shuffles(docs.sparkSession)
    own = F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("doc"))
    return rows.join(lowest, "set", "left").select(
        "row", F.col("size").alias("n_shingles"),
        F.when(own < repeats.LAST_ID, own).alias("component_id"))


def similar_documents(spark, folder: str) -> DataFrame:
    """Near-copy groups of the stored documents: four-word shingles, similarity of 0.85 or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return link_similar(docs, shingle=4, percent=85).select("row.doc_id", "n_shingles", "component_id")
