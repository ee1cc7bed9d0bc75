"""The prefix tree of conversations against a direct count of all prefixes."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from quarry.llm.prefix_trie import named_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, place int, shard string"  # names that the operator uses inside, too


def conversations() -> list[tuple]:
    """Made-up chats over few texts, so that many begin alike: copies, nulls, an empty text and one long chat."""
    random.seed(8)
    rows = []
    for i in range(160):
        chat = [random.choice(["Hi", "Ho é", ""]) for _ in range(random.randint(1, 5))]
        rows += [(i * 3 % 331, t, "user" if t % 2 else None, x or None) for t, x in enumerate(chat)]
    rows += [(i, t, "user", "same") for i in range(400, 440) for t in range(3)]
    rows += [(500, t, "user", f"{t}") for t in range(150)]
    return rows + [(501, None, "user", "first"), (501, 0, "user", "second"), (None, 0, "user", "lost"), rows[0]]


def expected() -> list[tuple]:
    chats = collections.defaultdict(list)
    for i, turn, role, text, *_ in conversations():
        if i is not None:
            chats[i].append((-1 if turn is None else turn, role or "", text or ""))
    chats = {i: tuple(t[1:] for t in sorted(c)) for i, c in chats.items()} | {600: ()}
    members = collections.defaultdict(list)
    for i, chat in chats.items():
        for depth in range(len(chat) + 1):
            members[chat[:depth]].append(i)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, inside in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(inside) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    return sorted((
        min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k],
        hashlib.sha256(",".join(str(i) for i in sorted(m) if len(chats[i]) == len(k)).encode()).hexdigest())
        for k, m in members.items())


@pytest.mark.parametrize("shard", [1024, 9])
def test_nodes_match_a_direct_count(spark, monkeypatch, shard):
    monkeypatch.setattr("quarry.llm.prefix_trie.SHARD", shard)
    turns = named_turns(spark.createDataFrame([(*r, 0, "x") for r in conversations()], SCHEMA))
    silent = spark.createDataFrame([(600, [])], turns.schema)  # a conversation without turns
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(turns.unionByName(silent)).collect())
    assert got == expected()
    assert prefix_trie(turns.limit(0)).count() == 0
