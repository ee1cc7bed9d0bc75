"""Random inputs against plain-Python versions of the same rules."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import hierarchy
from quarry.plans import corpus

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up lines mixing the characters the rules care about.
line_text = st.text(alphabet=st.sampled_from(list("aAbB eé\t\r\f\n,.Σσ﻿\x01zZ")), max_size=30)
line_lists = st.lists(line_text, min_size=1, max_size=12)


def lines_df(spark, values, file_name="f.txt"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


@SETTINGS
@given(values=line_lists)
def test_word_counts_match_python(spark, values):
    want = Counter(t for v in values for t in re.split(r"[ \t\n\r\f]+", v) if t)
    got = {r["word"]: r["count"] for r in corpus.word_counts(lines_df(spark, values)).collect()}
    assert got == dict(want)


@SETTINGS
@given(values=line_lists)
def test_palindromes_match_python(spark, values):
    def candidate(v):
        return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", v).lower()

    cands = [candidate(v) for v in values]
    want = Counter(c for c in cands if len(c) > 3 and c == c[::-1])
    got = {r["palindrome"]: r["count"] for r in corpus.palindrome_counts(lines_df(spark, values)).collect()}
    assert got == dict(want)


def rotate(s, k):
    out = []
    for ch in s:
        if "a" <= ch <= "z":
            out.append(chr((ord(ch) - 97 + k) % 26 + 97))
        elif "A" <= ch <= "Z":
            out.append(chr((ord(ch) - 65 + k) % 26 + 65))
        else:
            out.append(ch)
    return "".join(out)


@SETTINGS
@given(values=st.lists(st.text(alphabet=st.sampled_from(list("abcdefghijklmnopqrstuvwxyz EQ,")), max_size=25),
                       min_size=1, max_size=8))
def test_rotation_round_trip(spark, values):
    rows = corpus.shift_decode(lines_df(spark, values)).collect()
    for r in rows:
        original = values[r["line_no"] - 1]
        if r["shift"] is None:
            assert not re.search("[a-zA-Z]", "".join(values))
        else:
            assert rotate(r["decoded"], r["shift"]) == original


@SETTINGS
@given(n=st.integers(min_value=1, max_value=60), seed=st.integers(min_value=0, max_value=10_000))
def test_tree_orders_match_python(spark, n, seed):
    import random

    rnd = random.Random(seed)
    children = {0: {}}
    rows = [(0, None, None)]
    for node in range(1, n):
        while True:
            parent = rnd.randrange(node)
            side = rnd.choice("LR")
            if side not in children[parent]:
                break
        children[parent][side] = node
        children[node] = {}
        rows.append((node, parent, side))

    def in_order(x):
        kids = children[x]
        return (in_order(kids["L"]) if "L" in kids else []) + [x] + (in_order(kids["R"]) if "R" in kids else [])

    level, frontier = [], [0]
    while frontier:
        level += frontier
        frontier = [children[x][s] for x in frontier for s in "LR" if s in children[x]]
    df = spark.createDataFrame(rows, "node long, parent long, side string")
    got_in = {r["node"]: r["in_rank"] for r in hierarchy.in_order(df).collect()}
    got_level = {r["node"]: r["level_rank"] for r in hierarchy.level_order(df).collect()}
    assert sorted(got_in, key=got_in.get) == in_order(0)
    assert sorted(got_level, key=got_level.get) == level
