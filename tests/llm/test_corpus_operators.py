"""Corpus-preparation operators against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (chat_trees, decontaminate, forest_search, main_text, mixing, quality, recompression, set_join,
                        suffix_sort, warc)

SCHEMA = "doc_id long, text string, batch int, row string, doc double"  # names that operators use inside, too


def texts() -> list[tuple[int | None, str | None]]:
    """Random words with shared passages, near copies, repeats, runs of one word, nulls and an id given twice."""
    random.seed(5)
    word = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    passage = " ".join(random.choices(word, k=70))
    rows: list[tuple[int | None, str | None]] = [(90, None), (91, ""), (92, " \t\n"), (93, "w1"), (94, "w1"), (None, passage)]
    for i in range(24):
        own = random.choices(word, k=random.randint(5, 160))
        rows.append((i, " ".join(own) + (f"\n{passage} " if i % 3 == 0 else "")))
        if i % 4 == 0:
            own[0] = "changed"
            rows.append((40 + i, "  ".join(own)))
    return [*rows, rows[-1], (80, "a " * 130), (81, "b a " + "a " * 90), (82, "x" * 200), (83, "y" + "x" * 120)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "r", 0.5) for i, t in texts()], SCHEMA)


def rest(items: list, size: int, seen: dict, doc: float) -> list[bool]:
    gone = [False] * len(items)
    for i in range(len(items) - size + 1):
        if seen[tuple(items[i:i + size])] < doc:
            gone[i:i + size] = [True] * size
    return gone


@pytest.mark.parametrize("unit", ["words", "bytes"])
def test_repeats_match_a_direct_search(docs, unit):
    last = float("inf")
    split = (lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")) if unit == "words" else (lambda t: list((t or "").encode()))
    rows, seen = [(last if i is None else i, split(t)) for i, t in texts()], {}
    for doc, items in rows:
        for i in range(len(items) - 49):
            key = tuple(items[i:i + 50])
            seen[key] = min(seen.get(key, last), doc)
    expected = []
    for doc, items in rows:
        gone = rest(items, 50, seen, doc)
        kept = [x for x, g in zip(items, gone) if not g]
        expected.append((doc, sum(gone), " ".join(kept) if unit == "words" else bytes(kept)))
    operator = recompression.drop_repeated_passages if unit == "words" else suffix_sort.drop_repeated_bytes
    got = [(last if r["row"]["doc_id"] is None else r["row"]["doc_id"], r["n_removed"],
            r["kept"] if unit == "words" else bytes(r["kept"])) for r in operator(docs, batches=5).collect()]
    assert sorted(got) == sorted(expected) and sum(e[1] for e in expected) > 500
    assert operator(docs.limit(0), batches=2).count() == 0


def test_repeats_at_the_edge_of_a_text_are_found_in_other_batches(spark):
    random.seed(11)
    rows = [(1, "a " * 50), (2, "a " * 60)]
    lost = {1: 0, 2: 60}
    for i in range(10, 50, 2):
        passage = " ".join(f"w{random.randrange(10**6)}" for _ in range(50))
        rows += [(i, passage), (i + 1, f"before {passage} after")]
        lost |= {i: 0, i + 1: 50}
    got = recompression.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), batches=64)
    assert {r["row"]["doc_id"]: r["n_removed"] for r in got.collect()} == lost


def test_blind_tries_sort_like_python():
    strings = [bytes(random.choices(b"ab", k=12)) for _ in range(300)]
    ranks = suffix_sort.blind_trie_groups(strings)
    order = {s: i for i, s in enumerate(sorted(set(strings)))}
    assert ranks == [order[s] for s in strings]


def test_similar_groups_match_all_pairs(docs):
    sets = []
    for _, t in texts():
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    ids = [i for i, _ in texts()]
    low = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    expected = [(ids[i], len(s), low[group[i]]) for i, s in enumerate(sets)]
    got = [(r["row"]["doc_id"], r["n_shingles"], r["component_id"])
           for r in set_join.link_similar(docs, shingle=4, percent=85, batches=4).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("shingle, percent, words", [(4, 85, 9), (5, 80, 8)])
def test_short_text_is_linked_with_one_of_a_word_more(spark, shingle, percent, words):
    rows = []
    for i in range(0, 60, 2):
        text = [f"w{i}x{j}" for j in range(words + 1)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[:-1] if i % 4 else text[1:]))]
    got = set_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), shingle=shingle, percent=percent, batches=4)
    assert {r["row"]["doc_id"]: r["component_id"] for r in got.collect()} == {i: i - i % 2 for i in range(60)}


def test_large_group_of_near_copies_spans_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_SETS", 4)
    random.seed(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(90):  # about as many pairs above the threshold as below it
        words = list(base)
        for at in random.sample(range(150), random.choice([1, 2, 3, 5, 7])):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(147)} for _, t in rows]
    links = [[b for b, y in enumerate(sets) if 100 * len(x & y) >= 85 * len(x | y)] for x in sets]
    group = list(range(90))
    for _ in rows:
        group = [min(group[b] for b in linked) for linked in links]
    got = set_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4, percent=85, batches=4)
    assert {r["row"]["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < 90


@pytest.mark.parametrize("most_words", [200_000, 1])  # all items in one automaton, and each in its own
def test_benchmark_passages_are_found_and_cut(spark, monkeypatch, most_words):
    monkeypatch.setattr(decontaminate, "MOST_WORDS", most_words)
    item = "One two, three four five six seven eight nine ten ELEVEN twelve"
    items = spark.createDataFrame([(2, item), (10, "short item"), (3, None), (None, "nobody knows")], "item_id long, text string")
    rows = [(1, f"before {item.lower()} after"), (2, "a Short-item b"), (3, "one two three four"), (4, None), (5, "x nobody knows")]
    found = decontaminate.mark_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), items)
    got = {r["row"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["clean"]) for r in found.collect()}
    assert got == {1: (14, 12, ["2"], "before  after"), 2: (4, 2, ["10"], "a  b"), 3: (4, 0, [], "one two three four"),
                   4: (0, 0, [], ""), 5: (3, 2, [], "x ")}


def test_quality_votes_agree_with_held_out_labels(spark):
    random.seed(1)
    good = [" ".join(random.choices(["the", "sun", "rises", "over", "hills", "and", "rivers"], k=60)) for _ in range(60)]
    bad = [" ".join(random.choices(["BUY!!", "$$$", "###", "WIN!!"], k=60)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    votes = quality.fit_votes(docs, labels)
    scores = {r["row"]["doc_id"]: r["score"] for r in quality.score_quality(docs, votes).collect()}
    assert all((scores[i] >= 0.7) == (i < 60) for i in range(1, 120, 2)) and 0 <= scores[500] == scores[501] <= 1
    assert quality.fit_votes(docs, labels.limit(0)) is None


def test_best_branch_is_formatted_and_read_back(spark):
    odd = "\\### assistant: </turn>\n ## ok \\"  # made up to collide with the template
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", odd, 5.0),
            (1, 4, 3, "us:er", None, 1.0), (1, 4, 3, "us:er", None, 1.0), (2, 7, 8, None, "lost parent", None),
            (3, 1, 2, "user", "cycle", 0.0), (3, 2, 1, "user", "cycle", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    got = chat_trees.format_trees(messages).withColumn("turns", chat_trees.read_turns(F.col("formatted"))).collect()
    turns = {r["tree"]: [tuple(t) for t in r["turns"]] for r in got}
    assert turns == {1: [("user", odd), ("assistant", odd), ("us:er", "")], 2: [("", "lost parent")]}
    first = next(r for r in got if r["tree"] == 1)
    (start, end), = first["loss"]
    assert re.sub(r"(?s)\\(.)", r"\1", first["formatted"][start:end]) == odd


def test_raked_weights_meet_the_targets(spark):
    cells = spark.createDataFrame([("a", "en", 80), ("a", "de", 10), ("b", "en", 5), (None, "de", 5)],
                                  "source string, lang string, tokens long")
    raked = mixing.rake(cells, {"source": {"a": 0.5}, "lang": {"en": 0.7}}, tolerance=1e-6).collect()
    assert sum(r["raked"] for r in raked if r["source"] == "a") == pytest.approx(50, rel=1e-3)
    assert sum(r["raked"] for r in raked if r["lang"] == "en") == pytest.approx(70, rel=1e-3)


def test_archives_are_deduplicated_and_complete(spark, tmp_path):
    long_ = "WARC/1.1\r\n\r\né" * 20  # made up to look like a record
    rows = [(5, "http://a/\r\nx: y", long_), (3, None, long_), (9, "http://b", "short"), (8, "http://b", "short"), (1, "u", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    data = {f"<urn:page:{i}>": (h or "").encode() for i, _, h in rows}
    assert len(got) == 5
    for r in got:
        assert (r["payload_bytes"], r["payload_digest"]) == (
            len(data[r["record_id"]]), hashlib.sha256(data[r["record_id"]]).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (
            ("revisit", "<urn:page:3>") if r["record_id"] == "<urn:page:5>" else ("response", None))


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 8)).astype(np.float32)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = forest_search.search(df, F.col("vec_id") % 20 == 0, k=5, leaf_size=50, visits=40).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 400, 20):
        score = (vectors.astype(float) * vectors[q].astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        hits += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert len(got) == 100 and hits >= 90


def test_large_leaves_are_ranked_in_blocks_without_loss(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(600, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    monkeypatch.setattr(forest_search, "BLOCK_MEMBERS", 40)
    monkeypatch.setattr(forest_search, "SLICE_QUERIES", 7)
    got = forest_search.search(df, F.col("vec_id") % 20 == 0, k=5, trees=2, sample=100, leaf_size=50, visits=99).collect()
    expected = set()
    for q in range(0, 600, 20):
        score = (vectors.astype(float) * vectors[q].astype(float)).sum(axis=1)
        expected |= {(q, rank + 1, int(i)) for rank, i in enumerate([i for i in np.argsort(-score) if i != q][:5])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == expected


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav>menu</nav><div class='cookie-notice'>"
            "ok?</div><article><h1>T &amp; x</h1><p>One\n two<br>three<p>4 &lt; 5</p></article><footer>end</footer></body>")
    rows = [(1, "https://h/1", page), (2, "https://h/2", None), (3, None, "plain"), (4, "https://h/4", "")]
    got = {r["row"]["page_id"]: r["text"] for r in main_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & x\nOne two three\n4 < 5", 2: "", 3: "plain", 4: ""}


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_keeps_all_containers_of_an_article(around):
    parts = ["Heading", "Lead.", "a" * 800, "b" * 400, "c" * 3000]
    page = (f"<body><nav>menu</nav><{around}><h1>{parts[0]}</h1><p>{parts[1]}</p><div class='one'><p>{parts[2]}</p></div>"
            f"<div class='two'><p>{parts[3]}</p></div><ul><li>{parts[4]}</li></ul></{around}><footer>end</footer></body>")
    for path in (None, f">body>{around}>div.one"):
        assert main_text.text_at(page, path) == "\n".join(parts)


@pytest.mark.parametrize("wrapper", ["form", "div class='layout has-sidebar'", "div class='elementor-widget'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_is_found_inside_a_wrapper_that_looks_like_a_side_part(wrapper, inner):
    text = "All that the page has to say. " * 9
    page = (f"<body><nav><a href='/'>menu</a></nav><{wrapper}><{inner}><p>{text}</p><div class='comments'>me too</div></{inner}>"
            f"</{wrapper.split()[0]}><footer>end</footer></body>")
    assert main_text.text_at(page, None) == text.strip()
    assert main_text.text_at("<body><div class='comments'>me too</div><article><p>x</p></article></body>", None) == "x"


def test_main_text_of_a_page_built_of_widgets_is_kept():
    widgets = "".join(f"<div class='elementor-widget'><p>{c * 300}</p></div>" for c in "abc")
    assert main_text.text_at(f"<body><nav>menu</nav>{widgets}<footer>end</footer></body>", None) == "\n".join(c * 300 for c in "abc")
