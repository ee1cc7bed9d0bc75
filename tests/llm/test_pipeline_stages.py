"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quarry.llm.mixing import rake

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, copies string, topic string"


def sentence(seed: int, size: int = 60) -> str:
    random_ = random.Random(seed)
    return " ".join(f"{random_.choice('bdfgkl')}{random_.choice('aeiou')}{random_.choice('mnrst')}{random_.randrange(90)}" for _ in range(size))


QUESTION = sentence(900, 14)
SHARED = sentence(901, 30)


def made_rows() -> list[tuple]:
    texts = {i: sentence(i) for i in range(30)}
    texts |= {40: texts[3], 41: texts[4] + " end", 42: f"{SHARED} {texts[5][:80]}", 43: f"{sentence(43)} {SHARED}", 44: f"{sentence(44)} {QUESTION} tail",
              45: None, 46: "", 47: " é" * 400}
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), 1, "x", "t") for i, t in texts.items()]
    return [*rows, rows[0], (None, sentence(77), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_rows(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i != 47)) for i in (*range(0, 30, 2), 47)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == [c for c in docs.columns if c != "copies"] + ["copies"] if stage is corpus_pipeline.mix_sources else docs.columns
    got = {r["doc_id"]: r["text"] for r in kept.collect()}
    before = {r[0]: r[1] for r in made_rows()}
    if stage is corpus_pipeline.keep_good:
        assert 47 not in got and set(range(30)) <= set(got)
    elif stage is corpus_pipeline.keep_one_of_each_group:
        assert set(before) - set(got) == {40, 41}
    elif stage is corpus_pipeline.cut_repeats:
        assert 40 not in got and SHARED in got[42] and SHARED[:-1] not in got[43] and got[7] == before[7]
        assert got[47] == before[47]  # repeats only itself
    elif stage is corpus_pipeline.cut_benchmarks:
        assert QUESTION not in got[44] and "tail" in got[44] and got[7] == before[7]
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_together(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and not {r["doc_id"] for r in rows} & {40, 41, 47} and all(r["copies"] > 0 for r in rows)


def test_a_target_of_zero_empties_other_columns(spark):
    cells = spark.createDataFrame([("a", "en", 80), ("b", "de", 20)], "source string, lang string, tokens long")
    raked = {r["source"]: r["raked"] for r in rake(cells, {"source": {"b": 0.0}, "lang": 0.5}, rounds=5).collect()}
    assert raked["b"] == 0 and raked["a"] > 0
