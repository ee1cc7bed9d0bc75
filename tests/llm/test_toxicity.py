"""Toxicity scoring: slopes of the network, accuracy on unseen texts, windows of whole texts and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import toxicity

# Made-up insults and words; every text is random.
INSULTS = ["blarg", "snurf", "grobbel", "zwackig"]


def made_text(random_: random.Random, toxic: bool, size: int) -> str:
    words = [f"w{random_.randrange(400)}" for _ in range(size)]
    if toxic:
        for _ in range(2):
            words[random_.randrange(size)] = random_.choice(INSULTS) + random_.choice(["", "s", "er", "!"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    random_ = random.Random(6)
    rows = [(i, made_text(random_, i % 4 == 0, random_.randint(5, 150))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, "blarg"), (700, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(0, 1), (1, None), (None, 1), (700, 0)],
                                   "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None
    return toxicity.fit_toxicity(docs, labels)


def test_unseen_texts_are_told_apart(model):
    random_ = random.Random(7)
    toxic = [made_text(random_, True, random_.randint(5, 400)) for _ in range(100)]
    clean = [made_text(random_, False, random_.randint(5, 400)) for _ in range(300)]
    scores = model.scores(pa.array(toxic + clean))
    assert (scores[:100] >= 0.3).mean() > 0.95 and (scores[100:] >= 0.3).mean() < 0.05


def test_every_part_of_a_long_text_counts(model):
    words = ["w7"] * 50_000
    for place in (0, 24_999, 49_998):
        marked = [*words[:place], "blarg", "snurf", *words[place + 2:]]
        assert model.scores(pa.array([" ".join(marked)]))[0] > 0.5
    assert model.scores(pa.array([" ".join(words)]))[0] < 0.3


def test_odd_rows_have_a_score(spark, model):
    rows = [(1, None, 1.0), (2, "", 1.0), (3, " \n", 1.0), (None, "blarg snurf", 1.0), (3, " \n", 1.0)]
    docs = spark.createDataFrame(rows, "row long, text string, score double")
    got = sorted((r["row"]["row"] or 0, r["score"] > 0.5) for r in toxicity.score_toxicity(docs, model).collect())
    assert got == [(0, True), (1, False), (2, False), (3, False), (3, False)]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert {r["score"] for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_slopes_match_small_steps():
    random_ = np.random.default_rng(5)
    network = toxicity.Network(hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, there = random_.standard_normal((6, 5, 4)), np.arange(6)[:, None] < np.array([6, 4, 1, 5, 6])
    labels, weight = np.array([0, 1, 1, 0, 1.0]), np.array([1, 2, 0.5, 1, 1])

    def loss() -> float:
        p = network.scores(x, there)
        return float(-(weight * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum())

    for name, slope in network.gradients(x, there, labels, weight).items():
        flat = network.weights[name].reshape(-1)
        for i in random_.choice(len(flat), min(5, len(flat)), replace=False):
            kept = flat[i]
            flat[i] = kept + 1e-4
            above = loss()
            flat[i] = kept - 1e-4
            below = loss()
            flat[i] = kept
            assert slope.reshape(-1)[i] == pytest.approx((above - below) / 2e-4, rel=1e-2, abs=1e-4), name
