"""Hard-negative mining against a full search in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.hard_negatives import mine, multiply

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row int, vector int"  # names that the operator uses inside, too


@pytest.mark.parametrize("shape", [(1, 5, 3), (33, 64, 57), (100, 17, 19), (64, 65, 66), (70, 40, 1)])
def test_product_is_exact(shape):
    rows, inner, columns = shape
    random_ = np.random.default_rng(3)
    a, b = random_.integers(-2**20, 2**20, (rows, inner)), random_.integers(-2**20, 2**20, (inner, columns))
    assert (multiply(a, b) == a @ b).all()


def vectors() -> list[tuple[int | None, list | None, int | None]]:
    random.seed(4)
    rows = [(i, [random.gauss(0.4, 0.5) for _ in range(20)], i % 3) for i in range(180)]
    rows += [(200 + i, rows[5][1], i % 2) for i in range(40)]  # many ties
    return rows + [(300, None, 1), (301, [0.5, None], 1), (310, [math.nan] * 20, 1), (320, [math.inf] * 20, 1), (None, [0.5], 1),
                   (330, [0.5] * 20, None), (340, [0.9] * 7, 1), (350, [], 2), (360, [0.0] * 20, 2), rows[0]]


def expected(every: int) -> list[tuple]:
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in vectors()
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, vector) in rows.items():
        if anchor % every:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label and i != anchor][:5]:
            near = [i for i in order if rows[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(anchor, p, k, i, score[p], score[i]) for k, i in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [1024, 32])
def test_mined_rows_match_a_full_search(spark, monkeypatch, tile):
    monkeypatch.setattr("quarry.llm.hard_negatives.TILE", tile)
    table = spark.createDataFrame([(*v, "x", 1, 2) for v in vectors()], SCHEMA)
    got = sorted(tuple(r) for r in mine(table, F.col("vec_id") % 10 == 0).collect())
    assert got == expected(10) and len(got) > 100
    assert mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
