"""Generic operators: readers, semi-joins, pivots, ranks, against hand-built rows and pandas."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import data_dir
from quarry.operators import tables
from quarry.operators.ranking import global_rank, rank_within_groups, running_total, top_k_per_group


def test_csv_scan_drops_bom_and_reads_empty_as_null(spark):
    folder = tempfile.mkdtemp(prefix="quarry-csv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("﻿name,amount\n\"Family, Given\",1.5\nplain,\n")
    df = tables.csv_scan(spark, folder)
    assert df.columns == ["name", "amount"]
    assert sorted(df.collect(), key=lambda r: r["name"]) == [("Family, Given", "1.5"), ("plain", None)]


def test_csv_scan_positional(spark):
    folder = tempfile.mkdtemp(prefix="quarry-csv-")
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        fh.write("n,DATE,a,b\n1,2001-01-02,x,1.25\n2,2001-01-03,y,ND\n")
    df = tables.csv_scan_positional(spark, folder, [1, 3], ["d", "rate"], ["date", "double"])
    got = sorted((str(r["d"]), r["rate"]) for r in df.collect())
    assert got == [("2001-01-02", 1.25), ("2001-01-03", None)]


def test_text_lines_scan(spark):
    folder = tempfile.mkdtemp(prefix="quarry-txt-")
    with open(os.path.join(folder, "w.txt"), "w") as fh:
        fh.write(" Level \r\nnoon\n")
    got = sorted(r["value"] for r in tables.text_lines_scan(spark, folder).collect())
    assert got == ["Level", "noon"]


def test_coerce_and_semi_joins(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "x"), ("b", "2"), (None, "3"), ("a", "4")], "k string, v string")
    assert tables.coerce_dropna(df, {"v": "int"}).count() == 4
    assert {r["k"] for r in tables.semi_join_frequent(df, "k", 3).collect()} == {"a"}
    nums = tables.coerce_dropna(df, {"v": "int"})
    assert {r["k"] for r in tables.semi_join_top_k(nums, "k", "v", 1).collect()} == {"a"}
    counts = {r["k"]: r["count"] for r in tables.value_counts(df, ["k"]).collect()}
    assert counts == {"a": 3, "b": 1}
    assert None in {r["k"] for r in tables.value_counts(df, ["k"], dropna=False).collect()}


def test_dense_counts_and_pivot(spark):
    df = spark.createDataFrame([(1, "x", 2.0), (1, "y", 3.0), (2, "x", 5.0), (5, "x", 1.0)], "s int, c string, v double")
    domain = spark.range(0, 4)
    dense = {r["s"]: r["count"] for r in tables.dense_counts(df, "s", domain).collect()}
    assert dense == {0: 0, 1: 2, 2: 1, 3: 0}
    piv = {r["s"]: (r["x"], r["y"], r["total"]) for r in tables.pivot_sum(df, "s", "c", "v", ["x", "y"], total=True).collect()}
    assert piv == {1: (2.0, 3.0, 5.0), 2: (5.0, 0.0, 5.0), 5: (1.0, 0.0, 1.0)}


def test_flatten_groups_and_latest(spark):
    g = spark.createDataFrame([({"Tech": ["A", "B"], "Auto": ["C"]},)], "m map<string, array<string>>")
    assert sorted(tuple(r) for r in tables.flatten_groups(g, "m", ["Tech"]).collect()) == [("Tech", "A"), ("Tech", "B")]
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 3, "z"), ("b", 2, "y")], "k string, o int, v string")
    assert {r["k"]: r["v"] for r in tables.latest_by_key(rows, "k", "o").collect()} == {"a": "z", "b": "y"}


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_global_rank_matches_row_number(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.randint(0, 50), rnd.random(), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b double, id int").repartition(parts)
    order = [F.col("a").desc(), F.col("b"), F.col("id")]
    got = {r["id"]: r["rank"] for r in global_rank(df, order).collect()}
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_rank_within_groups_matches_pandas(spark):
    rnd = random.Random(7)
    # One hot group holds most of the rows.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 9)}", rnd.random(), i) for i in range(3000)]
    rows.append((None, 0.5, 9999))
    df = spark.createDataFrame(rows, "g string, v double, id int").repartition(11)
    got = {r["id"]: r["rank"] for r in rank_within_groups(df, ["g"], [F.col("v"), F.col("id")]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"]).fillna({"g": "<null>"}).sort_values(["g", "v", "id"])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["id"], pdf["rank"]))


def test_top_k_per_group_keeps_k(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/lineitem.parquet")
    top = top_k_per_group(df, ["l_returnflag"], [F.col("l_extendedprice").desc(), F.col("l_orderkey"),
                                                  F.col("l_linenumber")], 3)
    assert top.groupBy("l_returnflag").count().where("count != 3").count() == 0


def test_packed_totals_edge_tokens(spark):
    from quarry.plans import records
    df = spark.createDataFrame([(1, "1;2", "3; 4", "-5;x;1.5", None), (2, "99999999999999999999999", "1", None, None)],
                               "id int, a string, b string, c string, d string")
    got = {r["id"]: r["total_genomes"] for r in records.packed_totals(df, ["id"], ["a", "b", "c", "d"]).collect()}
    assert got == {1: 6, 2: None}


def test_stacked_tables_keep_repeats_and_fill_missing_columns(spark):
    from quarry.operators.tables import union_all
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, name string")
    b = spark.createDataFrame([("y", 2.5)], "name string, score double")
    got = sorted(map(tuple, union_all(a, b).collect()), key=str)
    assert got == [(1, "x", None), (1, "x", None), (None, "y", 2.5)]


def test_running_total_spans_partitions(spark):
    amounts = [None if i % 9 == 0 else i % 7 for i in range(500)]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "i int, amount long").repartition(7)
    rows = running_total(df, [F.col("i").desc()], "amount").orderBy("rank").collect()
    total = 0
    for place, row in enumerate(rows, 1):
        total += row["amount"] or 0
        assert (row["i"], row["rank"], row["running_total"]) == (500 - place, place, total)
    assert running_total(df.limit(0), [F.col("i")], "amount").count() == 0
