"""Laws the results must satisfy on the stored tables, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from quarry.functions.dna import bases
from quarry.operators import hierarchy
from quarry.plans import corpus, markets, routes, sequences, weather

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_kmer_counts_add_up(spark, scale):
    reads = sequences.reads(spark, data_dir(scale))
    want = {r["sample"]: r["n"] for r in reads.groupBy("sample").agg(
        F.sum(F.greatest(F.length(bases(F.col("seq"))) - 3, F.lit(0))).alias("n")).collect()}
    got = {r["sample"]: r["n"] for r in sequences.kmer_counts(reads).groupBy("sample").agg(
        F.sum("count").alias("n")).collect()}
    assert {k: v for k, v in want.items() if v} == got
    spectrum = {r["sample"]: r["n"] for r in sequences.kmer_spectrum(reads).groupBy("sample").agg(
        F.sum(F.col("multiplicity") * F.col("n_kmers")).alias("n")).collect()}
    assert spectrum == got


@pytest.mark.parametrize("scale", SCALES)
def test_histogram_counts_add_up(spark, scale):
    df = weather.readings(spark, data_dir(scale))
    hist = weather.tmax_histogram(df)
    per_station = {r["station"]: (r["n"], r["bins"]) for r in hist.groupBy("station").agg(
        F.sum("count").alias("n"), F.count(F.lit(1)).alias("bins")).collect()}
    want = {r["station"]: r["n"] for r in df.where("tmax IS NOT NULL").groupBy("station").count()
            .withColumnRenamed("count", "n").collect()}
    assert per_station == {s: (n, 10) for s, n in want.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_correlation_symmetric_with_unit_diagonal(spark, scale):
    m = {(r["ticker_a"], r["ticker_b"]): r["corr"]
         for r in markets.return_correlation_matrix(spark, data_dir(scale)).collect()}
    for (a, b), r in m.items():
        other = m[(b, a)]
        assert (r is None and other is None) or r == pytest.approx(other, abs=1e-12)
        if a == b and r is not None:
            assert r == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_degrees_add_up(spark, scale):
    edges = routes.routes(spark, data_dir(scale))
    total = routes.route_adjacency(spark, data_dir(scale)).agg(F.sum("degree")).first()[0]
    assert total == 2 * edges.count()


@pytest.mark.parametrize("scale", SCALES)
def test_letter_ranks_cover_one_to_26(spark, scale):
    freq = corpus.letter_frequency_per_file(spark, data_dir(scale))
    bad = freq.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"),
                                        F.max("rank").alias("hi"), F.countDistinct("letter").alias("d"))
    assert bad.where("n != 26 OR lo != 1 OR hi != 26 OR d != 26").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_bfs_ranks_are_a_permutation_and_grow_with_depth(spark, scale):
    rows = sorted((r["visit_rank"], r["depth"]) for r in routes.route_bfs_levels(spark, data_dir(scale)).collect())
    assert [r for r, _ in rows] == list(range(1, len(rows) + 1))
    depths = [d for _, d in rows]
    assert depths == sorted(depths)


def test_in_order_law_on_heap_tree(spark):
    nodes = spark.range(1, 300).select(
        F.col("id").alias("node"), F.when(F.col("id") > 1, F.floor(F.col("id") / 2)).cast("long").alias("parent"),
        F.when(F.col("id") % 2 == 0, "L").otherwise("R").alias("side"))
    ranks = {r["node"]: r["in_rank"] for r in hierarchy.in_order(nodes).collect()}
    for n in range(2, 300):
        parent = n // 2
        if n % 2 == 0:
            assert ranks[n] < ranks[parent]
        else:
            assert ranks[n] > ranks[parent]
    assert sorted(ranks.values()) == list(range(1, 300))


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_keeps_one_row_per_value(spark, scale):
    out = corpus.dedup_lines_keep_first(spark, data_dir(scale))
    assert out.groupBy("file_name", "value").count().where("count > 1").count() == 0
