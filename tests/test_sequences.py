"""Sequencing-read jobs against DuckDB queries and hand-built reads."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql, data_dir
from quarry.plans import sequences


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sequences.kmer_counts_per_sample, sequences.KMER_COUNTS_SQL),
    (sequences.kmer_spectrum_per_sample, sequences.KMER_SPECTRUM_SQL),
    (sequences.g_concentration, sequences.G_CONCENTRATION_SQL),
    (sequences.densest_g_window, sequences.DENSEST_G_WINDOW_SQL),
    (sequences.longest_t_run, sequences.LONGEST_T_RUN_SQL),
    (sequences.read_strands, sequences.READ_STRANDS_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


def reads_df(spark, rows):
    return spark.createDataFrame(rows, "read_id long, sample string, seq string")


def test_kmer_golden_case(spark):
    df = reads_df(spark, [(1, "S", "ACGT\nACGT"), (2, "S", "AC"), (3, "S", None)])
    counts = {r["kmer"]: r["count"] for r in sequences.kmer_counts(df, 4).collect()}
    assert counts == {"ACGT": 2, "CGTA": 1, "GTAC": 1, "TACG": 1}
    spectrum = {r["multiplicity"]: r["n_kmers"] for r in sequences.kmer_spectrum(df, 4).collect()}
    assert spectrum == {1: 3, 2: 1}


def test_longest_run_golden_case(spark):
    df = reads_df(spark, [(1, "S", "ATTGTTTATTT"), (2, "S", "ACG"), (3, "S", "ttTT"), (4, "S", None)])
    got = {r["read_id"]: (r["run_start"], r["run_length"]) for r in sequences.longest_run(df).collect()}
    assert got == {1: (4, 3), 2: (-1, 0), 3: (2, 2), 4: (None, None)}


def test_densest_window_short_and_ties(spark):
    df = reads_df(spark, [(1, "S", "GGGGG"), (2, "S", "AAAAAAAAAAGGAAAAAAAAAAGG"), (3, "S", "gGaaaaaaaa")])
    got = {r["read_id"]: (r["window_start"], r["best_share"]) for r in sequences.densest_window(df).collect()}
    assert got[1] == (None, None)
    assert got[2] == (2, 0.2)
    assert got[3] == (0, 0.2)


def test_strands_reverse_complement(spark):
    df = reads_df(spark, [(1, "S", "acttggtaagtc"), (2, "S", "ANRT")])
    got = {r["read_id"]: r for r in sequences.strands(df).collect()}
    assert got[1]["reverse_complement"] == "GACTTACCAAGT"
    assert got[2]["complement"] == "TXXA"
