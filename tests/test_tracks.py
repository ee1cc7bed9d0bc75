"""Song-list reports against DuckDB queries, hand-built rows and file round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from table_checks import assert_matches_sql, data_dir
from quarry.plans import tracks as tr
from quarry.sources.sinks import read_csv


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (tr.yearly_valence_report, tr.YEARLY_VALENCE_SQL),
    (tr.top_danceable_per_duration, tr.TOP_DANCEABLE_SQL),
    (tr.artist_mode_counts, tr.ARTIST_MODE_COUNTS_SQL),
    (tr.even_odd_popularity_report, tr.EVEN_ODD_POPULARITY_SQL),
    (tr.top_artists_per_tempo, tr.TOP_ARTISTS_PER_TEMPO_SQL),
    (tr.tracks_per_year_dense, tr.TRACKS_PER_YEAR_DENSE_SQL),
    (tr.track_popularity_rank, tr.TRACK_POPULARITY_RANK_SQL),
    (tr.track_title_features, tr.TRACK_TITLE_FEATURES_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


def test_duration_parsing(spark):
    df = spark.createDataFrame([(t,) for t in ["3:05", " 0:59 ", "1:02:33", "n/a", "3.5", "", None, "-1:00"]],
                               "duration string")
    got = [r[0] for r in df.select(tr.duration_seconds(df["duration"])).collect()]
    assert got == [185, 59, None, None, None, None, None, None]


def test_bins_edges(spark):
    from quarry.functions.bins import bins
    df = spark.createDataFrame([(x,) for x in [0.0, 60.0, 61.0, 300.0, 301.0, None]], "x double")
    got = [r[0] for r in df.select(bins(df["x"], tr.DURATION_EDGES, tr.DURATION_LABELS)["ordinal"]).collect()]
    assert got == [None, 1, 2, 3, 4, None]
    df = spark.createDataFrame([(x,) for x in [-1.0, 0.0, 70.0, 200.0]], "x double")
    got = [r[0] for r in df.select(bins(df["x"], tr.TEMPO_EDGES, tr.TEMPO_LABELS, "left")["ordinal"]).collect()]
    assert got == [None, 1, 2, 8]


def test_parity_tie_goes_to_odd(spark):
    rows = [("a", "t", "x", 2000, "1:00", 0.5, 0.5, 1, 10.0, 90.0),
            ("b", "t", "x", 2001, "1:00", 0.5, 0.5, 1, 10.0, 90.0)]
    df = spark.createDataFrame(rows, "track_id string, track string, artist string, year int, duration string, "
                                     "valence double, danceability double, mode int, popularity double, tempo double")
    assert {r["winner"] for r in tr.parity_report(df).collect()} == {"odd"}


def test_report_sinks_round_trip(spark):
    out = tempfile.mkdtemp(prefix="quarry-sink-")
    report = tr.yearly_valence_report(spark, data_dir("sf0.01"))
    tr.write_yearly_valence(report, os.path.join(out, "valence"))
    back = read_csv(spark, os.path.join(out, "valence"), "year int, average_valence double")
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0
    parity = tr.even_odd_popularity_report(spark, data_dir("sf0.01"))
    tr.write_parity_report(parity, os.path.join(out, "parity"))
    winner = spark.read.text(os.path.join(out, "parity", "winner")).first()[0]
    assert winner.split(",")[0] == parity.first()["winner"]
    sections = spark.read.option("header", True).csv(os.path.join(out, "parity", "sections"))
    assert sections.count() == parity.count()
