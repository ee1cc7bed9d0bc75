"""Reports over the song list ``tracks(track_id, track, artist, year, duration,
valence, danceability, mode, popularity, tempo)``.

Every row counts, repeated rows included.  Group-wise top-k uses
``row_number() <= k`` (a group limit before the shuffle), so the four duration
bands or the hot artists never ship more than k rows per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.bins import bins
from quarry.functions.text import strip_whitespace
from quarry.operators.ranking import global_rank, top_k_per_group
from quarry.sources.sinks import csv_sink, sectioned_report_sink
from quarry.sources.tables import read_table

INF = math.inf
# Duration bands in seconds, right-closed.
DURATION_EDGES = (0, 60, 180, 300, INF)
DURATION_LABELS = ("<1 min", "1-3 min", "3-5 min", ">5 min")
# Classical tempo bands in beats per minute, left-closed.
TEMPO_EDGES = (0, 70, 80, 100, 110, 156, 168, 200, INF)
TEMPO_LABELS = ("Adagio", "Andante", "Moderato", "Allegretto", "Allegro", "Vivace", "Presto", "Prestissimo")


def tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracks")


def duration_seconds(duration) -> F.Column:
    """``m:ss`` text to seconds; anything else (three parts, signs, decimals) is NULL."""
    d = strip_whitespace(duration)
    ok = d.rlike("^[0-9]+:[0-9]+$")
    m = F.regexp_extract(d, "^([0-9]+):", 1).try_cast("long")
    s = F.regexp_extract(d, ":([0-9]+)$", 1).try_cast("long")
    return F.when(ok, F.try_add(F.try_multiply(m, F.lit(60)), s))


def yearly_valence(df: DataFrame) -> DataFrame:
    """Mean valence per release year."""
    return (df.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.avg("valence").alias("average_valence"))
            .where(F.col("average_valence").isNotNull()))


def yearly_valence_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean valence of the listed songs per year."""
    return yearly_valence(tracks(spark, root))


def write_yearly_valence(report: DataFrame, path: str) -> None:
    csv_sink(report, path, order=["year"])


YEARLY_VALENCE_SQL = r"""
SELECT year, avg(valence) AS average_valence FROM tracks
WHERE year IS NOT NULL GROUP BY year HAVING count(valence) > 0
"""


def top_danceable(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most danceable songs in each duration band."""
    secs = duration_seconds(F.col("duration"))
    band = bins(F.col("duration_secs"), DURATION_EDGES, DURATION_LABELS, closed="right")
    banded = (df.withColumn("duration_secs", secs).withColumn("_q_b", band)
              .where(F.col("_q_b.label").isNotNull() & F.col("danceability").isNotNull())
              .select(F.col("_q_b.label").alias("duration_bin"), F.col("_q_b.ordinal").alias("bin_ordinal"),
                      "track_id", "track", "artist", "duration_secs", "danceability"))
    ranked = top_k_per_group(banded, ["duration_bin"],
                             [F.col("danceability").desc(), F.col("track_id").asc(),
                              F.col("track").asc_nulls_last()], k)
    return ranked.select("duration_bin", F.col("bin_ordinal").cast("int"), F.col("rank").cast("int"),
                         "track_id", "track", "artist", "duration_secs", "danceability")


def top_danceable_per_duration(spark: SparkSession, root: str) -> DataFrame:
    """Five most danceable songs per duration band."""
    return top_danceable(tracks(spark, root), 5)


def write_top_danceable(report: DataFrame, path: str) -> None:
    csv_sink(report, path, order=["bin_ordinal", "rank"])


TOP_DANCEABLE_SQL = r"""
WITH d AS (SELECT *, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS dd FROM tracks),
s AS (SELECT *, CASE WHEN regexp_full_match(dd, '[0-9]+:[0-9]+')
                     THEN TRY_CAST(split_part(dd, ':', 1) AS BIGINT) * 60 + TRY_CAST(split_part(dd, ':', 2) AS BIGINT)
                END AS duration_secs FROM d),
b AS (SELECT *, CASE WHEN duration_secs > 0 AND duration_secs <= 60 THEN 1
                     WHEN duration_secs > 60 AND duration_secs <= 180 THEN 2
                     WHEN duration_secs > 180 AND duration_secs <= 300 THEN 3
                     WHEN duration_secs > 300 THEN 4 END AS bin_ordinal FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY bin_ordinal ORDER BY danceability DESC, track_id, track NULLS LAST) AS rank
      FROM b WHERE bin_ordinal IS NOT NULL AND danceability IS NOT NULL)
SELECT CASE bin_ordinal WHEN 1 THEN '<1 min' WHEN 2 THEN '1-3 min' WHEN 3 THEN '3-5 min' ELSE '>5 min' END AS duration_bin,
       CAST(bin_ordinal AS INTEGER) AS bin_ordinal, CAST(rank AS INTEGER) AS rank, track_id, track, artist,
       duration_secs, danceability
FROM r WHERE rank <= 5
"""


def artist_modes(df: DataFrame, min_songs: int = 5) -> DataFrame:
    """Major and minor song counts of artists with at least ``min_songs`` rows."""
    return (df.where(F.col("artist").isNotNull()).groupBy("artist")
            .agg(F.count(F.lit(1)).alias("_q_n"), F.count("track").alias("total_songs"),
                 F.count(F.when(F.col("mode") == 1, True)).alias("mode_1_count"),
                 F.count(F.when(F.col("mode") == 0, True)).alias("mode_0_count"))
            .where(F.col("_q_n") >= min_songs).drop("_q_n"))


def artist_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mode counts of artists with at least five songs."""
    return artist_modes(tracks(spark, root))


ARTIST_MODE_COUNTS_SQL = r"""
SELECT artist, count(track) AS total_songs, count(*) FILTER (WHERE mode = 1) AS mode_1_count,
       count(*) FILTER (WHERE mode = 0) AS mode_0_count
FROM tracks WHERE artist IS NOT NULL GROUP BY artist HAVING count(*) >= 5
"""


def parity_report(df: DataFrame) -> DataFrame:
    """Mean popularity per year, ranked within even and odd years, with the winning side.

    A side's score is the unweighted mean of its years' means; ties and an
    empty side go to odd.
    """
    years = (df.where(F.col("year").isNotNull()).groupBy("year")
             .agg(F.avg("popularity").alias("average_popularity"))
             .where(F.col("average_popularity").isNotNull())
             .withColumn("parity", F.when(F.pmod("year", F.lit(2)) == 0, "even").otherwise("odd")))
    sides = years.groupBy("parity").agg(F.avg("average_popularity").alias("side_score"))
    scores = sides.agg(F.max(F.when(F.col("parity") == "even", F.col("side_score"))).alias("_q_even"),
                       F.max(F.when(F.col("parity") == "odd", F.col("side_score"))).alias("_q_odd"))
    winner = F.when(F.coalesce(F.col("_q_even") > F.col("_q_odd"), F.lit(False)), "even").otherwise("odd")
    # One row per year: a small table, ranked with a window per parity.
    by_parity = Window.partitionBy("parity").orderBy(F.col("average_popularity").desc(), F.col("year").asc())
    ranked = years.withColumn("rank", F.row_number().over(by_parity))
    # sides and scores hold at most two rows and one row.
    return (ranked.join(F.broadcast(sides), "parity").crossJoin(F.broadcast(scores))
            .select("year", "parity", "average_popularity", F.col("rank").cast("int"), "side_score",
                    winner.alias("winner")))


def even_odd_popularity_report(spark: SparkSession, root: str) -> DataFrame:
    """Even against odd release years by mean popularity."""
    return parity_report(tracks(spark, root))


def write_parity_report(report: DataFrame, path: str) -> None:
    """One sorted CSV section per parity and a final line naming the winner: ``winner,score``."""
    sectioned_report_sink(report.drop("winner"), f"{path}/sections", "parity", ["rank"])
    score = F.max(F.when(F.col("parity") == F.col("winner"), F.col("side_score")))  # null if that side has no years
    winner = report.agg(F.max("winner").alias("winner"), score.alias("score")).select(F.concat(
        F.coalesce("winner", F.lit("odd")), F.lit(","), F.coalesce(F.format_number("score", 2), F.lit(""))).alias("value"))
    winner.write.mode("overwrite").text(f"{path}/winner")


EVEN_ODD_POPULARITY_SQL = r"""
WITH y AS (SELECT year, avg(popularity) AS average_popularity FROM tracks WHERE year IS NOT NULL
           GROUP BY year HAVING count(popularity) > 0),
p AS (SELECT *, CASE WHEN year % 2 = 0 THEN 'even' ELSE 'odd' END AS parity FROM y),
s AS (SELECT parity, avg(average_popularity) AS side_score FROM p GROUP BY parity),
w AS (SELECT CASE WHEN coalesce((SELECT side_score FROM s WHERE parity = 'even')
                              > (SELECT side_score FROM s WHERE parity = 'odd'), false)
                  THEN 'even' ELSE 'odd' END AS winner)
SELECT year, p.parity, average_popularity,
       CAST(row_number() OVER (PARTITION BY p.parity ORDER BY average_popularity DESC, year) AS INTEGER) AS rank,
       side_score, winner
FROM p JOIN s USING (parity), w
"""


def top_artists_by_tempo(df: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` artists with the most songs in each tempo band."""
    band = bins(F.col("tempo"), TEMPO_EDGES, TEMPO_LABELS, closed="left")
    counted = (df.where(F.col("artist").isNotNull()).withColumn("_q_b", band)
               .where(F.col("_q_b.label").isNotNull())
               .groupBy(F.col("_q_b.label").alias("tempo_group"), F.col("_q_b.ordinal").alias("group_ordinal"),
                        "artist")
               .agg(F.count(F.lit(1)).alias("number_of_tracks")))
    ranked = top_k_per_group(counted, ["tempo_group"], [F.col("number_of_tracks").desc(), F.col("artist").asc()], k)
    return ranked.select("tempo_group", F.col("group_ordinal").cast("int"), F.col("rank").cast("int"),
                         "artist", "number_of_tracks")


def top_artists_per_tempo(spark: SparkSession, root: str) -> DataFrame:
    """Two artists with the most songs per classical tempo band."""
    return top_artists_by_tempo(tracks(spark, root), 2)


def write_tempo_report(report: DataFrame, path: str) -> None:
    csv_sink(report, path, order=["group_ordinal", "rank"])


TOP_ARTISTS_PER_TEMPO_SQL = r"""
WITH b AS (SELECT artist, CASE WHEN tempo >= 0 AND tempo < 70 THEN 1 WHEN tempo >= 70 AND tempo < 80 THEN 2
                  WHEN tempo >= 80 AND tempo < 100 THEN 3 WHEN tempo >= 100 AND tempo < 110 THEN 4
                  WHEN tempo >= 110 AND tempo < 156 THEN 5 WHEN tempo >= 156 AND tempo < 168 THEN 6
                  WHEN tempo >= 168 AND tempo < 200 THEN 7 WHEN tempo >= 200 THEN 8 END AS o
           FROM tracks WHERE artist IS NOT NULL),
c AS (SELECT o, artist, count(*) AS number_of_tracks FROM b WHERE o IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY o ORDER BY number_of_tracks DESC, artist) AS rank FROM c)
SELECT ['Adagio','Andante','Moderato','Allegretto','Allegro','Vivace','Presto','Prestissimo'][o] AS tempo_group,
       CAST(o AS INTEGER) AS group_ordinal, CAST(rank AS INTEGER) AS rank, artist, number_of_tracks
FROM r WHERE rank <= 2
"""


def dense_year_counts(df: DataFrame, first: int = 1960, last: int = 2024) -> DataFrame:
    """Rows per year over a declared range, 0 for years without rows."""
    spark = df.sparkSession
    domain = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    counted = (df.where(F.col("year").between(first, last)).groupBy("year")
               .agg(F.count(F.lit(1)).alias("tracks")))
    return (domain.join(counted, "year", "left")
            .select("year", F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks")))


def tracks_per_year_dense(spark: SparkSession, root: str) -> DataFrame:
    """Number of listed songs for each year 1960-2024."""
    return dense_year_counts(tracks(spark, root))


TRACKS_PER_YEAR_DENSE_SQL = r"""
SELECT CAST(y.year AS INTEGER) AS year, count(t.year) AS tracks
FROM range(1960, 2025) y(year) LEFT JOIN tracks t ON t.year = y.year GROUP BY y.year
"""


def popularity_rank(df: DataFrame) -> DataFrame:
    """A numbered total order of all rows by popularity, year and id."""
    order = [F.col("popularity").desc_nulls_last(), F.col("year").asc_nulls_last(),
             F.col("track_id").asc_nulls_last()]
    ranked = global_rank(df.select("track_id", "popularity", "year"), order, "row_rank")
    return ranked.select("row_rank", "track_id", "popularity", "year")


def track_popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Ranking of all listed songs by popularity."""
    return popularity_rank(tracks(spark, root))


TRACK_POPULARITY_RANK_SQL = r"""
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, year ASC NULLS LAST, track_id ASC NULLS LAST) AS row_rank,
       track_id, popularity, year FROM tracks
"""


def title_features(df: DataFrame) -> DataFrame:
    """Prefix, length, upper case, count and first index of 'a', and letters only."""
    t = F.col("track")
    return df.select(
        "track_id", "track",
        F.substring(t, 1, 5).alias("prefix5"),
        F.length(t).cast("int").alias("title_length"),
        F.upper(t).alias("title_upper"),
        (F.length(t) - F.length(F.replace(t, F.lit("a"), F.lit("")))).cast("int").alias("count_a"),
        (F.instr(t, "a") - 1).cast("int").alias("first_a"),
        F.regexp_replace(t, "[^A-Za-z]", "").alias("letters_only"))


def track_title_features(spark: SparkSession, root: str) -> DataFrame:
    """Title features of every listed song."""
    return title_features(tracks(spark, root))


TRACK_TITLE_FEATURES_SQL = r"""
SELECT track_id, track, substring(track, 1, 5) AS prefix5, CAST(length(track) AS INTEGER) AS title_length,
       upper(track) AS title_upper, CAST(length(track) - length(replace(track, 'a', '')) AS INTEGER) AS count_a,
       CAST(strpos(track, 'a') - 1 AS INTEGER) AS first_a, regexp_replace(track, '[^A-Za-z]', '', 'g') AS letters_only
FROM tracks
"""
