"""Jobs over sequencing reads ``dna_reads(read_id, sample, seq)``.

Per-read features are pure column expressions (one pass over each string).
k-mer counting explodes each read into its k-mers and combines them map-side,
so the hot sample is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dna import base_count, bases, complement, kmers
from quarry.sources.tables import read_table


def reads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dna_reads")


def kmer_counts(df: DataFrame, k: int = 4) -> DataFrame:
    """Counts of every overlapping k-mer per sample (case kept)."""
    exploded = df.select("sample", F.explode(kmers(bases(F.col("seq")), k)).alias("kmer"))
    return exploded.groupBy("sample", "kmer").agg(F.count(F.lit(1)).alias("count"))


def kmer_counts_per_sample(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """k-mer counts of each sample."""
    return kmer_counts(reads(spark, root), k)


KMER_COUNTS_SQL = r"""
WITH r AS (SELECT sample, regexp_replace(seq, '\s', '', 'g') AS b FROM dna_reads WHERE seq IS NOT NULL),
k AS (SELECT sample, substring(b, i, 4) AS kmer FROM r, range(1, length(b) - 2) t(i))
SELECT sample, kmer, count(*) AS count FROM k GROUP BY ALL
"""


def kmer_spectrum(df: DataFrame, k: int = 4) -> DataFrame:
    """Per sample, how many distinct k-mers occur exactly m times."""
    counts = kmer_counts(df, k)
    return (counts.groupBy("sample", F.col("count").alias("multiplicity"))
            .agg(F.count(F.lit(1)).alias("n_kmers")))


def kmer_spectrum_per_sample(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """k-mer multiplicity spectrum of each sample."""
    return kmer_spectrum(reads(spark, root), k)


KMER_SPECTRUM_SQL = r"""
WITH c AS (""" + KMER_COUNTS_SQL + r""")
SELECT sample, count AS multiplicity, count(*) AS n_kmers FROM c GROUP BY ALL
"""


def g_share(df: DataFrame) -> DataFrame:
    """Share of G (either case) among the bases of each read."""
    b = bases(F.col("seq"))
    return (df.withColumn("_q_b", b)
            .select("read_id", "sample",
                    F.length("_q_b").cast("long").alias("n_bases"),
                    base_count(F.col("_q_b"), "[Gg]").cast("long").alias("g_count"))
            .withColumn("g_share", F.try_divide(F.col("g_count").cast("double"), F.col("n_bases"))))


def g_concentration(spark: SparkSession, root: str) -> DataFrame:
    """G share of every read."""
    return g_share(reads(spark, root))


G_CONCENTRATION_SQL = r"""
WITH r AS (SELECT read_id, sample, regexp_replace(seq, '\s', '', 'g') AS b FROM dna_reads)
SELECT read_id, sample, CAST(length(b) AS BIGINT) AS n_bases,
       CAST(length(b) - length(regexp_replace(b, '[Gg]', '', 'g')) AS BIGINT) AS g_count,
       (length(b) - length(regexp_replace(b, '[Gg]', '', 'g'))) / nullif(length(b), 0) AS g_share
FROM r
"""


def densest_window(df: DataFrame, width: int = 10) -> DataFrame:
    """First ``width``-base window with the most G (either case).

    The windows come from one look-ahead scan; each is scored by its G count
    and the first maximum wins.
    """
    wins = kmers(F.upper(bases(F.col("seq"))), width)
    scores = F.transform(wins, lambda w: F.lit(width) - F.length(F.replace(w, F.lit("G"), F.lit(""))))
    best = F.array_max("_q_s")
    return (df.withColumn("_q_s", scores)
            .select("read_id",
                    F.when(F.size("_q_s") > 0, (F.array_position("_q_s", best) - 1).cast("int"))
                    .alias("window_start"),
                    F.when(F.size("_q_s") > 0, best / F.lit(float(width))).alias("best_share")))


def densest_g_window(spark: SparkSession, root: str) -> DataFrame:
    """Densest ten-base G window of every read."""
    return densest_window(reads(spark, root), 10)


DENSEST_G_WINDOW_SQL = r"""
WITH r AS (SELECT read_id, regexp_replace(seq, '\s', '', 'g') AS b FROM dna_reads),
w AS (SELECT read_id, i - 1 AS s,
             10 - length(regexp_replace(substring(b, i, 10), '[Gg]', '', 'g')) AS g
      FROM r, range(1, length(b) - 8) t(i)),
best AS (SELECT read_id, arg_min(s, (-g, s)) AS window_start, max(g) / 10.0 AS best_share
         FROM w GROUP BY read_id)
SELECT r.read_id, CAST(window_start AS INTEGER) AS window_start, best_share
FROM r LEFT JOIN best USING (read_id)
"""


def longest_run(df: DataFrame, base: str = "T") -> DataFrame:
    """Start and length of the first longest run of ``base`` (case-sensitive).

    Among runs of one letter the lexicographic maximum is the longest, and its
    first occurrence is the start of the first longest run.
    """
    b = bases(F.col("seq"))
    runs = F.regexp_extract_all(F.col("_q_b"), F.lit(f"{base}+"), 0)
    longest = F.array_max(runs)
    return (df.withColumn("_q_b", b)
            .withColumn("_q_l", longest)
            .select("read_id",
                    F.when(F.col("_q_b").isNull(), None)
                    .when(F.col("_q_l").isNull(), F.lit(-1))
                    .otherwise(F.instr("_q_b", F.col("_q_l")) - 1).cast("int").alias("run_start"),
                    F.when(F.col("_q_b").isNull(), None)
                    .otherwise(F.coalesce(F.length("_q_l"), F.lit(0))).cast("int").alias("run_length")))


def longest_t_run(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of T in every read."""
    return longest_run(reads(spark, root), "T")


LONGEST_T_RUN_SQL = r"""
WITH r AS (SELECT read_id, regexp_replace(seq, '\s', '', 'g') AS b FROM dna_reads),
l AS (SELECT read_id, b, list_max(regexp_extract_all(b, 'T+')) AS m FROM r)
SELECT read_id,
       CAST(CASE WHEN b IS NULL THEN NULL WHEN m IS NULL THEN -1 ELSE strpos(b, m) - 1 END AS INTEGER) AS run_start,
       CAST(CASE WHEN b IS NULL THEN NULL ELSE coalesce(length(m), 0) END AS INTEGER) AS run_length
FROM l
"""


def strands(df: DataFrame) -> DataFrame:
    """Clean upper-case read with its reverse, complement and reverse complement."""
    clean = F.upper(bases(F.col("seq")))
    return (df.withColumn("clean", clean)
            .withColumn("complement", complement(F.col("clean")))
            .select("read_id", "clean", F.reverse("clean").alias("reverse"), "complement",
                    F.reverse("complement").alias("reverse_complement")))


def read_strands(spark: SparkSession, root: str) -> DataFrame:
    """Strands of every read."""
    return strands(reads(spark, root))


READ_STRANDS_SQL = r"""
WITH r AS (SELECT read_id, upper(regexp_replace(seq, '\s', '', 'g')) AS clean FROM dna_reads),
c AS (SELECT read_id, clean, translate(regexp_replace(clean, '[^ACGT]', 'X', 'g'), 'ACGT', 'TGCA') AS complement FROM r)
SELECT read_id, clean, reverse(clean) AS reverse, complement, reverse(complement) AS reverse_complement FROM c
"""
