"""Corpus jobs against DuckDB queries and small hand-built cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, data_dir
from quarry.plans import corpus

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (corpus.word_count_files, corpus.WORD_COUNT_SQL),
    (corpus.palindrome_count_files, corpus.PALINDROME_COUNT_SQL),
    (corpus.top_words_per_file, corpus.TOP_WORDS_SQL),
    (corpus.vocabulary_stats_per_file, corpus.VOCABULARY_STATS_SQL),
    (corpus.letter_frequency_per_file, corpus.LETTER_FREQUENCY_SQL),
    (corpus.dedup_lines_keep_first, corpus.DEDUP_LINES_SQL),
    (corpus.repeated_lines, corpus.REPEATED_LINES_SQL),
    (corpus.line_word_slices, corpus.LINE_WORD_SLICES_SQL),
    (corpus.email_user_names, corpus.EMAIL_USER_NAMES_SQL),
    (corpus.word_index_files, corpus.WORD_INDEX_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_word_count_keeps_case_and_punctuation(spark):
    df = lines_df(spark, [("f", 1, "a A a, a"), ("f", 1, "a A a, a"), ("f", 2, "\t \f")])
    got = {r["word"]: r["count"] for r in corpus.word_counts(df).collect()}
    assert got == {"a": 2, "A": 1, "a,": 1}


def test_palindromes_trim_whole_lines(spark):
    df = lines_df(spark, [("w", 1, "Level"), ("w", 2, "\tlevel"), ("w", 3, "noon"),
                          ("w", 4, "eye"), ("w", 5, "noon day"), ("w", 6, "﻿noon")])
    got = {r["palindrome"]: r["count"] for r in corpus.palindrome_counts(df).collect()}
    assert got == {"level": 2, "noon": 1}


def test_shift_decode_round_trip(spark):
    plain = ["the eel sees three geese here", "Even EVERY tree, see?", "", "42 + e"]
    shift = 7

    def rotate(s, k):
        out = []
        for ch in s:
            if "a" <= ch <= "z":
                out.append(chr((ord(ch) - 97 + k) % 26 + 97))
            elif "A" <= ch <= "Z":
                out.append(chr((ord(ch) - 65 + k) % 26 + 65))
            else:
                out.append(ch)
        return "".join(out)

    rows = [("secret.txt", i + 1, rotate(p, shift)) for i, p in enumerate(plain)]
    rows.append(("digits.txt", 1, "123 456"))
    got = {(r["file_name"], r["line_no"]): (r["shift"], r["decoded"])
           for r in corpus.shift_decode(lines_df(spark, rows)).collect()}
    for i, p in enumerate(plain):
        assert got[("secret.txt", i + 1)] == (shift, p)
    assert got[("digits.txt", 1)] == (None, None)


def test_shift_decode_tie_goes_to_first_seen(spark):
    # 'b' and 'a' both occur twice; 'b' is seen first, so it stands for 'e'.
    df = lines_df(spark, [("f", 1, "ba"), ("f", 2, "ab")])
    shifts = {r["shift"] for r in corpus.shift_decode(df).collect()}
    assert shifts == {(1 - 4) % 26}


def test_repeated_lines_order_of_second_occurrence(spark):
    df = lines_df(spark, [("f", 1, "x"), ("f", 2, "y"), ("f", 3, "y"), ("f", 4, "x"),
                          ("f", 4, "x"), ("f", 5, ""), ("f", 6, ""), ("f", 7, "z")])
    got = sorted((r["rank"], r["value"], r["second_line_no"], r["occurrences"])
                 for r in corpus.repeated_values(df).collect())
    assert got == [(1, "y", 3, 2), (2, "x", 4, 2), (3, "", 6, 2)]


def test_word_slices_empty_line(spark):
    df = lines_df(spark, [("f", 1, ""), ("f", 2, " a\tb  c ")])
    got = {r["line_no"]: r for r in corpus.word_slices(df).collect()}
    assert got[1]["n_words"] == 0 and got[1]["first_word"] is None and got[1]["joined"] == ""
    assert got[2]["every_other"] == ["a", "c"] and got[2]["reversed"] == ["c", "b", "a"]


def exchange_keys(df) -> list[str]:
    """What each exchange of the plan is keyed on."""
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_blocks_of_lines_stay_in_one_task(spark):
    size = corpus.LINES_PER_BLOCK
    long = spark.range(40 * size).select(F.lit("long").alias("file_name"), F.col("id").alias("line_no"), F.lit("x").alias("value"))
    short = lines_df(spark, [(f"short {i}", n, "x") for i in range(50) for n in (1, 2, 2, 3)])
    kept = corpus.distinct_lines(long.union(short), by_block=True)
    assert kept.columns == ["file_name", "line_no", "value"] and kept.count() == 40 * size + 150
    placed = kept.select("file_name", F.floor(F.col("line_no") / size).alias("block"), F.spark_partition_id().alias("task"))
    blocks = placed.groupBy("file_name", "block").agg(F.count_distinct("task").alias("tasks"))
    assert blocks.where("tasks > 1").count() == 0
    assert placed.where("file_name = 'long'").select("task").distinct().count() > 1


def test_top_words_keep_files_together(spark):
    keys = exchange_keys(corpus.top_words(lines_df(spark, [("f", 1, "x")])))
    assert len(keys) == 3 and not any("line_no#" in k and "FLOOR" not in k for k in keys)


# Made-up rows: unnumbered, repeated, empty and missing lines, and lines on both sides of a block's end.
ODD_LINES = [("f", None, "b a"), ("f", 1, "A, a!"), ("f", 1, "A, a!"), ("f", 9_999, "b"), ("f", 10_000, "b b"), ("f", -1, "c"),
             ("f", 2, ""), ("f", 3, None), ("g", 1, None), ("h", 1, " ... "), (None, 1, "n"), (None, 1, "n"), (None, 2, "n")]


def test_top_words_of_odd_lines(spark):
    got = {(r["file_name"], r["word"], r["count"], r["rank"]) for r in corpus.top_words(lines_df(spark, ODD_LINES)).collect()}
    assert got == {("f", "b", 4, 1), ("f", "a", 3, 2), ("f", "c", 1, 3), (None, "n", 2, 1)}


def test_word_index_keeps_files_together(spark):
    keys = exchange_keys(corpus.word_index(lines_df(spark, [("f", 1, "x")])))
    assert len(keys) == 2 and not any("line_no#" in k and "FLOOR" not in k for k in keys)


def test_word_index_of_odd_lines(spark):
    got = set(map(tuple, corpus.word_index(lines_df(spark, ODD_LINES)).select("word", "file_name", "count", "first_line_no").collect()))
    assert got == {("b", "f", 4, 9_999), ("a", "f", 1, None), ("A,", "f", 1, 1), ("a!", "f", 1, 1), ("c", "f", 1, -1), ("...", "h", 1, 1),
                   ("n", None, 2, 1)}


def test_result_does_not_depend_on_partitioning(spark):
    base = spark.read.parquet(data_dir("sf0.001") + "/corpus_lines.parquet")
    one = corpus.word_counts(base.coalesce(1))
    many = corpus.word_counts(base.repartition(13, F.rand(3)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_text_chunks_match_sql(spark, scale):
    assert_matches_sql(corpus.file_text_chunks(spark, data_dir(scale)), corpus.FILE_TEXT_CHUNKS_SQL, scale)


def test_text_chunks_rebuild_the_file(spark):
    rows = [("f", i, f"line {i}") for i in range(1, 26)] + [("f", 3, "line 3"), ("g", 7, "")]
    got = corpus.text_chunks(lines_df(spark, rows), 10).orderBy("file_name", "chunk_no").collect()
    f_chunks = [r for r in got if r["file_name"] == "f"]
    assert [r["n_lines"] for r in f_chunks] == [10, 10, 5]
    assert "".join(r["text"] for r in f_chunks) == "\n".join(f"line {i}" for i in range(1, 26))
    assert [(r["first_line_no"], r["text"]) for r in got if r["file_name"] == "g"] == [(7, "")]


def test_count_records_round_trip(spark):
    import os
    import tempfile

    from quarry.sources.sinks import text_sink

    counts = corpus.word_count_files(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="quarry-records-")
    corpus.write_count_records(counts, "word", os.path.join(out, "words"))
    back = spark.read.text(os.path.join(out, "words")).select(
        F.split("value", "\t").getItem(0).alias("word"), F.split("value", "\t").getItem(1).cast("long").alias("count"))
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0
    text_sink(counts.limit(5), os.path.join(out, "generic"), ["word", "count"], sep="|")
    assert spark.read.text(os.path.join(out, "generic")).where(~F.col("value").contains("|")).count() == 0
