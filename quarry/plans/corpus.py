"""Jobs over a corpus of text files stored one row per line.

Input: ``corpus_lines(file_name, line_no, value)``.  A line delivered twice
(same file and line number) is the same line, so every job starts from
:func:`distinct_lines` or from an aggregate that is insensitive to copies.

All work is expressed as explode + partial/final aggregation, so a hot file or
a very frequent word is combined map-side before any shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    ASCII_WHITESPACE,
    CLASSIC_SEPARATORS,
    UNICODE_WHITESPACE,
    count_char,
    normalise_word,
    normalised_words,
    strip_low_controls,
    tokens,
)
from quarry.operators.joins import join_summary
from quarry.operators.ranking import rank_within_groups, top_k_per_group
from quarry.sources.tables import read_table

LETTERS = string.ascii_lowercase
LINES_PER_BLOCK = 10_000  # about a megabyte of common text


def distinct_lines(lines: DataFrame, by_block: bool = False) -> DataFrame:
    """One row per (file_name, line_no); later copies of a line are dropped.

    Keyed on the line's identity only: comparing the short key is cheaper than
    hashing whole lines, which can be tens of thousands of characters long.

    ``by_block`` keeps neighbouring lines of a file in the same task, for jobs
    that count words per file: a task then adds up most of a file's words
    itself, and fewer counts are exchanged.  A long file has many blocks, which
    are spread over the tasks.
    """
    if not by_block:
        return lines.dropDuplicates(["file_name", "line_no"])
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    return (lines.repartition("file_name", block).withColumn("_q_block", block)
            .dropDuplicates(["file_name", "_q_block", "line_no"]).drop("_q_block"))


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines").select("file_name", "line_no", "value")


# --------------------------------------------------------------------------
# Word and palindrome counts (the classic batch jobs)
# --------------------------------------------------------------------------

def word_counts(lines: DataFrame) -> DataFrame:
    """Tokens split on space, tab, LF, CR and form feed, kept exactly as written."""
    words = distinct_lines(lines).select(F.explode(tokens(F.col("value"), CLASSIC_SEPARATORS)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Count every token of every line of the corpus."""
    return word_counts(corpus(spark, root))


WORD_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
toks AS (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM lines)
SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word
"""


def palindrome_counts(lines: DataFrame) -> DataFrame:
    """Whole lines that read the same backwards once trimmed and lower-cased."""
    word = F.lower(strip_low_controls(F.col("value")))
    # Copies of a line are equal, so the filter can run before copies are removed.
    kept = distinct_lines(lines.where((F.length(word) > 3) & (word == F.reverse(word)))).select(word.alias("palindrome"))
    return kept.groupBy("palindrome").agg(F.count(F.lit(1)).alias("count"))


def palindrome_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Count palindromic lines (longer than three characters) of a word-per-line corpus."""
    return palindrome_counts(corpus(spark, root))


PALINDROME_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
c AS (SELECT lower(regexp_replace(value, '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g')) AS p FROM lines)
SELECT p AS palindrome, count(*) AS count FROM c
WHERE length(p) > 3 AND p = reverse(p) GROUP BY p
"""


def write_count_records(counts: DataFrame, key: str, path: str) -> None:
    """Write ``key<TAB>count`` text records, one per row."""
    (counts.select(F.concat_ws("\t", F.col(key), F.col("count").cast("string")).alias("value"))
     .write.mode("overwrite").text(path))


# --------------------------------------------------------------------------
# Per-file vocabulary
# --------------------------------------------------------------------------

def file_word_counts(lines: DataFrame) -> DataFrame:
    """Normalised word counts per file."""
    words = distinct_lines(lines, by_block=True).select("file_name", F.explode(normalised_words(F.col("value"))).alias("word"))
    return words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised words per file, ties by word."""
    ranked = top_k_per_group(file_word_counts(lines), ["file_name"],
                             [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("file_name", "word", "count", F.col("rank").cast("int"))


def top_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent normalised words of each file."""
    return top_words(corpus(spark, root), 20)


_UWS = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"

TOP_WORDS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
w AS (SELECT file_name, regexp_replace(lower(t), '[^\p{L}\p{N}]', '', 'g') AS word
      FROM lines, unnest(regexp_split_to_array(value, '""" + _UWS + r"""')) AS u(t)),
c AS (SELECT file_name, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word) AS rank FROM c)
SELECT file_name, word, count, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 20
"""


def vocabulary_stats(lines: DataFrame) -> DataFrame:
    """Raw token count and distinct normalised word count per file."""
    toks = distinct_lines(lines).select(
        "file_name", F.explode_outer(tokens(F.col("value"), UNICODE_WHITESPACE)).alias("token"))
    words = toks.withColumn("word", F.nullif(normalise_word(F.col("token")), F.lit("")))
    # Distinct words per file in two aggregation steps so a large file is
    # combined map-side rather than holding a set of all its words.
    per_word = words.groupBy("file_name", "word").agg(F.count("token").alias("n"))
    return per_word.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("n_tokens"),
        F.count("word").cast("long").alias("n_words"))


def vocabulary_stats_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and distinct normalised words of each file."""
    return vocabulary_stats(corpus(spark, root))


VOCABULARY_STATS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
t AS (SELECT file_name, t AS token FROM lines,
      unnest(regexp_split_to_array(value, '""" + _UWS + r"""')) AS u(t)),
f AS (SELECT DISTINCT file_name FROM lines)
SELECT f.file_name,
       count(t.token) FILTER (WHERE t.token <> '') AS n_tokens,
       count(DISTINCT nullif(regexp_replace(lower(t.token), '[^\p{L}\p{N}]', '', 'g'), ''))
         FILTER (WHERE t.token <> '') AS n_words
FROM f LEFT JOIN t ON f.file_name = t.file_name GROUP BY f.file_name
"""


def ascii_letters(text) -> F.Column:
    """The ASCII letters a-z of ``text`` after Unicode lower-casing, in order."""
    return F.regexp_replace(F.lower(text), "[^a-z]", "")


def _letter_sums(lines: DataFrame) -> DataFrame:
    # Counting on the letters-only string keeps each of the 26 scans short.
    low = ascii_letters(F.col("value"))
    return distinct_lines(lines).groupBy("file_name").agg(
        *[F.sum(count_char(low, ch)).cast("long").alias(ch) for ch in LETTERS])


def letter_frequency(lines: DataFrame) -> DataFrame:
    """Counts of a..z per file after lower-casing, zeros kept, ranked 1..26."""
    sums = _letter_sums(lines)
    stack = "stack(26, " + ", ".join(f"'{ch}', `{ch}`" for ch in LETTERS) + ") AS (letter, count)"
    long = sums.select("file_name", F.expr(stack))
    w = Window.partitionBy("file_name").orderBy(F.col("count").desc(), F.col("letter").asc())
    return long.withColumn("rank", F.row_number().over(w))


def letter_frequency_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Letter frequencies of each file."""
    return letter_frequency(corpus(spark, root))


LETTER_FREQUENCY_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, lower(value) AS v FROM corpus_lines),
letters AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) t(i)),
files AS (SELECT DISTINCT file_name FROM lines),
c AS (SELECT f.file_name, l.letter,
        (SELECT coalesce(sum(length(v) - length(replace(v, l.letter, ''))), 0) FROM lines
         WHERE lines.file_name = f.file_name) AS count
      FROM files f, letters l)
SELECT file_name, letter, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY count DESC, letter) AS INTEGER) AS rank
FROM c
"""


# --------------------------------------------------------------------------
# Letter-rotation detection
# --------------------------------------------------------------------------

def shift_decode(lines: DataFrame) -> DataFrame:
    """Undo a per-file letter rotation, taking the commonest letter to be ``e``.

    Per file: letter counts and, per letter, the first (line_no, position) that
    holds it - both partial aggregates.  The commonest letter (ties to the one
    seen first) fixes the shift; each line is then decoded with ``translate``
    against an alphabet rotated by that shift.
    """
    base = distinct_lines(lines)
    # Letters keep their relative order in the letters-only string, so the
    # first position found there orders first occurrences within a line.
    low = ascii_letters(F.col("value"))
    aggs = []
    # (line_no, position) as one decimal keeps the minimum a hash aggregate;
    # it has room for every line number, and positions are below 2**31.
    for i, ch in enumerate(LETTERS):
        pos = F.instr(low, ch)
        first = (F.col("line_no").cast("decimal(19,0)") * F.lit(2**31).cast("decimal(10,0)") + pos).cast("decimal(30,0)")
        aggs.append(F.sum(count_char(low, ch)).alias(f"n_{ch}"))
        aggs.append(F.min(F.when(pos > 0, first)).alias(f"f_{ch}"))
    stats = base.groupBy("file_name").agg(*aggs)
    cand = F.array(*[
        F.struct((-F.col(f"n_{ch}")).alias("neg"), F.col(f"f_{ch}").alias("first"), F.lit(i).alias("idx"))
        for i, ch in enumerate(LETTERS)])
    best = F.array_min(F.filter(cand, lambda c: c["neg"] < 0))
    shifts = stats.select("file_name", F.pmod(best["idx"] - 4, F.lit(26)).cast("int").alias("shift"))
    doubled_lower = LETTERS + LETTERS
    doubled_upper = doubled_lower.upper()
    start = F.lit(27) - F.col("shift")
    to = F.concat(F.substring(F.lit(doubled_lower), start, 26), F.substring(F.lit(doubled_upper), start, 26))
    decoded = F.expr(f"translate(value, '{LETTERS}{LETTERS.upper()}', _q_to)")
    out = (join_summary(base, shifts, "file_name", "left")
           .withColumn("_q_to", to)
           .select("file_name", "line_no", "shift",
                   F.when(F.col("shift").isNotNull(), decoded).alias("decoded")))
    return out


def shift_cipher_decode(spark: SparkSession, root: str) -> DataFrame:
    """Detect and undo the letter rotation of each file."""
    return shift_decode(corpus(spark, root))


# --------------------------------------------------------------------------
# Duplicate lines
# --------------------------------------------------------------------------

def dedup_keep_first(lines: DataFrame) -> DataFrame:
    """The first line holding each distinct value of a file."""
    return (lines.groupBy("file_name", "value").agg(F.min("line_no").alias("line_no"))
            .select("file_name", "line_no", "value"))


def dedup_lines_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Drop later repeats of a line within each file."""
    return dedup_keep_first(corpus(spark, root))


DEDUP_LINES_SQL = r"""
SELECT file_name, min(line_no) AS line_no, value FROM corpus_lines GROUP BY file_name, value
"""


def repeated_values(lines: DataFrame) -> DataFrame:
    """Values held by two or more lines of a file, ranked by their second occurrence."""
    base = distinct_lines(lines).select("file_name", "line_no", "value")
    counts = (base.groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") >= 2))
    second = (top_k_per_group(base, ["file_name", "value"], [F.col("line_no").asc()], 2, "_q_n")
              .where(F.col("_q_n") == 2)
              .select("file_name", "value", F.col("line_no").alias("second_line_no")))
    both = second.join(counts, ["file_name", "value"])
    ranked = rank_within_groups(both, ["file_name"], [F.col("second_line_no").asc()])
    return ranked.select("file_name", "value", "second_line_no", "occurrences",
                         F.col("rank").cast("int"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Repeated line values per file in order of their second occurrence."""
    return repeated_values(corpus(spark, root))


REPEATED_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
n AS (SELECT *, row_number() OVER (PARTITION BY file_name, value ORDER BY line_no) AS k,
             count(*) OVER (PARTITION BY file_name, value) AS occurrences FROM lines)
SELECT file_name, value, line_no AS second_line_no, occurrences,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS rank
FROM n WHERE k = 2
"""


# --------------------------------------------------------------------------
# File texts in bounded chunks
# --------------------------------------------------------------------------

def text_chunks(lines: DataFrame, lines_per_chunk: int = 1000) -> DataFrame:
    """Each file's lines in line order, joined by line feeds into chunks of at most
    ``lines_per_chunk`` lines: ``(file_name, chunk_no, first_line_no, n_lines, text)``.

    Every chunk but the first begins with the line feed that parts it from the
    one before, so a file's chunks in ``chunk_no`` order add up to its text; no
    row ever holds more than one chunk, so a very large file is spread over
    many rows and tasks.  Lines are numbered within their file by the
    distributed rank.
    """
    numbered = rank_within_groups(distinct_lines(lines), ["file_name"], [F.col("line_no")], "_q_i")
    chunked = numbered.withColumn("chunk_no", F.floor((F.col("_q_i") - 1) / lines_per_chunk).cast("long"))
    grouped = chunked.groupBy("file_name", "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("_q_l"))
    return grouped.select(
        "file_name", "chunk_no", F.col("_q_l")[0]["line_no"].alias("first_line_no"),
        F.size("_q_l").cast("long").alias("n_lines"),
        F.concat(F.when(F.col("chunk_no") > 0, "\n").otherwise(""),
                 F.array_join(F.transform("_q_l", lambda e: e["value"]), "\n")).alias("text"))


def file_text_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Whole text of every file, in chunks of at most 1000 lines."""
    return text_chunks(corpus(spark, root), 1000)


FILE_TEXT_CHUNKS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
n AS (SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // 1000 AS chunk_no FROM lines)
SELECT file_name, CAST(chunk_no AS BIGINT) AS chunk_no, min(line_no) AS first_line_no, count(*) AS n_lines,
       CASE WHEN chunk_no > 0 THEN chr(10) ELSE '' END || string_agg(value, chr(10) ORDER BY line_no) AS text
FROM n GROUP BY file_name, chunk_no
"""


# --------------------------------------------------------------------------
# Per-line word arrays and e-mail user names
# --------------------------------------------------------------------------

def word_slices(lines: DataFrame) -> DataFrame:
    """Per line: its words with first, last, every other, reversed and joined forms."""
    words = tokens(F.col("value"), ASCII_WHITESPACE)
    return (distinct_lines(lines)
            .withColumn("_q_w", words)
            .select("file_name", "line_no",
                    F.size("_q_w").alias("n_words"),
                    F.try_element_at("_q_w", F.lit(1)).alias("first_word"),
                    F.try_element_at("_q_w", F.lit(-1)).alias("last_word"),
                    F.filter("_q_w", lambda w, i: i % 2 == 0).alias("every_other"),
                    F.reverse("_q_w").alias("reversed"),
                    F.array_join("_q_w", " ").alias("joined")))


def line_word_slices(spark: SparkSession, root: str) -> DataFrame:
    """Word arrays of every line."""
    return word_slices(corpus(spark, root))


LINE_WORD_SLICES_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
w AS (SELECT file_name, line_no,
        list_filter(regexp_split_to_array(value, '[ \t\n\r\x0B\f]+'), lambda x: x <> '') AS ws FROM lines)
SELECT file_name, line_no, CAST(len(ws) AS INTEGER) AS n_words,
       ws[1] AS first_word, ws[-1] AS last_word,
       list_filter(ws, lambda x, i: i % 2 = 1) AS every_other,
       list_reverse(ws) AS reversed,
       array_to_string(ws, ' ') AS joined
FROM w
"""


def email_users(lines: DataFrame) -> DataFrame:
    """User names (text before the first '@') of tokens holding an '@'."""
    toks = distinct_lines(lines.where(F.col("value").contains("@"))).select(
        "file_name", "line_no", F.explode(tokens(F.col("value"), ASCII_WHITESPACE)).alias("token"))
    users = toks.where(F.col("token").contains("@")).select(
        "file_name", "line_no", F.substring_index("token", "@", 1).alias("user"))
    per_line = users.groupBy("user", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("user").agg(F.sum("n").cast("long").alias("occurrences"),
                                        F.count(F.lit(1)).alias("n_lines"))


def email_user_names(spark: SparkSession, root: str) -> DataFrame:
    """E-mail user names found in the corpus with their frequency."""
    return email_users(corpus(spark, root))


EMAIL_USER_NAMES_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
t AS (SELECT file_name, line_no, t AS token FROM lines,
      unnest(regexp_split_to_array(value, '[ \t\n\r\x0B\f]+')) AS u(t))
SELECT split_part(token, '@', 1) AS "user", count(*) AS occurrences,
       count(DISTINCT (file_name, line_no)) AS n_lines
FROM t WHERE token LIKE '%@%' GROUP BY 1
"""


def word_index(lines: DataFrame) -> DataFrame:
    """Every word with the files that hold it: occurrences in the file and the first line that has it."""
    words = distinct_lines(lines, by_block=True).select("file_name", "line_no", F.explode(tokens(F.col("value"), CLASSIC_SEPARATORS)).alias("word"))
    return words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("count"), F.min("line_no").alias("first_line_no"))


def word_index_files(spark: SparkSession, root: str) -> DataFrame:
    """Index of the whole corpus by word and file."""
    return word_index(corpus(spark, root))


WORD_INDEX_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM corpus_lines),
w AS (SELECT file_name, line_no, unnest(string_split_regex(value, '[ \t\n\r\f]+')) AS word FROM l)
SELECT word, file_name, count(*) AS count, min(line_no) AS first_line_no FROM w WHERE word <> '' GROUP BY ALL
"""
