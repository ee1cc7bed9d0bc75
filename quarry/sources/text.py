"""Text files as tables of numbered lines, whatever their size.

Spark cuts a large file into byte ranges that different tasks read, so no task
knows how many lines come before its own.  Every range is therefore counted
first; the counts, one row per range, are added up within each file, and each
line's place is its place in the range plus the lines of the ranges before.  The
text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_summary


def read_numbered_lines(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """One row per line of the UTF-8 text files under ``path``: ``file_path``, ``line_no`` from 1 and ``value``.

    A line ends at a line feed, a carriage return or both in this order.  A
    byte-order mark at the start of a file is dropped; everything else is kept.
    ``folders`` declares columns that the names of sub-folders hold
    (``"day date"`` for ``day=2024-05-01``); they are returned as well.
    """
    schema = f"value string, {folders}" if folders else "value string"
    files = spark.read.schema(schema).text(path)
    lines = files.select("*", F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_block_start").alias("_q_start"), F.monotonically_increasing_id().alias("_q_id"))
    # A range's lines have consecutive ids, in the order of the file, each time that it is read.
    ranges = lines.groupBy("file_path", "_q_start").agg(F.count(F.lit(1)).alias("_q_lines"), F.min("_q_id").alias("_q_first"))
    earlier = Window.partitionBy("file_path").orderBy("_q_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file_path", "_q_start", "_q_first", F.coalesce(F.sum("_q_lines").over(earlier), F.lit(0)).alias("_q_before"))
    numbered = join_summary(lines, ranges, ["file_path", "_q_start"])
    line_no = (F.col("_q_id") - F.col("_q_first") + F.col("_q_before") + 1).alias("line_no")
    return numbered.select("file_path", *[c for c in files.columns if c != "value"], line_no, "value")
