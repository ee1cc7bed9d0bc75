"""Generic table operators used by the reports: readers for CSV and text files,
null-dropping coercion, frequency and top-k semi-joins, counts over a declared
domain, capped pivots and map flattening.

They add the semantics the reports need on top of the plain API calls: a
byte-order mark never leaks into a column name, junk numbers become NULL
instead of failing, pivot columns are capped, and null keys are dropped unless
asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k

BOM = "﻿"


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header, typed by ``schema`` or all strings; empty cells are NULL.

    A byte-order mark at the start of the file is removed from the first
    column name.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
    df = reader.schema(schema).csv(path) if schema else reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df


def csv_scan_positional(spark: SparkSession, path: str, positions: Sequence[int], names: Sequence[str],
                        types: Sequence[str], header: bool = True) -> DataFrame:
    """Pick CSV columns by 0-based position, rename and cast; bad values become NULL."""
    df = spark.read.option("header", header).option("escape", '"').csv(path)
    cols = df.columns
    return df.select(*[F.col(f"`{cols[p]}`").try_cast(t).alias(n) for p, n, t in zip(positions, names, types)])


def text_lines_scan(spark: SparkSession, path: str, strip: bool = True) -> DataFrame:
    """One row ``(file_name, value)`` per line of the text files under ``path``.

    With ``strip`` a trailing carriage return and surrounding white space are
    removed.  Line order within a file is not kept by the text reader; jobs
    that need it read tables that carry a line number.
    """
    df = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")
    if strip:
        df = df.withColumn("value", F.regexp_replace("value", "^\\s+|\\s+$", ""))
    return df


def coerce_dropna(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Cast ``cols`` (name to type) with junk becoming NULL, then drop rows with any NULL there."""
    out = df.withColumns({c: F.col(c).try_cast(t) for c, t in cols.items()})
    return out.na.drop(subset=list(cols))


def semi_join_frequent(df: DataFrame, key: str, min_count: int = 5) -> DataFrame:
    """All rows whose ``key`` occurs at least ``min_count`` times (NULL keys dropped)."""
    frequent = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_q_n"))
                .where(F.col("_q_n") >= min_count).select(key))
    return df.join(frequent, key, "left_semi")


def semi_join_top_k(df: DataFrame, key: str, measure: str, k: int = 5) -> DataFrame:
    """All rows of the ``k`` keys with the largest sum of ``measure`` (ties by key)."""
    sums = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(measure).alias("_q_s"))
    # At most k keys survive the limit, so broadcasting them is bounded.
    keys = top_k(sums, [F.col("_q_s").desc(), F.col(key).asc()], k).select(key)
    return df.join(F.broadcast(keys), key, "left_semi")


def value_counts(df: DataFrame, keys: Sequence[str], dropna: bool = True) -> DataFrame:
    """Rows per observed key combination; rows with a NULL key are dropped unless ``dropna=False``."""
    src = df
    if dropna:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def dense_counts(df: DataFrame, key: str, domain: DataFrame) -> DataFrame:
    """Counts of ``key`` over a declared ``domain`` (a one-column table), 0 where unseen."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return (domain.select(F.col(domain.columns[0]).alias(key)).join(counted, key, "left")
            .select(key, F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def pivot_sum(df: DataFrame, row: str, col: str, value: str, values: Sequence,
              total: bool = False) -> DataFrame:
    """Cross-table of sums for the listed column ``values``, missing cells as 0.

    ``total`` adds a column with the sum of the listed ones.
    """
    out = df.groupBy(row).pivot(col, list(values)).agg(F.sum(value))
    out = out.fillna(0, subset=[str(v) for v in values])
    if total:
        out = out.withColumn("total", sum((F.col(f"`{v}`") for v in values), F.lit(0)))
    return out


def flatten_groups(groups: DataFrame, map_col: str, selected: Sequence[str] | None = None) -> DataFrame:
    """A map of group to member list becomes ``(group, member)`` rows, for all or chosen groups."""
    pairs = groups.select(F.explode(map_col).alias("group", "_q_members"))
    if selected is not None:
        pairs = pairs.where(F.col("group").isin(list(selected)))
    return pairs.select("group", F.explode("_q_members").alias("member"))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack tables by column name; missing columns become NULL, repeats are kept."""
    out = first
    for other in others:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def latest_by_key(df: DataFrame, key: str, order: str | Column) -> DataFrame:
    """The last row per key by ``order``, as when rows load into a dictionary."""
    o = F.col(order) if isinstance(order, str) else order
    cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), o).alias("_q_r"))
    return best.select(key, *[F.col(f"_q_r.{c}").alias(c) for c in cols])
