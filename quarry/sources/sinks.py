"""File sinks for reports.

Every sink writes with Spark's writers, so a large report is written in
parallel; an ``order`` gives sorted output across the part files (a range
shuffle, no single task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def csv_sink(df: DataFrame, path: str, order: Sequence[Column | str] | None = None,
             header: bool = True) -> None:
    """CSV without an index column, optionally globally sorted."""
    out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").option("header", header).option("escape", '"').csv(path)


def text_sink(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t") -> None:
    """One delimited line per row (NULL written as an empty field)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def sectioned_report_sink(df: DataFrame, path: str, section: str,
                          order: Sequence[Column | str]) -> None:
    """One sorted CSV dataset per value of ``section`` (``{path}/{section}=value``)."""
    (df.repartition(section).sortWithinPartitions(section, *order)
     .write.mode("overwrite").option("header", True).partitionBy(section).csv(path))


def read_csv(spark, path: str, schema: str | None = None, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`csv_sink`; typed when a schema is given, else all strings."""
    reader = spark.read.option("header", header).option("escape", '"')
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)
