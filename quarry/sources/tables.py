"""Readers for the stored Parquet tables.

A table named ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder
of part files).  Reads are lazy: Catalyst prunes the columns a job never uses
and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one stored table."""
    return spark.read.parquet(table_path(root, name))
