"""Tables that are replaced in place: a folder of complete versions, of which the last one counts.

A new version is written beside the old one.  Spark's writer marks it as complete
with its very last step, and only then do readers see it, so a job that stops
half-way leaves the old table as it was.  A version's name holds the batch that
led to it; a batch that is already in the table is not applied again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERSION = re.compile(r"(\d{9})-([\w.-]+)-[0-9a-f]{8}")


def _versions(spark: SparkSession, path: str) -> list[re.Match]:
    """The names of the complete versions, oldest first."""
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")) or []
    named = (VERSION.fullmatch(mark.getPath().getParent().getName()) for mark in marks)
    return sorted((n for n in named if n), key=lambda n: n[0])


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as its last complete version has it, or None if there is none."""
    done = _versions(spark, path)
    return spark.read.parquet(f"{path}/{done[-1][0]}") if done else None


def replace_table(spark: SparkSession, path: str, batch: str, change: Callable[[DataFrame | None], DataFrame]) -> bool:
    """Make ``change(current table)`` the new table, unless ``batch`` is in it already.

    ``change`` gets None if there is no table yet.  ``batch`` consists of letters,
    digits, ``_``, ``.`` and ``-``.  Returns whether anything was written.  A table
    has one writer at a time.  Old and unfinished versions stay, so readers are
    not disturbed; remove them when none is left.
    """
    done = _versions(spark, path)
    name = f"{int(done[-1][1]) + 1 if done else 0:09d}-{batch}-{uuid.uuid4().hex[:8]}"
    if not VERSION.fullmatch(name):
        raise ValueError(f"not a batch name: {batch!r}")
    if any(version[2] == batch for version in done):
        return False
    change(read_current(spark, path)).write.parquet(f"{path}/{name}")
    return True
