"""Joins of a large table with a per-key summary of it.

Jobs often compute one row per file, group or station and join it back to the
rows.  A sort-merge join would send every row of a hot key to one task, so the
summary is stored first: Spark then knows its size in bytes and broadcasts it
below its own threshold; above that the join stays a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quarry.stored import stored


def join_summary(big: DataFrame, summary: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``summary``, which Spark broadcasts if its stored size is small."""
    return big.join(stored(summary), on, how)
