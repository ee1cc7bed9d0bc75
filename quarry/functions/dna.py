"""Column expressions for sequencing reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bases(seq: Column) -> Column:
    """The read with every white-space character (line breaks included) removed."""
    return F.regexp_replace(seq, "\\s", "")


def kmers(b: Column, k: int) -> Column:
    """All ``n - k + 1`` overlapping substrings of length ``k``, in order.

    A zero-width look-ahead captures the k characters at every position in a
    single pass over the string (no per-position ``substring``).
    """
    return F.regexp_extract_all(b, F.lit(f"(?s)(?=(.{{{k}}}))"), 1)


def base_count(b: Column, pattern: str) -> Column:
    """How many characters of ``b`` match the one-character class ``pattern``."""
    return F.length(b) - F.length(F.regexp_replace(b, pattern, ""))


def complement(clean: Column) -> Column:
    """A<->T and C<->G; every other symbol becomes X."""
    return F.translate(F.regexp_replace(clean, "[^ACGT]", "X"), "ACGT", "TGCA")
