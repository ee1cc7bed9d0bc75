"""Comma-separated category tags of the form ``code. local name | English name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_whitespace


def split_tags(category: Column) -> Column:
    """Tags of a category list: split on ',', trimmed, empty parts dropped."""
    return F.filter(F.transform(F.split(category, ","), strip_whitespace), lambda t: t != F.lit(""))


def tag_code(tag: Column) -> Column:
    """Text before the first '.', trimmed."""
    return strip_whitespace(F.substring_index(tag, ".", 1))


def tag_label(tag: Column) -> Column:
    """Text after the first '.'; of that, the part after the first ' | ' when present; trimmed."""
    dot = F.instr(tag, ".")
    rest = F.when(dot > 0, F.substring(tag, dot + 1, F.length(tag)))
    bar = F.instr(rest, " | ")
    english = F.when(bar > 0, F.substring(rest, bar + 3, F.length(rest))).otherwise(rest)
    return strip_whitespace(english)


def tag_codes(category: Column) -> Column:
    """Distinct codes of a category list."""
    return F.array_distinct(F.transform(split_tags(category), tag_code))
