"""Column expressions for splitting and normalising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separators of the classic batch word count: space, tab, line feed,
# carriage return and form feed.
CLASSIC_SEPARATORS = "[ \\t\\n\\r\\f]+"
# ASCII white space: the classic five plus vertical tab.
ASCII_WHITESPACE = "[ \\t\\n\\r\\x0B\\f]+"
# Any Unicode white space.
UNICODE_WHITESPACE = "(?U)\\s+"
# Everything that is not a Unicode letter or digit.
NOT_LETTER_OR_DIGIT = "[^\\p{L}\\p{N}]"
# Characters up to and including U+0020, trimmed from both ends of a line.
LOW_CONTROL_EDGES = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"


def tokens(text: Column, separators: str = CLASSIC_SEPARATORS) -> Column:
    """Non-empty pieces of ``text`` split on runs of ``separators``, in order."""
    return F.filter(F.split(text, separators), lambda t: t != F.lit(""))


def normalise_word(token: Column) -> Column:
    """Lower-case with Unicode rules and delete every non letter or digit."""
    return F.regexp_replace(F.lower(token), NOT_LETTER_OR_DIGIT, "")


def normalised_words(text: Column) -> Column:
    """Normalised words of ``text``; pieces that end up empty are dropped."""
    return F.filter(F.transform(tokens(text, UNICODE_WHITESPACE), normalise_word),
                    lambda w: w != F.lit(""))


def strip_low_controls(text: Column) -> Column:
    """Remove every leading and trailing character from U+0000 to U+0020."""
    return F.regexp_replace(text, LOW_CONTROL_EDGES, "")


def strip_whitespace(text: Column) -> Column:
    """Remove surrounding ASCII white space (tabs and line breaks included)."""
    return F.regexp_replace(text, "^\\s+|\\s+$", "")


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))
