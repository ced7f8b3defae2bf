"""Text normalisation shared by every export column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = "[ \t\n\u000b\f\r]+"
# Texts with one of these don't have single spaces only.
_UNEVEN = ("  ", "\t", "\n", "\u000b", "\f", "\r")


def clean_text(col: Column | str) -> Column:
    """Trim, collapse inner white-space runs to one space, and turn blanks into NULL.

    Few values hold a run of two spaces or another white-space character, and only these are split into words.  The lambda also
    makes Spark compile the columns of a wide table one by one; in one method for a whole row they are too long for the JVM to compile.
    """
    c = F.col(col) if isinstance(col, str) else col
    words = F.filter(F.split(c, _WHITESPACE), lambda word: word != "")
    uneven = reduce(Column.__or__, [c.contains(space) for space in _UNEVEN])
    return F.nullif(F.trim(F.when(uneven, F.array_join(words, " ")).otherwise(c)), F.lit(""))


def identity_key(col: Column | str) -> Column:
    """Case-insensitive identity of a name: cleaned, then lower-cased."""
    return F.lower(clean_text(col))
